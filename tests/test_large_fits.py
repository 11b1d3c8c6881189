"""Tests for scheduling model fits with large training sets on one cluster."""

import time
from threading import get_ident
from types import SimpleNamespace

from panelcast.models import tuning
from panelcast.models.settings import Settings
from panelcast.schema import YearRange


def test_large_fits_run_sequentially_to_limit_memory_use(spark, monkeypatch):
    thread_ids = set()

    def fake_fit(*_: object) -> float:
        thread_ids.add(get_ident())
        time.sleep(0.05)
        return 0.5

    large_target_year = SimpleNamespace(
        train_students=10**12, recorded_error_of=fake_fit
    )
    monkeypatch.setattr(tuning._TargetYear, "prepare", lambda *_: large_target_year)
    search = tuning.Search.run(
        spark.range(0), YearRange(2019, 2024), Settings(), trials=2
    )
    assert search.errors == [(0.5, 0.5, 0.5)] * 2 and len(thread_ids) == 1
