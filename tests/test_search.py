import pytest

from panelcast.jobs import train
from panelcast.models import tuning
from panelcast.queries import inputs


def test_interrupted_search_resumes_without_repeating_completed_fits(
    spark, small_dir, tiny_settings_file, tmp_path, configure, monkeypatch
):
    configure({"spark.panelcast.parallelActions": "1"})
    tables_dir, real_fit_trees, models, max_fits = (
        inputs.write_wide_table(spark, small_dir),
        tuning.fit_trees,
        [],
        4,
    )

    def fit_or_interrupt(*args):
        if len(models) == max_fits:
            raise InterruptedError
        models.append(real_fit_trees(*args))
        return models[-1]

    monkeypatch.setattr(tuning, "fit_trees", fit_or_interrupt)
    with pytest.raises(InterruptedError):
        train.search_settings(
            spark, tables_dir, str(tmp_path), tiny_settings_file, trials=2
        )
    max_fits = 6
    trials = train.search_settings(
        spark, tables_dir, str(tmp_path), tiny_settings_file, trials=2
    ).read("trials")
    assert len(models) == 6 and trials.dropna().count() == 2
