"""Fault injection around release commits. Each failure is scoped to a folder, so other jobs can run concurrently."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.sources.releases import DraftRelease

_original_commit = DraftRelease.commit
_failure_points: dict[str, str] = {}


def commit_or_stop(draft: DraftRelease) -> None:
    """Replacement for ``DraftRelease.commit`` in all tests. Raises any failure injected for the draft's folder."""
    failure_point = _failure_points.get(draft.folder)
    if failure_point != "before":
        _original_commit(draft)
    if failure_point:
        raise InterruptedError("stopped by the test")


@contextmanager
def _inject_commit_failure(folder: str, when: str) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(_failure_points, folder, when)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def expect_failure_before_publish(folder: str) -> AbstractContextManager[None]:
    """Inject and expect a failure after all files are written, but before they are published to ``folder``."""
    return _inject_commit_failure(folder, "before")


def expect_failure_after_publish(folder: str) -> AbstractContextManager[None]:
    """Inject and expect a stream failure after a batch is published to ``folder``, but before it is checkpointed."""
    return _inject_commit_failure(folder, "after")
