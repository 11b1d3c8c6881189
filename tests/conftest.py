import os
from collections.abc import Callable, Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from panelcast.session import build_session
from panelcast.sources.releases import DraftRelease
from tests.support.awkward import write_edge_case_tables
from tests.support.settings import LARGE_SCALE_SETTINGS, TINY_MODEL_SETTINGS
from tests.support.stopping import commit_or_stop

pytest.register_assert_rewrite("tests.support.compare")

# Disable deadlines: lazy imports slow the first example, Spark may compete for CPU, and no property tests timing.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Limit JIT optimisation, which costs more than it saves across hundreds of short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_jobs() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DraftRelease, "commit", commit_or_stop)
        yield


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture(scope="session")
def tiny_settings_file(tmp_path_factory) -> str:
    """Write tiny-model settings for job integration tests, where model quality does not matter."""
    path = tmp_path_factory.mktemp("settings") / "settings.json"
    path.write_text(TINY_MODEL_SETTINGS.to_json())
    return str(path)


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
