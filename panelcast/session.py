"""SparkSession builder and default configuration for panelcast jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Records compress to about 12 bytes each, so 1 MB of Parquet is enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording a Python call site for every column expression is slow on tables with a column per measure and year.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their generated code, but a single job exceeds the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Let AQE coalesce the partitions of small cached tables, as it does for other shuffle output.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
