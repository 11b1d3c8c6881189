"""Spark session and model settings shared across test modules."""

from panelcast.models.settings import Settings

# Force the large-data code paths: disable broadcast joins and split every hot key into slices.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.panelcast.broadcastBytes": "-1",
    "spark.panelcast.rowsPerSlice": "5",
}

TINY_MODEL_SETTINGS = Settings(
    trees=3, learning_rate=0.5, max_leaves=4, min_leaf_rows=2
)
