"""Record-level corrections sent by districts: updates, inserts and withdrawals (deletes).

Each stored record tracks the change that last wrote it, and a withdrawn record is retained as a tombstone. Stale,
late-arriving changes can then be detected and ignored, so the result is independent of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from panelcast.functions.aggregates import row_order_key
from panelcast.operators.changes import latest_per_key
from panelcast.plans.merging import replace_nan_with_null
from panelcast.schema import EXTRACT_YEAR, RECORD_COLUMNS, RECORD_ID

CHANGE_ORDER = ("sent_at", "change_id")
STORED_COLUMNS = (
    RECORD_ID,
    *CHANGE_ORDER,
    "is_withdrawal",
    EXTRACT_YEAR,
    *RECORD_COLUMNS,
)


def to_stored_schema(records: DataFrame) -> DataFrame:
    """Convert uncorrected records to the stored schema, with default change metadata."""
    default_metadata = {
        "sent_at": lit(None).cast("timestamp"),
        "change_id": lit(None).cast("bigint"),
        "is_withdrawal": lit(False),
    }
    return (
        replace_nan_with_null(records)
        .withColumns(default_metadata)
        .selectExpr(*STORED_COLUMNS)
    )


def current_records(stored: DataFrame) -> DataFrame:
    """Return the stored records that are not withdrawn, each with the ``change_id`` that last wrote it, if any."""
    return stored.where(~col("is_withdrawal")).drop("sent_at", "is_withdrawal")


def select_applicable_changes(
    stored: DataFrame, changes: DataFrame, remember: Sequence[str]
) -> DataFrame:
    """Return the latest change for each record, if it is newer than the stored version.

    ``alters`` flags changes that modify a value. ``before`` holds the previous values of the ``remember`` columns,
    and is null if no record is replaced. Both sides have one row per record, so the join is not skewed.
    """
    payload = when(~col("is_withdrawal"), struct(EXTRACT_YEAR, *RECORD_COLUMNS))
    existing = stored.select(
        RECORD_ID,
        row_order_key(CHANGE_ORDER).alias("stored_change"),
        payload.alias("stored"),
    )
    before = when(
        isnotnull("stored"),
        struct(*(col("stored")[name].alias(name) for name in remember)),
    )
    return (
        latest_per_key(replace_nan_with_null(changes), [RECORD_ID], CHANGE_ORDER)
        .join(existing, RECORD_ID, "left")
        .where(
            isnull("stored_change.change_id")
            | (row_order_key(CHANGE_ORDER) > col("stored_change"))
        )
        .select(
            *STORED_COLUMNS,
            before.alias("before"),
            (~payload.eqNullSafe(col("stored"))).alias("alters")
        )
    )


def affected_keys(applicable_changes: DataFrame) -> DataFrame:
    """Return the distinct old and new keys of altered records, using the ``before`` columns (e.g. the student id)."""
    effective_changes = applicable_changes.where("alters")
    old_keys = effective_changes.select("before.*")
    return (
        current_records(effective_changes)
        .select(*old_keys.columns)
        .union(old_keys)
        .dropna()
        .distinct()
    )
