"""Merging of yearly extracts in the old and new layouts into a single table of records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    nvl2,
    struct,
    when,
)

from panelcast.functions.aggregates import row_order_key, sum_or_zero
from panelcast.functions.codes import recode
from panelcast.functions.numbers import finite_or_null, nan_to_null
from panelcast.operators.joins import salted_join
from panelcast.plans.duplicates import (
    KeepReason,
    Fallback,
    flag_duplicates,
    get_prior_grades,
    resolve_duplicates,
)
from panelcast.schema import (
    DAY_COUNTS,
    DISTRICT,
    ENROLLED,
    EXTRACT_YEAR,
    GENDER,
    RECORD_COLUMNS,
    RECORD_ID,
    SCHOOL_NAME,
    STUDENT,
    require_columns,
)
from panelcast.sources.scratch import materialise
from panelcast.vocabulary import DEFAULT_ETHNIC_CODE, NEW_TO_OLD_CODES

# The extract year that is deduplicated and imputed during the merge. In other years, cleaning sums duplicate records.
REPAIR_YEAR = 2024


def merged_order_columns(order: Sequence[str] = (RECORD_ID,)) -> tuple[str, ...]:
    """Return the sort columns of the merged table, given the sort columns of a single extract."""
    return (EXTRACT_YEAR, "branch", *order)


def filter_extract_year(records: DataFrame, year: int) -> DataFrame:
    """Return the records from the given year's extract."""
    return records.where(col(EXTRACT_YEAR) == year)


def replace_nan_with_null(records: DataFrame) -> DataFrame:
    """Replace NaN day counts with null."""
    return records.withColumns({name: nan_to_null(col(name)) for name in DAY_COUNTS})


def map_to_old_codes(new_records: DataFrame) -> DataFrame:
    """Map new-layout codes to their old-layout equivalents. Unmapped values pass through unchanged."""
    return new_records.withColumns(
        {name: recode(col(name), mapping) for name, mapping in NEW_TO_OLD_CODES.items()}
    )


def harmonise(
    old_records: DataFrame, new_records: DataFrame, order: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Union the records of both layouts, standardised to the old layout's codes."""
    columns = (EXTRACT_YEAR, *order, *RECORD_COLUMNS)
    require_columns(old_records, columns, "the extract in the old layout")
    require_columns(new_records, columns, "the extract in the new layout")
    return replace_nan_with_null(
        old_records.selectExpr(*columns).union(
            map_to_old_codes(new_records).selectExpr(*columns)
        )
    )


def _most_frequent(df: DataFrame, column: str) -> Column:
    """Return a column's mode as a scalar subquery, or null if it has no values. Ties go to the smallest value."""
    counts = df.where(isnotnull(column)).groupBy(column).count()
    return counts.select(min_by(column, struct(-col("count"), column))).scalar()


def repair_demographics(
    deduplicated: DataFrame,
    prior_extract: DataFrame,
    order: Sequence[str] = (RECORD_ID,),
) -> DataFrame:
    """Impute missing gender and ethnicity, recording the origin of each gender value in ``gender_source``.

    In order of precedence, gender is the record's ``own`` value, the student's ``prior`` value at the same school in
    the prior extract, or the ``mode`` of this extract. Missing ethnicity gets the default code.
    """
    deduplicated = materialise(deduplicated)
    join_keys = [STUDENT, SCHOOL_NAME]
    prior_genders = (
        prior_extract.dropna(subset=[*join_keys, GENDER])
        .groupBy(*join_keys)
        .agg(min_by(GENDER, row_order_key(order)).alias(GENDER))
    )
    # Join only the few records with a null gender.
    with_prior_gender = salted_join(
        deduplicated.where(isnull(GENDER)).drop(GENDER), prior_genders, join_keys, order
    )
    imputed = (
        deduplicated.where(isnotnull(GENDER))
        .withColumn("gender_source", lit("own"))
        .unionByName(
            with_prior_gender.withColumn(
                "gender_source", nvl2(GENDER, lit("prior"), lit("mode"))
            )
        )
    )
    return imputed.withColumn(
        GENDER, coalesce(GENDER, _most_frequent(imputed, GENDER))
    ).fillna({"ethnic_code": DEFAULT_ETHNIC_CODE})


def to_merged_schema(
    records: DataFrame, order: Sequence[str] = (RECORD_ID,)
) -> DataFrame:
    """Convert harmonised records to the merged schema without deduplicating or repairing them."""
    return records.selectExpr(
        EXTRACT_YEAR, *order, f"{KeepReason.SOLE.value} AS branch", *RECORD_COLUMNS
    )


def merge(
    records: DataFrame,
    exclusions: DataFrame | None = None,
    order: Sequence[str] = (RECORD_ID,),
    repair_year: int = REPAIR_YEAR,
    fallback: Fallback = "always",
) -> DataFrame:
    """Deduplicate and repair the harmonised records of ``repair_year``; other years pass through unchanged.

    ``exclusions`` identifies records to drop from that year by their ``order`` columns. They are dropped last, so
    they still affect deduplication and imputation.
    """
    prior_extract = filter_extract_year(records, repair_year - 1)
    deduplicated = resolve_duplicates(
        filter_extract_year(records, repair_year),
        get_prior_grades(prior_extract, order),
        order,
        fallback,
    )
    repaired = repair_demographics(deduplicated, prior_extract, order)
    if exclusions is not None:
        repaired = repaired.join(
            exclusions.select(*order).distinct(), list(order), "left_anti"
        )
    other_years = to_merged_schema(
        records.where(col(EXTRACT_YEAR) != repair_year), order
    )
    return other_years.unionByName(repaired.drop("gender_source"))


def reconcile(
    records: DataFrame, exclusions: DataFrame, repair_year: int = REPAIR_YEAR
) -> DataFrame:
    """Reconcile record counts and enrolled days between the input and output of ``merge``, per year and district."""
    flagged = flag_duplicates(
        filter_extract_year(records, repair_year),
        get_prior_grades(filter_extract_year(records, repair_year - 1)),
    )
    excluded_ids = exclusions.select(RECORD_ID, lit(True).alias("listed")).distinct()
    outcome = (
        when(isnull("branch"), "duplicate")
        .when(col("listed"), "excluded")
        .otherwise("out")
    )
    columns = (EXTRACT_YEAR, DISTRICT, ENROLLED)
    outcomes = (
        flagged.join(excluded_ids, RECORD_ID, "left")
        .select(*columns, outcome.alias("fate"))
        .union(
            records.where(col(EXTRACT_YEAR) != repair_year).select(*columns, lit("out"))
        )
    )
    enrolled_days = finite_or_null(col(ENROLLED))
    is_retained = col("fate") == "out"
    return outcomes.groupBy(EXTRACT_YEAR, DISTRICT).agg(
        count("*").alias("records_in"),
        count_if(col("fate") == "duplicate").alias("duplicates_dropped"),
        count_if(col("fate") == "excluded").alias("hand_excluded"),
        count_if(is_retained).alias("records_out"),
        sum_or_zero(enrolled_days).alias("enrolled_in"),
        sum_or_zero(when(is_retained, enrolled_days)).alias("enrolled_out"),
    )
