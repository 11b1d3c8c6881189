"""Data quality reports on the records and on the effects of cleaning and gap filling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from panelcast.functions.aggregates import mae, rmse
from panelcast.functions.codes import is_full_match
from panelcast.functions.numbers import finite_or_null, interpolate, ratio, round_days
from panelcast.operators.joins import Lookup
from panelcast.operators.panel import HISTORY, LAST_RECORD, explode_with_neighbours
from panelcast.plans.cleaning import (
    ENTRY_VALUES,
    MAX_DAYS_ENROLLED,
    OUTLIER_RULES,
    explode_histories,
)
from panelcast.plans.histories import (
    GRADE_FILL_EXPRS,
    SOURCE_YEAR,
    impute_modelled_histories,
    is_modelled,
    with_cohorts,
)
from panelcast.schema import (
    DISTRICT,
    ENROLLED,
    EXTRACT_YEAR,
    GENDER,
    PRESENT,
    RECORD_COLUMNS,
    RECORD_ID,
    SCHOOL_KEY,
    STUDENT,
    YEAR,
    YearRange,
)
from panelcast.sources.tasks import materialise_in_small_tasks
from panelcast.vocabulary import KNOWN_CODE_PATTERNS


def find_unknown_codes(harmonised: DataFrame) -> DataFrame:
    """Return the record count and first record id for each unknown code, by extract year and column."""
    unknown_codes = (
        when(~is_full_match(col(name), pattern), col(name)).alias(name)
        for name, pattern in KNOWN_CODE_PATTERNS.items()
    )
    return (
        harmonised.select(EXTRACT_YEAR, RECORD_ID, *unknown_codes)
        .unpivot(
            [EXTRACT_YEAR, RECORD_ID],
            list(KNOWN_CODE_PATTERNS),
            "column_name",
            "code_value",
        )
        .where(isnotnull("code_value"))
        .groupBy(EXTRACT_YEAR, "column_name", "code_value")
        .agg(count("*").alias("records"), F.min(RECORD_ID).alias("first_record_id"))
    )


def _find_duplicate_candidates(records: DataFrame) -> DataFrame:
    """Return the records whose hash occurs more than once: all duplicates, plus rare hash collisions."""
    hashed = records.select(
        RECORD_ID, *RECORD_COLUMNS, xxhash64(*RECORD_COLUMNS).alias("digest")
    )
    duplicate_hashes = materialise_in_small_tasks(
        hashed.groupBy("digest").count().where("count > 1").select("digest")
    )
    return Lookup.of(duplicate_hashes).as_filter([RECORD_ID])(hashed)


def resent_records(records: DataFrame) -> DataFrame:
    """Return one row per group of identical records, with the enrolled days that the duplicates would add.

    For unique records, only a hash is shuffled. Duplicate candidates are compared in full.
    """
    copies = col("copies")
    return (
        _find_duplicate_candidates(records)
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.min(RECORD_ID).alias("first_record_id"),
            F.max(RECORD_ID).alias("last_record_id"),
            count("*").alias("copies"),
        )
        .where(copies > 1)
        .withColumn("surplus_days", finite_or_null(col(ENROLLED)) * (copies - 1))
        .select(
            "first_record_id", "last_record_id", STUDENT, YEAR, "copies", "surplus_days"
        )
    )


def find_overlapping_enrolments(encoded: DataFrame) -> DataFrame:
    """Return the student-years whose enrolled days across multiple schools exceed the maximum for one student.

    Only the longest enrolment at each school counts, so duplicates cannot cause an overlap. Overlaps suggest an id
    shared by several students, or a school that never reported a withdrawal. Cleaning drops these years.
    """
    return materialise_in_small_tasks(
        encoded.groupBy(STUDENT, YEAR, *SCHOOL_KEY)
        .agg(count("*").alias("records"), F.max(ENROLLED).alias("longest_stay"))
        .groupBy(STUDENT, YEAR)
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("schools"),
            (F.min(DISTRICT) != F.max(DISTRICT)).alias("across_districts"),
            F.sum("longest_stay").alias("days_on_rolls"),
        )
        .where((col("schools") > 1) & (col("days_on_rolls") > MAX_DAYS_ENROLLED))
    )


def find_gender_conflicts(histories: DataFrame) -> DataFrame:
    """Return the students with conflicting genders in their clean history, and the value that cleaning selects."""
    recorded_genders = col(f"{HISTORY}.{LAST_RECORD}.{GENDER}")
    return histories.select(
        STUDENT,
        array_size(array_distinct(recorded_genders)).alias("genders"),
        col(GENDER).alias("final_gender"),
        array_max(f"{HISTORY}.{YEAR}").alias("final_year"),
        array_size(array_remove(recorded_genders, col(GENDER))).alias("years_changed"),
    ).where(col("years_changed") > 0)


def summarise_cleaning_losses(flagged: DataFrame) -> DataFrame:
    """Count the student-years flagged by each outlier rule and compute the fraction kept, by year and district."""
    violation_count = sum(col(rule).cast("int") for rule in OUTLIER_RULES)
    return flagged.groupBy(YEAR, DISTRICT).agg(
        count("*").alias("student_years"),
        *(count_if(rule).alias(rule) for rule in OUTLIER_RULES),
        count_if(violation_count > 1).alias("several_rules"),
        count_if("kept").alias("kept"),
        (count_if("kept") / count("*")).alias("kept_share"),
    )


def find_history_gaps(filtered_histories: DataFrame, years: YearRange) -> DataFrame:
    """Return each run of missing years in the output of ``drop_outliers``, with the number dropped as outliers."""
    kept_years = col(f"{HISTORY}.{YEAR}")
    start, end = col("gap_start"), col("gap_end")
    gap_kind = (
        when(start == years.first, "leading")
        .when(end == years.last, "trailing")
        .otherwise("inner")
    )
    dropped_count = array_size(array_intersect("observed", sequence(start, end)))
    # A gap can start at the beginning of the range or after any kept year, and ends just before the next kept year.
    return (
        filtered_histories.where(array_size(HISTORY).between(1, len(years) - 1))
        .select(
            STUDENT, kept_years.alias("seen"), col(f"observed.{YEAR}").alias("observed")
        )
        .select(
            "*",
            posexplode(array_prepend("seen", years.first - 1)).alias(
                "index", "year_before"
            ),
        )
        .withColumn("gap_start", col("year_before") + 1)
        .withColumn("gap_end", coalesce(get("seen", "index") - 1, lit(years.last)))
        .where(start <= end)
        .select(
            STUDENT,
            start,
            end,
            gap_kind.alias("gap_kind"),
            dropped_count.alias("years_dropped"),
        )
    )


def compare_grade_fills(histories: DataFrame, years: YearRange) -> DataFrame:
    """Return the grade from each of the two fill methods for every imputed year."""
    grade_exprs = {f"{method}_grade": expr for method, expr in GRADE_FILL_EXPRS.items()}
    exprs = {YEAR: ENTRY_VALUES[YEAR], "source_year": SOURCE_YEAR, **grade_exprs}
    return explode_histories(impute_modelled_histories(histories, years), exprs).where(
        col("source_year") != col(YEAR)
    )


def imputation_error(histories: DataFrame, years: YearRange) -> DataFrame:
    """Compute the leave-one-out error of gap filling over the observed years of modelled students."""
    before = col("before")
    holdout = col("entry")
    after = col("after")

    def impute_days(column: str) -> Column:
        return round_days(
            interpolate(
                holdout[YEAR],
                (before[YEAR], before[column]),
                (after[YEAR], after[column]),
            )
        )

    gap_kind = (
        when(before.isNull(), "leading")
        .when(after.isNull(), "trailing")
        .otherwise("inner")
    )
    error = col("error")
    return (
        explode_with_neighbours(with_cohorts(histories, years).where(is_modelled()))
        .withColumn(
            "error",
            ratio(impute_days(PRESENT), impute_days(ENROLLED))
            - ratio(holdout[PRESENT], holdout[ENROLLED]),
        )
        .groupBy(holdout[YEAR].alias(YEAR), gap_kind.alias("gap_kind"))
        .agg(
            count(error).alias("cases"),
            mae(error).alias("mae"),
            rmse(error).alias("rmse"),
        )
        .where(col("cases") > 0)
    )


def forecast_coverage(filtered_histories: DataFrame, years: YearRange) -> DataFrame:
    """Count the last year's students who get a model forecast, a blended forecast or none, by district.

    ``filtered_histories`` comes from ``drop_outliers``, so students count even if cleaning removes their last year.
    """
    latest_entry = try_element_at("observed", lit(-1))
    is_uncovered = col("cohort") == "departed"
    return (
        with_cohorts(filtered_histories.where(latest_entry[YEAR] == years.last), years)
        .groupBy(latest_entry[LAST_RECORD][DISTRICT].alias(DISTRICT))
        .agg(
            count("*").alias("students"),
            count_if(is_modelled()).alias("modelled"),
            count_if(col("cohort") == "short").alias("blended"),
            count_if(is_uncovered).alias("uncovered"),
            count_if(is_uncovered & col("ever_grade_12")).alias("uncovered_grade_12"),
        )
    )
