"""Numeric encodings for categorical features.

School cardinality grows with the data, so every encoding here is a lookup table joined to the input rows. MLlib's
indexers and encoders would hold all distinct values in one process and serialise them with every task.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelcast.functions.aggregates import sum_or_zero
from panelcast.functions.numbers import split_for_exact_sum, ratio
from panelcast.operators.hierarchy import LEVEL, roll_up
from panelcast.operators.joins import Lookup, join_lookups
from panelcast.operators.ordering import number_rows
from panelcast.schema import (
    DISTRICT,
    LABEL,
    LOCATION,
    SCHOOL_KEY,
    STUDENT,
    require_columns,
)
from panelcast.sources import files

FEATURES = "features"
# MLlib trees do not accept nulls. A sentinel below every real value lets a tree split on missing values instead.
MISSING_VALUE = -999.0
# Smoothing: a category's effect is shrunk towards 0 as if it had this many extra rows at the global mean.
PRIOR_ROWS = 20
# Training rows are encoded with out-of-fold effects to prevent target leakage.
FOLDS = 5
# Scoring rows belong to no fold and use the effects fitted on all students.
NO_FOLD = FOLDS

_LABEL_UNITS = (2**32, 2**10, 2**-12, 2**-34)
_EFFECTS_SCHEMA = "column_name string, category string, fold int, effect double"


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``category``, casting values to string and dropping nulls."""
    string_df = df.selectExpr(
        *keep, *(f"CAST({name} AS string) AS {name}" for name in columns)
    )
    return string_df.unpivot(
        list(keep), list(columns), "column_name", "category"
    ).where(isnotnull("category"))


def _fold_id() -> Column:
    return pmod(F.hash(STUDENT), lit(FOLDS))


def _imputed_array_sql(columns: Sequence[str]) -> str:
    """Return SQL that packs the columns into an array of doubles, imputing nulls with ``MISSING_VALUE``.

    Spark interprets lambdas per element, so rows without nulls skip it: only then can ``array_contains`` be false.
    A ``coalesce`` per column would make the generated code for the downstream joins too large to compile.
    """
    array_sql = f"CAST(array({', '.join(columns)}) AS array<double>)"
    imputed_sql = f"transform({array_sql}, value -> coalesce(value, {MISSING_VALUE}D))"
    return f"IF(array_contains({array_sql}, {MISSING_VALUE}D) IS FALSE, {array_sql}, {imputed_sql})"


@dataclass(frozen=True)
class InputEncoder:
    """Feature vector builder that passes numeric columns through and target-encodes categorical ones.

    A category's encoded value is its effect on the mean label.
    """

    categories: list[str]
    numbers: list[str]
    training_rows: int
    mean_label: float
    effects: Lookup

    @property
    def inputs(self) -> list[str]:
        """The input column names, in feature vector order."""
        return self.categories + self.numbers

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str],
    ) -> "InputEncoder":
        """Fit the category effects on labelled rows."""
        # Round away floating-point noise from the summation order, so the same rows produce the same model.
        row_count, mean_label = train_df.select(
            count("*"), F.round(avg(LABEL), 9)
        ).first()
        if not row_count:
            raise ValueError("there are no labelled students to train on")

        def smoothed_effect(label: Column) -> Column:
            return F.round(
                sum_or_zero(label - mean_label) / (count(label) + PRIOR_ROWS), 9
            )

        out_of_fold = (
            smoothed_effect(when(col("fold") != fold, col(LABEL)))
            for fold in range(NO_FOLD + 1)
        )
        effects_df = (
            _unpivot_categories(
                train_df.withColumn("fold", _fold_id()),
                categorical_cols,
                keep=[LABEL, "fold"],
            )
            .groupBy("column_name", "category")
            .agg(array(*out_of_fold).alias("effects"))
            .select(
                "column_name", "category", posexplode("effects").alias("fold", "effect")
            )
        )
        return cls(
            list(categorical_cols),
            list(numeric_cols),
            row_count,
            mean_label,
            Lookup.of(effects_df),
        )

    def for_training(self, train_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to the rows the encoder was fitted on, using out-of-fold effects."""
        return self._with_features(train_df, _fold_id(), self.effects)

    def for_scoring(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Null categories and those unseen in training are encoded as 0."""
        require_columns(df, self.inputs, "the table to score")
        return self._with_features(
            df, lit(NO_FOLD), self.effects.where(col("fold") == NO_FOLD)
        )

    def _with_features(self, df: DataFrame, fold: Column, effects: Lookup) -> DataFrame:
        numeric_sql = f"{_imputed_array_sql(self.numbers)} AS numbers"
        key_exprs = (
            f"xxhash64(fold, '{name}', CAST({name} AS string)) AS {name}_key"
            for name in self.categories
        )
        # Hash the composite join key so each of the many joins is on a single numeric column.
        key = xxhash64("fold", "column_name", "category")
        effect = col("effect")
        lookups = []
        for name in self.categories:
            # A small effects table is broadcast once for all columns; otherwise each column's subset is sized alone.
            lookup = (
                effects
                if effects.is_small
                else effects.where(col("column_name") == name)
            )
            lookups.append(
                (
                    lookup.select(
                        key.alias(f"{name}_key"), effect.alias(f"{name}_effect")
                    ),
                    [f"{name}_key"],
                )
            )
        joined_df = join_lookups(
            df.withColumn("fold", fold).selectExpr("*", numeric_sql, *key_exprs),
            lookups,
            [STUDENT],
        )
        effects_sql = ", ".join(
            f"coalesce({name}_effect, 0D)" for name in self.categories
        )
        vector = array_to_vector(expr(f"concat(array({effects_sql}), numbers)"))
        return joined_df.withColumn(FEATURES, vector).selectExpr(*df.columns, FEATURES)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the category effects as Parquet and the encoder metadata as JSON."""
        self.effects.table.write.parquet(f"{folder}/category_effects")
        metadata = {**vars(self), "effects": {"size": self.effects.size}}
        files.create_text_atomically(
            spark, f"{folder}/inputs.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "InputEncoder":
        """Load an encoder written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{folder}/inputs.json"))
        effects_df = spark.read.schema(_EFFECTS_SCHEMA).parquet(
            f"{folder}/category_effects"
        )
        return cls(**{**metadata, "effects": Lookup(effects_df, **metadata["effects"])})


def build_category_index(matrix_df: DataFrame) -> DataFrame:
    """Index each string column's values from 0 in code-point order, with a student count per value."""
    string_cols = [name for name, dtype in matrix_df.dtypes if dtype == "string"]
    unpivoted_df = _unpivot_categories(matrix_df, string_cols)
    counts_df = unpivoted_df.groupBy("column_name", "category").agg(
        count("*").alias("students")
    )
    sorted_df = counts_df.orderBy("column_name", "category")
    indexed_df = number_rows(
        sorted_df, spark_partition_id(), "code", start=0, within=["column_name"]
    )
    return indexed_df.select(
        "column_name", "category", col("code").cast("int"), "students"
    )


def school_mean_encoding(matrix_df: DataFrame) -> DataFrame:
    """Compute leave-one-out target encodings of district and school, using the parent group if there are no peers.

    Each student's label is subtracted from the group total, which avoids a pairwise self-join. Totals are split into
    exactly summable parts, so even an extreme label cancels out completely. ``matrix_df`` is read twice, so it should
    be materialised.
    """
    parts = {
        f"part_{i}": expr(part)
        for i, part in enumerate(
            split_for_exact_sum(f"coalesce({LABEL}, 0D)", _LABEL_UNITS)
        )
    }
    aggregates = {
        "labels": count(LABEL),
        **{name: F.sum(part) for name, part in parts.items()},
    }
    group_totals = Lookup.of(
        roll_up(
            matrix_df, {"district": DISTRICT, "school": LOCATION}, aggregates, top="all"
        )
    )
    global_totals = (
        group_totals.table.where(col(LEVEL) == "all")
        .select(struct(*aggregates))
        .scalar()
    )
    lookups = [
        (
            group_totals.where(col(LEVEL) == level).select(
                *join_keys, struct(*aggregates).alias(level)
            ),
            join_keys,
        )
        for level, join_keys in {"district": [DISTRICT], "school": SCHOOL_KEY}.items()
    ]
    students_df = join_lookups(matrix_df, lookups, [STUDENT]).withColumn(
        "everyone", global_totals
    )

    def peer_count(group: str) -> Column:
        return coalesce(col(group)["labels"] - isnotnull(LABEL).cast("int"), lit(0))

    def peer_mean(group: str) -> Column:
        return ratio(
            sum(col(group)[name] - part for name, part in parts.items()),
            peer_count(group),
        )

    district_value = coalesce(peer_mean("district"), peer_mean("everyone"))
    return students_df.select(
        STUDENT,
        peer_count("district").alias("district_peers"),
        district_value.alias("district_value"),
        peer_count("school").alias("school_peers"),
        coalesce(peer_mean("school"), district_value).alias("school_value"),
    )
