"""Global feature importance and per-student SHAP values, computed from the node table of a saved MLlib model."""

from collections.abc import Iterator, Mapping
from math import prod

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode_outer, when

from panelcast.models import shapley
from panelcast.models.encoding import FEATURES
from panelcast.models.forecaster import Forecaster
from panelcast.models.shapley import (
    Condition,
    Leaf,
    ranked_contributions,
    build_leaf_table,
)
from panelcast.operators.wide import next_year_column
from panelcast.schema import PREDICTION, STUDENT
from panelcast.sources.tables import create_small_table

# Pickle the shapley module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(shapley)


def _iter_leaves(
    nodes: Mapping[int, Row], node: Row, weight: float, conditions: dict[int, Condition]
) -> Iterator[Leaf]:
    if node.leftChild < 0:
        yield Leaf(weight * node.prediction, conditions)
        return
    condition = conditions.get(node.input, Condition())
    left = nodes[node.leftChild]
    right = nodes[node.rightChild]
    for child, lower, upper in (
        (left, condition.above, min(condition.up_to, node.threshold)),
        (right, max(condition.above, node.threshold), condition.up_to),
    ):
        child_condition = Condition(
            lower, upper, condition.share * child.rawCount / node.rawCount
        )
        yield from _iter_leaves(
            nodes, child, weight, {**conditions, node.input: child_condition}
        )


class Explainer:
    """Explains a saved model. Tree nodes are collected to the driver; the model settings bound their count."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.model = Forecaster.load(spark, folder)
        self._weights = self.model.trees.treeWeights
        self._trees: list[dict[int, Row]] = [{} for _ in self._weights]
        nodes_df = spark.read.parquet(f"{folder}/trees/data").selectExpr(
            "treeID",
            "nodeData.*",
            "nodeData.split.featureIndex AS input",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        for node in nodes_df.collect():
            self._trees[node.treeID][node.id] = node

    def importance(self) -> DataFrame:
        """Return each feature's fraction of the total reduction in squared training error, with its rank in ``place``.

        MLlib's built-in importances sum the tree gains unweighted. However, only the first tree is applied in full;
        later trees are fitted to twice the residual and applied with weight w, which realises w(1 - w) of their gain.
        """
        input_cols = self.model.encoder.inputs
        gains = dict.fromkeys(input_cols, 0.0)
        for tree_index, (nodes, weight) in enumerate(zip(self._trees, self._weights)):
            gain_factor = weight * (1 - weight) if tree_index else 1.0
            for node in nodes.values():
                if node.leftChild >= 0:
                    gains[input_cols[node.input]] += (
                        gain_factor * node.gain * node.rawCount
                    )
        total_gain = sum(gains.values()) or 1.0
        ranked_cols = sorted(
            input_cols, key=lambda name: (-gains[name] / total_gain, name)
        )
        rows = [
            (name, gains[name] / total_gain, rank)
            for rank, name in enumerate(ranked_cols, start=1)
        ]
        return create_small_table(
            self.spark,
            rows,
            {"column_name": "string", "importance": "double", "place": "int"},
        )

    def leaves(self) -> list[Leaf]:
        """Return the leaves of all trees, each with the conditions on its decision path."""
        return [
            leaf
            for nodes, weight in zip(self._trees, self._weights)
            for leaf in _iter_leaves(nodes, nodes[0], weight, {})
        ]

    def contributions(self, scoring_df: DataFrame) -> DataFrame:
        """Return one row per student and feature with a non-zero SHAP value; ``place`` 1 has the largest magnitude.

        ``base_rate`` plus a student's contributions equals their ``prediction``. ``source_column`` is the column that
        supplied the value of feature ``column_name`` when the scoring matrix was shifted forward one year.
        """
        input_cols = self.model.encoder.inputs
        leaves = self.leaves()
        base_rate = sum(
            value * prod(cond.share for cond in conditions.values())
            for value, conditions in leaves
        )
        leaf_tables = [build_leaf_table(leaf) for leaf in leaves if leaf.conditions]

        @arrow_udf("array<struct<input: int, contribution: double>>")
        def contributions_udf(features: pa.Array) -> pa.Array:
            return ranked_contributions(features, len(input_cols), leaf_tables)

        scored_df = self.model.trees.transform(
            self.model.encoder.for_scoring(scoring_df)
        )
        raw_values = expr(
            f"array({', '.join(f'CAST({name} AS string)' for name in input_cols)})"
        )
        feature_index = col("col.input")
        contribution = col("col.contribution")
        return (
            scored_df.withColumns(
                {
                    "values": raw_values,
                    "ranked": contributions_udf(vector_to_array(col(FEATURES))),
                }
            )
            .select("*", posexplode_outer("ranked"))
            .select(
                STUDENT,
                (col("pos") + 1).alias("place"),
                lit(input_cols)[feature_index].alias("column_name"),
                lit([next_year_column(name) for name in input_cols])[
                    feature_index
                ].alias("source_column"),
                col("values")[feature_index].alias("input_value"),
                contribution,
                when(contribution > 0, "up")
                .when(contribution < 0, "down")
                .alias("direction"),
                lit(base_rate).alias("base_rate"),
                PREDICTION,
            )
        )
