"""Connected components of a functional graph, where every node has exactly one outgoing edge, possibly a self-loop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from panelcast.operators.joins import Lookup


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given ``(node, next)`` edges, return each ``node`` with its component's minimum node (``group``) and size.

    Every path in a component leads into its single cycle, so the cycle's minimum node identifies the component.
    This uses pointer jumping: each node tracks the end of a path and the minimum node along it. Each self-join
    doubles the path length, so the iteration count is logarithmic in the chain length. Once the minimum of every
    path's second half is unchanged from the previous iteration, it is the cycle's minimum.
    """
    initial_exprs = (
        "next AS reached",
        "node AS smallest",
        "IF(false, node, NULL) AS cycle",
        "false AS is_settled",
    )
    paths = Lookup.of(edges_df.selectExpr("node", *initial_exprs))
    while not paths.table.where("NOT is_settled").isEmpty():
        next_hops = paths.select(
            col("node").alias("reached"), struct("reached", "smallest").alias("onward")
        )
        doubled_df = next_hops.attach(paths.table, ["reached"], ["node"]).selectExpr(
            "node",
            "onward.reached",
            "least(smallest, onward.smallest) AS smallest",
            "onward.smallest AS cycle",
            "cycle <=> onward.smallest AS is_settled",
        )
        paths = paths.revised(doubled_df)

    components = Lookup.of(
        paths.table.groupBy("cycle").agg(
            F.min("node").alias("group"), count("*").alias("group_size")
        )
    )
    return components.attach(paths.table, ["cycle"], ["node"]).select(
        "node", "group", "group_size"
    )
