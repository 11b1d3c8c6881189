"""Connected components via local and distributed union-find. In both, a component's root is its smallest item."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from panelcast.llm.corpus import materialize
from panelcast.operators.joins import salted_join


def find_local_roots(num_items: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the root of each item in ``range(num_items)``, given edges between ``src[i]`` and ``dst[i]``."""
    roots = np.arange(num_items)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return the final ``root`` of every non-root ``item``, given ``(item, root)`` edges.

    In each iteration, an item takes its smallest root as its parent and skips to its grandparent (path halving), while
    its other roots are linked to the parent (union). The edge count therefore never grows, and a chain converges in a
    logarithmic number of iterations. Each iteration is materialized to shared storage, and a salted join handles skew
    from large components.
    """
    edges = edges.where("root != item").selectExpr(
        "greatest(item, root) AS item", "least(item, root) AS root"
    )
    while True:
        parents = edges.groupBy("item").agg(F.min("root").alias("parent"))
        joined = salted_join(
            edges, parents.toDF("root", "onward"), ["root"], ["item"]
        ).join(parents, "item")
        next_root = coalesce("onward", "root")
        is_parent = col("root") == col("parent")
        updated = joined.select(
            when(is_parent, col("item"))
            .otherwise(greatest(next_root, "parent"))
            .alias("item"),
            when(is_parent, next_root)
            .otherwise(least(next_root, "parent"))
            .alias("root"),
            (~is_parent | col("onward").isNotNull()).alias("has_moved"),
        )
        edges = materialize(
            updated.where("root < item")
            .groupBy("item", "root")
            .agg(F.max("has_moved").alias("has_moved"))
        )
        has_converged = edges.where("has_moved").isEmpty()
        edges = edges.drop("has_moved")
        if has_converged:
            return edges
