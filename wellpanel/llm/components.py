"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Turn ``(left, right)`` edges into ``(node, root)`` rows, where ``root`` is the component's smallest node.

    Root nodes have no row of their own. Even a long chain converges in a logarithmic number of iterations. No
    iteration collects a node's adjacency list, and each is materialized to shared storage, so losing an executor
    recomputes at most one.
    """
    edges_df = pairs_df.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges_df = edges_df.filter(F.col("node") != F.col("root"))
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        if _is_star_forest(edges_df):
            return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ``root`` for each node.

    Grouping by a struct gives the downstream join its own shuffle, where Spark can split the skewed partition of a
    high-degree node.
    """
    min_neighbours_df = edges_df.groupBy(F.struct("node").alias("key")).agg(
        F.min("root").alias("lowest")
    )
    return min_neighbours_df.select("key.node", "lowest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (node, pointing)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("pointing").alias("pointing"), F.count("*").alias("degree")
    )
    return degrees_df.filter("pointing = 1 AND degree > 1").isEmpty()
