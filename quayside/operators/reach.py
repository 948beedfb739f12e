"""Compute the transitive closure of a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.scratch import materialise


def find_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return every reachable (`upstream`, `downstream`) pair with its minimum number of `hops`.

    Once all paths of up to n hops are known, any longer path of up to 2n is a path of exactly n
    followed by a known one, so the iteration count is logarithmic in the longest path length.
    Each iteration materialises only its new pairs to shared storage.
    """
    pair_cols = ["upstream", "downstream"]
    paths_df = new_paths_df = materialise(
        edges_df.select(*pair_cols).distinct().withColumn("hops", lit(1))
    )
    path_length = 1
    while not (
        frontier_df := new_paths_df.filter(col("hops") == path_length)
    ).isEmpty():
        extended_df = (
            frontier_df.selectExpr("upstream", "downstream AS via")
            .join(paths_df.withColumnRenamed("upstream", "via"), "via")
            .groupBy(*pair_cols)
            .agg((F.min("hops") + path_length).alias("hops"))
        )
        new_paths_df = materialise(extended_df.join(paths_df, pair_cols, "left_anti"))
        paths_df = paths_df.unionByName(new_paths_df)
        path_length *= 2
    return paths_df
