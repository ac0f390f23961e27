"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.session import fresh_dir, write_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges go from a down to b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, root).

    ``links`` has the columns a and b. Both steps are repeated until nothing
    changes, which takes about the logarithm of the longest path. Every state
    is written to the shared folder, so a lost executor costs one step at most.
    Links of a node to itself are ignored; unlinked nodes are not returned.
    """
    spark = links.sparkSession
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_table(edges, fresh_dir(spark, "components"))
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
        edges = write_table(_small_star(_large_star(edges)), fresh_dir(spark, "components"))
