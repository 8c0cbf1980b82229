"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.llm.storage import stored


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """For every node ``a`` of an edge table ``(a, b)`` but the smallest of its component: that smallest, ``b``.

    Alternates two steps until nothing changes: every node connects its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number of
    edges never grows, and that of rounds grows with the logarithm of the
    nodes. A node with very many neighbours only takes part in sums and in
    joins with one row for each node, which Spark can split.
    """
    star = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    star = stored(star, name)  # each round reads its edges several times
    previous = None
    while True:
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = stored(smaller.union(lowest.select("a", F.col("m").alias("b"))).distinct(), name)
        state = tuple(star.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())
        if state == previous:
            return star
        previous = state
