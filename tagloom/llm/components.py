"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.work_tables import written


def _content(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of its component (``b``) for every other node (``a``).

    Alternates two steps until nothing changes: each node sends its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    turns grows with the logarithm of the nodes, and no task holds the
    neighbours of a node together.
    """
    edges = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = _content(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        ).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = written(
            small.select("a", F.col("least").alias("b"))
            .union(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(),
            "edges",
        )
        after = _content(edges)
        if after == before:
            return edges
        before = after
