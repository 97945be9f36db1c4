"""Connected components of large graphs by alternating star contractions.

The centre of a star can have a large part of all edges.  Each join therefore reads both of its sides
from written tables, with no aggregation in between, so that adaptive execution can split such a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwell.llm.storage import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node with the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = written(both.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("k"), F.least("u", "m").alias("m")), "least-neighbours")
    return both.where("v > u").join(least, F.col("u") == F.col("k")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours with the smallest of them."""
    least = written(edges.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m")), "least-neighbours")
    moved = edges.join(least, F.col("u") == F.col("k")).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("k", "m"))


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the ends of ``edges``, whose two columns hold node numbers.

    ``component`` is the smallest node of the component.  Stars contract in a number of rounds that
    grows with the logarithm of the graph's size.  The driver sees one count and one checksum per
    round, and every round is written to the shared folder."""
    a, b = edges.columns
    current = written(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
        current = written(_small_star(_large_star(current).distinct()).distinct(), "edges")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
