"""Connected components of a graph given as a table of edges.

Every edge is pointed at smaller and smaller node ids until each node points
straight at the smallest id it can reach. A round has two steps, in which a node
hands the smallest neighbour it knows first to its larger neighbours, then to
its smaller ones. Both keep components as they are and never add edges, and the
number of rounds grows with the logarithm of a component's size, not with its
length. A node with very many neighbours appears in one aggregate and one join,
which Spark splits when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import staged


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # To larger neighbours: b > a now points at the smallest of a's neighbourhood.
    larger = both.join(_smallest_neighbour(both), "a").filter("b > a").select(
        F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    # To smaller neighbours: all of them, and the node itself, point at the smallest.
    smallest = _smallest_neighbour(larger)
    smaller = larger.join(smallest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another one.

    ``edges`` has two columns of node ids, integers or strings, in any direction,
    with repeats and self-links; edges with a null end are ignored. Returns
    ``node`` and ``component``, the smallest node id it is connected to.
    """
    a, b = edges.columns
    kind = "string" if dict(edges.dtypes)[a] == "string" else "long"
    pointed = edges.select(F.greatest(a, b).cast(kind).alias("a"), F.least(a, b).cast(kind).alias("b"),
                           (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
    now = staged(pointed.filter("whole and a > b").select("a", "b").distinct(), "edges")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, now = state, staged(_round(now), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
