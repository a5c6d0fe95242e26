"""Comparing the rows of a group with each other without one task per group.

A group is cut into blocks of bounded size, and each pair of blocks is compared
on its own. Any two rows of a group meet in exactly one pair of blocks. What a
comparison returns is at most a row per row it got, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Send each row to the pairs of blocks in which it is compared.

    Rows need ``n``, the size of their group. Adds ``pair`` (a number for group
    and pair of blocks), ``side`` (which of the two blocks the row is in) and
    ``same`` (both blocks are one). A group of up to ``block_rows`` rows is one
    block, and its rows are sent once.
    """
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    placed = rows.withColumn("own", F.pmod(F.xxhash64(member, group), blocks).cast("int"))
    sent = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return sent.withColumn("pair", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))) \
        .withColumn("side", F.col("own") > F.col("other")).withColumn("same", F.col("own") == F.col("other")).drop("own", "other")


def map_pairs(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str, together: int = 1) -> DataFrame:
    """Call ``compare`` with all rows of each ``pair``; several pairs share a task and an Arrow batch.

    Small pairs are handed over in one call until it has ``together`` rows;
    ``across`` tells which of its rows are to be compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            pair = batch.column("pair").to_numpy()
            ends = np.flatnonzero(pair[1:] != pair[:-1]) + 1
            start = 0
            for end in ends if pair[0] == last else [0, *ends]:
                if size + end - start >= together:
                    yield from finish([*held, batch.slice(start, end - start)])
                    held, size, start = [], 0, end
            held.append(batch.slice(start))
            size, last = size + batch.num_rows - start, pair[-1]
        if held:
            yield from finish(held)

    def finish(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        if table.num_rows > 1:
            yield compare(table)

    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, schema)


def across(table: pa.Table) -> np.ndarray:
    """Which rows to compare: those of one pair of blocks, all if both blocks are one, else those of different blocks."""
    pair, side, same = (table.column(c).to_numpy() for c in ("pair", "side", "same"))
    return (pair[:, None] == pair[None, :]) & (same[:, None] | (side[:, None] != side[None, :]))


def linked_roots(links: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row number that each row is connected to."""
    root = np.arange(len(links))
    near = links | np.eye(len(links), dtype=bool)
    while True:
        lower = np.where(near, root, len(root)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def edges_of(ids: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """Each linked row with the row it hangs on: as many edges as rows at most."""
    root = linked_roots(links)
    at = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_pydict({"a": ids[at], "b": ids[root[at]]})


def shared_buckets(looked_up: DataFrame, member: str) -> DataFrame:
    """Rows (``member``, ``key``) whose key has several members, with their number ``n``.

    Keys with the same members, as near copies have many, are kept once.
    """
    members = F.sum(F.xxhash64(member).cast("decimal(20,0)"))
    buckets = looked_up.groupBy("key").agg(F.count(F.lit(1)).alias("n"), members.alias("members")) \
        .filter("n > 1").groupBy("n", "members").agg(F.min("key").alias("key")).select("key", "n")
    return looked_up.join(buckets, "key")
