"""Joins of click-like tables: same window, time interval, and versioned lookup.

Every join here has an equality key (usually the user) plus a time
condition. Turning the time condition into an extra equality on a time
bucket keeps the candidate pairs per row bounded by time rather than by how
many rows a user has, so a hot user does not produce a per-user cross product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import running
from rivulet.session import staged


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """Pairs of rows with equal ``keys`` in the same tumbling window of
    ``size_ms``; adds ``_ws`` (window start, ms)."""
    lw = left.withColumn("_ws", F.col(left_ts) - F.pmod(F.col(left_ts), F.lit(size_ms)))
    rw = right.withColumn("_ws", F.col(right_ts) - F.pmod(F.col(right_ts), F.lit(size_ms)))
    return lw.join(rw, [*keys, "_ws"])


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal ``keys`` and ``left_ts + lower <= right_ts <= left_ts + upper``
    (both ends inclusive).

    Right rows are bucketed by time with a bucket as wide as the interval;
    each left row looks in the at most two buckets its interval touches, so
    the join is an equi-join on (keys, bucket) followed by the exact range test.
    """
    width = max(1, upper_ms - lower_ms + 1)
    lo = F.col(left_ts) + F.lit(lower_ms)
    hi = F.col(left_ts) + F.lit(upper_ms)
    first = F.floor(lo / F.lit(width)).cast("long")
    last = F.floor(hi / F.lit(width)).cast("long")
    lb = left.withColumn("_tb", F.explode(F.sequence(first, last)))
    rb = right.withColumn("_tb", F.floor(F.col(right_ts) / F.lit(width)).cast("long"))
    joined = lb.join(rb, [*keys, "_tb"])
    return joined.where((F.col(right_ts) >= F.col(left_ts) + F.lit(lower_ms)) &
                        (F.col(right_ts) <= F.col(left_ts) + F.lit(upper_ms))).drop("_tb")


def as_of_lookup(rows: DataFrame, ts_col: str, versions: DataFrame, from_col: str, rank_cols: Sequence[str],
                 payload: Sequence[str], prefix: str = "v_") -> DataFrame:
    """Attach to each row the version in force at its time: the one with the
    largest ``from_col <= ts``, ties to the largest ``rank_cols``.

    Versions are merged into the rows' time order, and each row takes the
    latest one before it from a running maximum. Nothing is broadcast, so the
    version table may grow with the rows. The rows are written down first, as
    finding their time order reads them more than once.
    Adds ``prefix + c`` for ``from_col``, ``rank_cols`` and ``payload``.
    """
    cols = [from_col, *rank_cols, *payload]
    v = versions.select(*cols)
    rows = staged(rows, "as-of")
    marked = rows.withColumn("_vk", F.lit(1)).unionByName(
        v.select(F.col(from_col).alias(ts_col), F.struct(*cols).alias("_ver"), F.lit(0).alias("_vk")),
        allowMissingColumns=True)
    best = F.struct(F.col("_ver." + from_col).alias("_a"),
                    *[F.col("_ver." + c).alias(f"_r{i}") for i, c in enumerate(rank_cols)],
                    F.col("_ver").alias("_ver"))
    r = running(marked, [], [ts_col, "_vk"], {"_cur": ("max", F.when(F.col("_vk") == 0, best))})
    r = r.where(F.col("_vk") == 1)
    return r.select(*[c for c in rows.columns],
                    *[F.col("_cur._ver." + c).alias(prefix + c) for c in cols])
