"""Event-time windows over epoch-millisecond columns.

Windows are ``[start, start + size)`` with ``start = offset + k * slide``.
Assignment is integer arithmetic on milliseconds, so it is exact for any
offset (also negative) and stays in generated code; results carry
``window_start`` and ``window_end`` as UTC timestamps.

Lateness follows a recorded stream: rows are taken in arrival order
(``seq``), ``M`` is the largest event time among rows that arrived strictly
earlier, and a window ``w`` no longer accepts a row once
``end(w) <= M - delay``. Rows are never sorted for this: each window has one
last arrival number that it still accepts, the smallest one among rows at or
after ``end(w) + delay`` (:func:`window_cutoffs`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import add_order_bucket, prior_max
from rivulet.session import staged

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_ts(ms: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def floor_to(ms: str | Column, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``unit_ms`` (also below 0)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(unit_ms))


def assign_windows(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int | None = None,
                   offset_ms: int = 0, start: str = "_ws", end: str = "_we") -> DataFrame:
    """One row per (row, window containing it), with integer ``start``/``end``.

    A sliding window emits ``ceil(size / slide)`` candidates per row; those
    that do not contain the row are dropped.
    """
    slide = slide_ms or size_ms
    ts = F.col(ts_col)
    last_start = ts - F.pmod(ts - F.lit(offset_ms), F.lit(slide))
    n = -(-size_ms // slide)
    if n == 1:
        out = df.withColumn(start, last_start)
    else:
        back = F.explode(F.array(*[F.lit(i * slide) for i in range(n)]))
        out = df.withColumn("_wback", back).withColumn(start, last_start - F.col("_wback")).drop("_wback")
    out = out.withColumn(end, F.col(start) + F.lit(size_ms))
    return out.where(F.col(start) <= ts) if n == 1 else out.where((F.col(start) <= ts) & (ts < F.col(end)))


def with_progress(df: DataFrame, seq_col: str = "seq", ts_col: str = "ts_ms",
                  out: str = "_progress") -> DataFrame:
    """Add the largest event time among rows that arrived strictly earlier."""
    return prior_max(df, seq_col, ts_col, out=out)


def window_cutoffs(df: DataFrame, size_ms: int, slide_ms: int | None, delay_ms: int, offset_ms: int = 0,
                   seq_col: str = "seq", ts_col: str = "ts_ms") -> DataFrame:
    """The last arrival number that each window still accepts: ``_we`` and ``_last_seq``.

    A row closes all windows that end ``delay_ms`` or more before it, so the
    first one to close a window is found by carrying the smallest arrival number
    backwards over window ends. There is one row per window that holds rows or was
    the latest to be closed by one; ``_last_seq`` is null where none closes it. The
    table grows with the time span, not with traffic. It is written down first, so
    that its size is known: Spark sends a small one to all tasks and shuffles for
    a large one.
    """
    slide = slide_ms or size_ms
    rows = df.select(F.col(seq_col).alias("_s"), F.col(ts_col).alias("_t"))
    held = assign_windows(rows, "_t", size_ms, slide, offset_ms).select("_we", F.lit(None).cast("long").alias("_s"))
    passed = F.col("_t") - F.lit(delay_ms)
    closed = rows.select((passed - F.pmod(passed - F.lit(size_ms + offset_ms), F.lit(slide))).alias("_we"), "_s")
    ends = held.union(closed).groupBy("_we").agg(F.min("_s").alias("_s")).withColumn("_day", F.floor(F.col("_we") / DAY))
    days = ends.groupBy("_day").agg(F.min("_s").alias("_s"))
    later_days = days.select("_day", F.min("_s").over(
        Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))
    same_day = F.min("_s").over(Window.partitionBy("_day").orderBy(F.desc("_we")))
    found = ends.withColumn("_s", same_day).join(later_days, "_day")
    return staged(found.select("_we", F.least("_s", "_later").alias("_last_seq")), "cutoffs")


def windowed_rows(df: DataFrame, size_ms: int, slide_ms: int | None = None, delay_ms: int | None = None,
                  offset_ms: int = 0, seq_col: str = "seq", ts_col: str = "ts_ms") -> DataFrame:
    """Rows in their windows (``_ws``, ``_we``), keeping only (row, window)
    pairs that arrived before the window closed when ``delay_ms`` is given.
    Rows that advance time but don't count are filtered out of the result."""
    rows = assign_windows(df, ts_col, size_ms, slide_ms, offset_ms)
    if delay_ms is not None:
        cutoffs = window_cutoffs(df, size_ms, slide_ms, delay_ms, offset_ms, seq_col, ts_col)
        rows = rows.join(cutoffs, "_we").where(~closed_before(seq_col)).drop("_last_seq")
    return rows


def closed_before(seq_col: str = "seq") -> Column:
    """True when a row joined with :func:`window_cutoffs` reached its window after it closed."""
    return F.coalesce(F.col(seq_col) > F.col("_last_seq"), F.lit(False))


def window_bounds(start: str = "_ws", end: str = "_we") -> list[Column]:
    return [to_ts(start).alias("window_start"), to_ts(end).alias("window_end")]


def window_counts(df: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int | None = None,
                  delay_ms: int | None = None, offset_ms: int = 0, ts_col: str = "ts_ms",
                  seq_col: str = "seq") -> DataFrame:
    """Rows per (window, keys): ``keys..., window_start, window_end, cnt``. Rows with a null key don't count."""
    rows = windowed_rows(df, size_ms, slide_ms, delay_ms, offset_ms, seq_col, ts_col).dropna(subset=list(keys))
    counts = rows.groupBy("_ws", "_we", *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, *window_bounds(), "cnt")


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rn: str = "rn") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n.

    Spark plans ``row_number() <= n`` as a per-partition group limit before
    the shuffle, so each group ships at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w).cast("int")).where(F.col(rn) <= n)


def cumulate_rows(df: DataFrame, ts_col: str, size_ms: int, step_ms: int) -> DataFrame:
    """Rows in cumulating windows: periods ``[p, p + size)`` with ends growing by
    ``step``; a row belongs to every step end after it within its period.
    Adds ``_ws`` (period start) and ``_we`` (step end)."""
    ts = F.col(ts_col)
    period = floor_to(ts, size_ms)
    first_end = period + (F.floor((ts - period) / F.lit(step_ms)) + 1) * F.lit(step_ms)
    ends = F.sequence(first_end.cast("long"), (period + F.lit(size_ms)).cast("long"), F.lit(step_ms).cast("long"))
    return df.withColumn("_ws", period).withColumn("_we", F.explode(ends))


def sessions(df: DataFrame, keys: Sequence[str], ts_col: str, gap_ms: int, once: str | None = None) -> DataFrame:
    """Label each row with its session: a maximal run of a key's rows in which
    each row is at most ``gap_ms`` after the previous one. Adds ``_session``,
    the start time of the row's session. With ``once``, a key's rows that are
    equal in time and in that column are copies, and one of them is kept.

    Rows are cut into order buckets, so a hot key is split across tasks. Times
    alone tell each bucket's last time and last session start; a marker row
    carries both into the key's next bucket, where one window labels the rows.
    Whole rows are therefore shuffled once.
    """
    rows = add_order_bucket(df, ts_col, name="_sb")
    ts, prev = F.col(ts_col), lambda w: F.lag(ts_col).over(w)
    starts = lambda w: F.when(prev(w).isNull() | (ts - prev(w) > F.lit(gap_ms)), ts)

    w_times = Window.partitionBy(*keys, "_sb").orderBy(ts_col)
    per_bucket = (rows.select(*keys, "_sb", ts_col).withColumn("_start", starts(w_times))
                  .groupBy(*keys, "_sb").agg(F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"),
                                             F.max("_start").alias("_start")))
    by_bucket = Window.partitionBy(*keys).orderBy("_sb")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    # A bucket's first row starts no session when it is close to the bucket before.
    goes_on = (F.col("_start") == F.col("_first")) & (F.col("_first") - F.col("_before") <= F.lit(gap_ms))
    markers = (per_bucket.withColumn("_before", F.max("_last").over(before))
               .withColumn("_start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("_start")))
               .select(*keys, "_sb", F.col("_before").alias(ts_col), F.max("_start").over(before).alias("_carried"),
                       F.lit(True).alias("_marker"))
               .where(ts.isNotNull()))

    w = Window.partitionBy(*keys, "_sb").orderBy(ts_col, *([once] if once else []))
    copy = F.coalesce((F.lag(once).over(w) == F.col(once)) & (prev(w) == ts), F.lit(False)) if once else F.lit(False)
    marked = rows.withColumn("_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
    labelled = (marked.select("*", F.when(F.col("_marker"), F.col("_carried")).otherwise(starts(w)).alias("_start"),
                              copy.alias("_copy"))
                .withColumn("_session", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return labelled.where(~F.col("_marker") & ~F.col("_copy")).drop("_sb", "_marker", "_carried", "_start", "_copy")
