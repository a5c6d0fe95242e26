"""Order-dependent computations that stay parallel under skew.

A value "over all earlier rows" is naturally a window ordered by arrival with no
partition (one task for the whole table), or partitioned by user (one task for
a hot user). Neither survives a table where one user holds a third of the rows.

Instead rows are cut into ranges of the order column, *order buckets*. Bucket
numbers rise with the order column, so ordering by (bucket, order) is ordering
by order. Each bucket is summarised into one small row per key; a window over
those summaries gives "everything before this bucket", and a window inside
(key, bucket) finishes each row. Work per task is bounded by the bucket size,
whatever the key skew, and every step is a plain aggregate, window or join
that Spark partitions and spills on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_obucket"

#: Rows per order bucket. Large enough that bucket summaries stay small,
#: small enough that one bucket of one key fits a task comfortably.
ROWS_PER_BUCKET = 1_000_000

#: Quantiles that order buckets are laid out by, as a power of two.
QUANTILE_BITS = 9

_ROW_FRAMES = {"count", "sum", "max", "min", "prev_max"}


def _cols(names: Sequence[str] | str | None) -> list[str]:
    if names is None:
        return []
    if isinstance(names, str):
        return [names]
    return list(names)


def _window(keys: Sequence[str]):
    """A window spec partitioned by ``keys``, or unpartitioned when there are none."""
    return Window.partitionBy(*keys) if keys else Window


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named columns, treating null keys as equal."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def add_order_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                     name: str = BUCKET, min_buckets: int | None = None) -> DataFrame:
    """Add a bucket number that rises with ``order_col``: about
    ``rows_per_bucket`` rows per bucket however unevenly order values are
    spread, and at least ``min_buckets`` buckets (default: the session's
    default parallelism) so that small inputs still use every core.

    One scalar subquery takes the row count and ``2 ** QUANTILE_BITS`` evenly
    spaced quantiles. A row's place among them, refined linearly between two
    neighbours, is its share of the rows before it, so an outlier or a burst
    doesn't widen the other buckets. The plan stays lazy and no rows pass
    through the driver. Equal order values share a bucket.
    """
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    parts = 1 << QUANTILE_BITS
    bounds = F.percentile_approx(order_col, [i / parts for i in range(parts + 1)], 20 * parts)
    spread = df.select(F.struct(bounds.alias("bounds"), F.count(F.lit(1)).alias("rows"))).scalar()
    value, bound = F.col(order_col), lambda i: F.element_at(spread["bounds"], (i + 1).cast("int"))
    # Binary search for the last quantile at or below the value, one column per step.
    placed = df.withColumn("_ob_i", F.lit(0))
    for step in [1 << i for i in reversed(range(QUANTILE_BITS))]:
        at = F.col("_ob_i")
        placed = placed.withColumn("_ob_i", F.when(value >= bound(at + step), at + step).otherwise(at))
    low, high = bound(F.col("_ob_i")), bound(F.col("_ob_i") + 1)
    between = F.least(F.greatest((value - low) / F.greatest(high - low, F.lit(1)), F.lit(0.0)), F.lit(1.0))
    buckets = F.greatest(F.lit(max(1, int(min_buckets))), F.ceil(spread["rows"] / F.lit(rows_per_bucket)))
    return placed.withColumn(name, F.floor((F.col("_ob_i") + between) * buckets / parts).cast("long")).drop("_ob_i")


def _bucketed(df: DataFrame, order_col: str, rows_per_bucket: int, bucket: str | None) -> tuple[DataFrame, str]:
    """``df`` and its bucket column: the caller's ``bucket``, which rises with
    the order, or else a new one. Chained passes keep the caller's column
    itself, not a copy, so Spark knows rows that are already grouped by it."""
    if bucket is not None:
        return df, bucket
    return add_order_bucket(df, order_col, rows_per_bucket), BUCKET


def prior_max(df: DataFrame, order_col: str, value: str | Column, keys: Sequence[str] | str = (),
              out: str = "prior_max", rows_per_bucket: int = ROWS_PER_BUCKET,
              bucket: str | None = None) -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows (of the same ``keys``) whose
    integral ``order_col`` is strictly smaller; null when there is none.

    Rows with equal ``order_col`` see the same prior rows, so repeated
    deliveries of one row get one answer. Each (key, bucket) receives one
    marker row that carries the maximum of all earlier buckets and sorts just
    before the bucket's first row, so a single window finishes the job and
    the rows are shuffled once.
    """
    keys = _cols(keys)
    val = F.col(value) if isinstance(value, str) else value
    b, part = _bucketed(df, order_col, rows_per_bucket, bucket)
    b = b.withColumn("_pm_v", val)
    per_bucket = b.groupBy(*keys, part).agg(F.max("_pm_v").alias("_pm_b"),
                                            F.min(order_col).alias("_pm_first"))
    w_before = _window(keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    markers = per_bucket.select(
        *keys, part, (F.col("_pm_first") - 1).alias(order_col),
        F.max("_pm_b").over(w_before).alias("_pm_v"), F.lit(True).alias("_pm_marker"))
    rows = b.withColumn("_pm_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
    w_in = (Window.partitionBy(*keys, part).orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn(out, F.max("_pm_v").over(w_in))
            .where(~F.col("_pm_marker"))
            .drop("_pm_v", "_pm_marker", BUCKET))


def running(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str,
            aggs: dict[str, tuple[str, Column]], rows_per_bucket: int = ROWS_PER_BUCKET,
            bucket: str | None = None) -> DataFrame:
    """Add running aggregates over each key's rows in order, current row included.

    ``aggs`` maps an output name to ``(kind, expr)`` with kind in
    ``count``, ``sum``, ``max`` or ``min``; ``count`` counts non-null ``expr``.
    ``prev_max`` is the maximum over the earlier rows only (null for a key's
    first row).
    Rows tied in order are taken one by one, as a ROWS frame does.
    Chained passes over the same rows can share one ``bucket`` column
    (any column that rises with the first order column), which saves
    recomputing the bucket width over the previous pass.
    Max and min also work on structs, which gives running arg-max and first or
    last rows. As in :func:`prior_max`, one marker row per (key, bucket)
    carries the totals of earlier buckets into a single window.
    """
    keys, order_cols = _cols(keys), _cols(order_cols)
    kinds = {}
    for name, (kind, _) in aggs.items():
        if kind not in _ROW_FRAMES:
            raise ValueError(f"unsupported running aggregate {kind!r}")
        kinds[name] = {"count": "sum", "prev_max": "max"}.get(kind, kind)
    tmp = {name: f"_ra_{i}" for i, name in enumerate(aggs)}

    def value(kind: str, expr: Column) -> Column:
        return F.when(expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)) if kind == "count" else expr

    def agg(kind: str, c: str) -> Column:
        return {"sum": F.sum(c), "max": F.max(c), "min": F.min(c)}[kind]

    b, part = _bucketed(df, order_cols[0], rows_per_bucket, bucket)
    b = b.select("*", *[value(kind, expr).alias(tmp[name]) for name, (kind, expr) in aggs.items()])
    per_bucket = b.groupBy(*keys, part).agg(
        *[agg(kinds[name], tmp[name]).alias(tmp[name]) for name in aggs])
    w_before = _window(keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    markers = per_bucket.select(
        *keys, part, F.lit(0).alias("_ra_rank"),
        *[agg(kinds[name], tmp[name]).over(w_before).alias(tmp[name]) for name in aggs])
    rows = b.withColumn("_ra_rank", F.lit(1)).unionByName(markers, allowMissingColumns=True)
    w_in = Window.partitionBy(*keys, part).orderBy("_ra_rank", *order_cols)
    upto = {False: w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow),
            True: w_in.rowsBetween(Window.unboundedPreceding, -1)}
    outs = [agg(kinds[name], tmp[name]).over(upto[kind == "prev_max"]).alias(name)
            for name, (kind, _) in aggs.items()]
    return (rows.select("*", *outs)
            .where(F.col("_ra_rank") == 1)
            .drop("_ra_rank", BUCKET, *tmp.values()))


def with_lookback(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str,
                  k: int, rows_per_bucket: int = ROWS_PER_BUCKET,
                  bucket: str | None = None) -> tuple[DataFrame, list[str]]:
    """Prepare ``df`` for window functions that look back at most ``k`` rows
    within each key, without putting a whole key in one task.

    Returns ``(rows, partition_cols)``. ``rows`` holds every input row with
    ``_halo = false`` plus, for each (key, order bucket), copies of the key's
    ``k`` rows just before the bucket with ``_halo = true``. Run windows over
    ``Window.partitionBy(*partition_cols).orderBy(*order_cols)``, then keep
    the rows with ``_halo = false``. A frame reaching back at most ``k`` rows
    then sees exactly what a window partitioned by key alone would see.
    """
    keys, order_cols = _cols(keys), _cols(order_cols)
    b, part = _bucketed(df, order_cols[0], rows_per_bucket, bucket)
    b = b.withColumn(BUCKET, F.col(part))
    # The last k rows of each (key, bucket): at most k per bucket.
    w_desc = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order_cols])
    tail = b.withColumn("_lb_rn", F.row_number().over(w_desc)).where(F.col("_lb_rn") <= k).drop("_lb_rn")
    # Number the tails per key; a key has at most k rows per bucket here.
    tail = tail.withColumn("_lb_pos", F.row_number().over(_window(keys).orderBy(BUCKET, *order_cols)))
    first_pos = tail.groupBy(*keys, BUCKET).agg(F.min("_lb_pos").alias("_lb_target"))
    # A tail row at position q is among the k rows before every bucket whose
    # first tail position lies in q+1 .. q+k.
    halo = (tail.drop(BUCKET)
            .withColumn("_lb_target", F.explode(F.sequence(F.col("_lb_pos") + 1, F.col("_lb_pos") + k)))
            .drop("_lb_pos"))
    halo = join_on(halo, first_pos, [*keys, "_lb_target"]).drop("_lb_target").withColumn("_halo", F.lit(True))
    main = b.withColumn("_halo", F.lit(False))
    return main.unionByName(halo), [*keys, BUCKET]


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_halo")).drop("_halo", BUCKET)
