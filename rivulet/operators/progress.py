"""How far several feeds have come together.

Feeds that are read side by side advance at their own pace. A report over all of
them can rely on a time only once every feed has passed it, so the slowest one counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators import windows as W
from rivulet.operators.ordered import add_order_bucket, prior_max


def _all_known(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns))


def with_common_progress(rows: DataFrame, feed: str, feeds: Sequence[str], delay_ms: int = 0) -> DataFrame:
    """Add ``mark_ms``, the time that all ``feeds`` had passed when a row arrived.

    It is the smallest of the feeds' largest ``ts_ms`` among rows of smaller ``seq``,
    minus ``delay_ms``, and null until each feed has delivered a row. The column
    ``feed`` names a row's feed; rows of other feeds get a mark, but don't move it.
    """
    found = add_order_bucket(rows, "seq", name="_feed_bucket")
    latest = [f"_latest_{i}" for i in range(len(feeds))]
    for name, column in zip(feeds, latest):
        found = prior_max(found, "seq", F.when(F.col(feed) == name, F.col("ts_ms")), out=column, bucket="_feed_bucket")
    slowest = F.least(*latest) if len(latest) > 1 else F.col(latest[0])
    return found.withColumn("mark_ms", F.when(_all_known(latest), slowest - F.lit(delay_ms))).drop("_feed_bucket", *latest)


def completed_windows(rows: DataFrame, feed: str, feeds: Sequence[str], size_ms: int, delay_ms: int = 0) -> DataFrame:
    """The arrival that completed each window: ``_ws``, ``_we`` and ``complete_seq``.

    A window is complete once every feed has delivered a row ``delay_ms`` or more
    after its end; ``complete_seq`` is null where one hasn't yet. There is one row per
    window in which any row falls. Rows aren't sorted: each feed has one first
    arrival per window end, and the latest of these counts.
    """
    windows = W.assign_windows(rows, "ts_ms", size_ms).select("_ws", "_we").distinct()
    passed = [f"_passed_{i}" for i in range(len(feeds))]
    for name, column in zip(feeds, passed):
        own = rows.select(F.when(F.col(feed) == name, F.col("seq")).alias("seq"), "ts_ms")
        windows = windows.join(W.window_cutoffs(own, size_ms, None, delay_ms).withColumnRenamed("_last_seq", column), "_we", "left")
    last = F.greatest(*passed) if len(passed) > 1 else F.col(passed[0])
    return windows.select("_ws", "_we", F.when(_all_known(passed), last).alias("complete_seq"))
