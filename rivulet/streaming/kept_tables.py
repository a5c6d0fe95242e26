"""Live jobs that keep what they need from earlier micro-batches in tables of their own.

Spark's state store drops rows that come after the watermark, and a join that must
remember everything never shrinks there. These jobs write what they carry on to a
folder per micro-batch instead. A micro-batch reads only what earlier ones wrote and
overwrites its own folders, so repeating it after a failure changes nothing, and a
restart goes on where the checkpoint stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import windows as W

#: Counts of windows that may still change, and the largest event time so far in a row without a URL.
WINDOW_STATE = "url string, start_ms long, cnt long, top_ms long"


def _start(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    def once_read(batch: DataFrame, batch_id: int) -> None:
        # Every write below reads the rows again.
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(once_read).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _save(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_late_data_routing(clicks: DataFrame, path: str, late_path: str, state_path: str, checkpoint: str,
                            size_ms: int = 10_000, delay_ms: int = 2_000, lateness_ms: int = 60_000,
                            available_now: bool = True) -> StreamingQuery:
    """Clicks per URL and window, revised while late clicks still come.

    A count is written when its window closes, ``delay_ms`` after its end, and again
    by every micro-batch that adds late clicks to it; the latest (largest) one holds.
    Clicks that come over ``lateness_ms`` after that go to ``late_path`` with their
    window. Lateness is judged for each click by those that arrived before it, in
    order of ``seq``, so results don't depend on how micro-batches are cut. Clicks
    without a URL don't count, but advance time. ``state_path`` holds only the counts
    of windows that may still change.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = spark.read.schema(WINDOW_STATE).parquet(f"{state_path}/batch_id={batch_id - 1}") if batch_id else \
            spark.createDataFrame([], WINDOW_STATE)
        top, newest = state.agg(F.max("top_ms")).first()[0], batch.agg(F.max("ts_ms")).first()[0]
        now = max((t for t in (top, newest) if t is not None), default=None)
        end = F.col("start_ms") + F.lit(size_ms)

        def passed(mark: int | None, after_ms: int):
            """Whether the stream had come ``after_ms`` past a window's end when it had seen the time ``mark``."""
            return F.lit(False) if mark is None else end + F.lit(after_ms) <= F.lit(mark)

        given_up = delay_ms + lateness_ms
        rows = W.assign_windows(batch.select("seq", "url", "ts_ms"), "ts_ms", size_ms) \
            .join(W.window_cutoffs(batch, size_ms, None, given_up), "_we").where("url is not null") \
            .withColumnRenamed("_ws", "start_ms")
        too_late = W.closed_before() | passed(top, given_up)
        _save(rows.where(too_late).select("seq", "url", "ts_ms", *W.window_bounds("start_ms")), late_path, batch_id)

        added = rows.where(~too_late).groupBy("url", "start_ms").agg(F.count(F.lit(1)).alias("cnt"))
        counts = state.where("url is not null").select("url", "start_ms", "cnt", F.lit(False).alias("changed")) \
            .union(added.withColumn("changed", F.lit(True))) \
            .groupBy("url", "start_ms").agg(F.sum("cnt").alias("cnt"), F.max("changed").alias("changed"))
        due = passed(now, delay_ms) & (F.col("changed") | ~passed(top, delay_ms))
        _save(counts.where(due).withColumn("_we", end).select("url", *W.window_bounds("start_ms"), "cnt"), path, batch_id)
        carried = counts.where(~passed(now, given_up)).select("url", "start_ms", "cnt", F.lit(None).cast("long").alias("top_ms"))
        _save(carried.union(spark.createDataFrame([(None, None, None, now)], WINDOW_STATE)), state_path, batch_id)

    return _start(clicks, write, checkpoint, available_now)


#: Clicks of a URL and window by the tick that first reports them, how many of them an earlier micro-batch
#: counted, and the largest event time so far in a row without a URL.
TICK_STATE = "url string, start_ms long, tick int, earlier long, cnt long, top_ms long"

LIVE_COUNT_SCHEMA = "url string, window_start timestamp, window_end timestamp, report long, cnt long"


def start_live_url_counts(clicks: DataFrame, path: str, late_path: str, state_path: str, checkpoint: str,
                          size_ms: int = 10_000, tick_ms: int = 1_000, delay_ms: int = 2_000, lateness_ms: int = 60_000,
                          available_now: bool = True) -> StreamingQuery:
    """Clicks per URL and window while the window is still open, then corrections.

    The stream's time is the largest event time so far minus ``delay_ms``. When it
    reaches the window's ``k``-th tick, report ``k`` gives the clicks before that
    tick, if there are any; the last tick is the window's end. Each click that comes
    after the end raises the count by one in a report of its own. Those over
    ``lateness_ms`` after it go to ``late_path``.

    Each click is judged by those that arrived before it, in order of ``seq``, so
    reports don't depend on how micro-batches are cut, as long as rows of equal
    ``seq`` come together. ``state_path`` holds up to one row per tick for each URL
    of the windows that may still change.
    """
    ticks = size_ms // tick_ms
    end = F.col("start_ms") + F.lit(size_ms)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = spark.read.schema(TICK_STATE).parquet(f"{state_path}/batch_id={batch_id - 1}") if batch_id else \
            spark.createDataFrame([], TICK_STATE)
        top, newest = state.agg(F.max("top_ms")).first()[0], batch.agg(F.max("ts_ms")).first()[0]
        latest = max((t for t in (top, newest) if t is not None), default=None)
        before, now = (F.lit(None if t is None else t - delay_ms).cast("long") for t in (top, latest))

        mark = F.greatest("_progress", F.lit(top).cast("long")) - F.lit(delay_ms)
        rows = W.with_progress(batch.select("seq", "url", "ts_ms")).where("url is not null") \
            .withColumn("start_ms", W.floor_to("ts_ms", size_ms)).withColumn("mark", mark)
        given_up = F.coalesce(F.col("mark") >= end + F.lit(lateness_ms), F.lit(False))
        rows.persist()
        try:
            _save(rows.where(given_up).select("seq", "url", "ts_ms", *_bounds(end)), late_path, batch_id)
            # Clicks after the last tick share the number that follows it.
            tick = F.floor((F.greatest("ts_ms", "mark") - F.col("start_ms")) / F.lit(tick_ms)) + 1
            added = rows.where(~given_up).groupBy("url", "start_ms", F.least(tick, F.lit(ticks + 1)).cast("int").alias("tick")) \
                .agg(F.lit(0).cast("long").alias("earlier"), F.count(F.lit(1)).alias("cnt"))
            open_still = state.where("url is not null").where(F.coalesce(end + F.lit(lateness_ms) > before, F.lit(True)))
            counts = open_still.select("url", "start_ms", "tick", F.col("cnt").alias("earlier"), "cnt").union(added) \
                .groupBy("url", "start_ms", "tick").agg(F.sum("earlier").alias("earlier"), F.sum("cnt").alias("cnt"))
            _save(counts.withColumn("top_ms", F.lit(None).cast("long")).union(
                spark.createDataFrame([(None, None, None, None, None, latest)], TICK_STATE)), state_path, batch_id)
        finally:
            rows.unpersist()

        written = spark.read.schema(TICK_STATE).parquet(f"{state_path}/batch_id={batch_id}").where("url is not null")
        upto = [F.coalesce(F.sum(F.when(F.col("tick") <= k, F.col("cnt"))), F.lit(0)) for k in range(1, ticks + 1)]
        late = F.when(F.col("tick") > ticks, F.col("cnt")), F.when(F.col("tick") > ticks, F.col("earlier"))
        windows = written.groupBy("url", "start_ms").agg(
            F.array(*upto).alias("upto"), *(F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in zip(late, ("late", "reported"))))
        at = F.col("start_ms") + (F.col("k") + 1) * F.lit(tick_ms)
        on_time = windows.select("url", "start_ms", F.posexplode("upto").alias("k", "cnt")) \
            .where((F.col("cnt") > 0) & (at <= now) & F.coalesce(at > before, F.lit(True))) \
            .select("url", *_bounds(end), (F.col("k") + 1).cast("long").alias("report"), "cnt")
        corrected = windows.where("late > reported") \
            .withColumn("i", F.explode(F.sequence(F.col("reported") + 1, F.col("late")))) \
            .select("url", *_bounds(end), (F.col("i") + ticks).alias("report"), (F.col("upto")[ticks - 1] + F.col("i")).alias("cnt"))
        _save(on_time.union(corrected), path, batch_id)

    return _start(clicks, write, checkpoint, available_now)


def _bounds(end: Column) -> list[Column]:
    return [W.to_ts("start_ms").alias("window_start"), W.to_ts(end).alias("window_end")]


def start_history_join(actions: DataFrame, visits: DataFrame, path: str, history_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Pair every action with every click of the same user, whichever comes first.

    New rows of each side are joined with the other side's history and with each
    other, so each pair is written once. Both histories are kept in ``history_path``
    without a time limit and are read once per micro-batch.
    """
    def side(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), "user_name", "seq", "ts_ms")

    def pairs(rows: DataFrame, others: DataFrame) -> DataFrame:
        a, v = (df.where(F.col("kind") == kind).select("user_name", F.col("seq").alias(f"{kind}_seq"),
                                                       F.col("ts_ms").alias(f"{kind}_ts_ms"))
                for df, kind in ((rows, "action"), (others, "visit")))
        return a.join(v, "user_name")

    def write(batch: DataFrame, batch_id: int) -> None:
        _save(batch, history_path, batch_id)
        schema = "kind string, user_name string, seq long, ts_ms long"
        everything = batch.sparkSession.read.schema(f"{schema}, batch_id long").parquet(history_path)
        earlier = everything.where(F.col("batch_id") < batch_id).drop("batch_id")
        _save(pairs(batch, earlier.union(batch)).union(pairs(earlier, batch)), path, batch_id)

    return _start(side(actions, "action").union(side(visits, "visit")), write, checkpoint, available_now)
