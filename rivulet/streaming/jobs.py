"""Structured Streaming forms of the click jobs.

Each ``start_*`` function takes a streaming DataFrame (for example from
:func:`rivulet.sources.tables.load_stream` or a Kafka source turned into the
archive schema), an output folder and a checkpoint folder, and returns the
started query. Results are written per micro-batch into
``<output>/batch_id=<n>`` with overwrite, so a batch retried after a failure
replaces its own output and a restart from the checkpoint neither repeats
nor loses rows. Read the results back with :func:`read_output`.

Windows close on Spark's watermark: the largest event time of earlier
micro-batches minus the tolerated delay. A window is emitted once, in the
micro-batch after the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.functions.parse import parse_clicks
from rivulet.functions.strings import words
from rivulet.session import run_folder
from rivulet.sources.log_archive import LOG_COLUMNS, RECORD_KEY
from rivulet.sources.tables import load_stream


def read_output(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Everything the query has committed so far, without the batch column.
    Give the output ``schema`` to read a folder that may not hold data files yet."""
    reader = spark.read.schema(f"{schema}, batch_id long") if schema else spark.read
    return reader.parquet(path).drop("batch_id")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The output of the last micro-batch, for queries that report everything anew each time."""
    rows = spark.read.parquet(path)
    return rows.where(F.col("batch_id") == rows.select(F.max("batch_id")).scalar()).drop("batch_id")


def _per_batch_writer(path: str, transform: Callable[[DataFrame], DataFrame]):
    def write(batch_df: DataFrame, batch_id: int) -> None:
        transform(batch_df).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _start(df: DataFrame, path: str, checkpoint: str, transform: Callable[[DataFrame], DataFrame],
           mode: str = "append", available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(_per_batch_writer(path, transform))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def with_event_time(clicks: DataFrame, delay: str, ts_col: str = "ts_ms") -> DataFrame:
    """Add the event-time column ``ts`` from epoch milliseconds and declare the
    tolerated disorder; a stream that already has ``ts`` keeps its own."""
    if "ts" in clicks.columns:
        return clicks
    return clicks.withColumn("ts", F.timestamp_millis(F.col(ts_col))).withWatermark("ts", delay)


def once(rows: DataFrame, keys: list[str], horizon: str | None, ts_col: str = "ts_ms") -> DataFrame:
    """Keep one of the rows that are equal in ``keys``.

    Without a ``horizon`` every key is remembered, and no row is lost however
    late it comes. With one, keys are forgotten after that much event time, and
    rows that come later than that are dropped.
    """
    if horizon is None:
        return rows.dropDuplicates(keys)
    timed = rows.withColumn("_once_ts", F.timestamp_millis(ts_col) if ts_col == "ts_ms" else F.col(ts_col))
    return timed.withWatermark("_once_ts", horizon).dropDuplicatesWithinWatermark(keys).drop("_once_ts")


def rank_windows(n: int) -> Callable[[DataFrame], DataFrame]:
    """The ``n`` most viewed URLs of each window, from counts per window and URL."""
    def rank(batch: DataFrame) -> DataFrame:
        w = Window.partitionBy("window_start").orderBy(F.desc("cnt"), F.asc("url"))
        flat = batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                            "url", "cnt")
        return flat.withColumn("rn", F.row_number().over(w).cast("int")).where(F.col("rn") <= n)
    return rank


def start_top_urls(clicks: DataFrame, path: str, checkpoint: str, size: str = "10 seconds",
                   slide: str = "5 seconds", delay: str = "2 seconds", n: int = 2,
                   available_now: bool = True) -> StreamingQuery:
    """The ``n`` most viewed URLs of every sliding window, emitted once per
    window when it closes. Counting is a streaming aggregate; each batch's
    closed windows are ranked with a per-window group limit. Clicks without a
    URL advance the watermark, so they are left out only after counting."""
    counts = (with_event_time(clicks, delay)
              .groupBy(F.window("ts", size, slide), "url").agg(F.count(F.lit(1)).alias("cnt")))
    return _start(counts, path, checkpoint, lambda b: rank_windows(n)(b.where(F.col("url").isNotNull())),
                  available_now=available_now)


def start_url_view_counts(clicks: DataFrame, path: str, checkpoint: str, size: str = "10 seconds",
                          delay: str = "2 seconds", available_now: bool = True) -> StreamingQuery:
    """Views per URL per tumbling window, each window emitted once when it closes."""
    counts = (with_event_time(clicks, delay)
              .groupBy(F.window("ts", size), "url").agg(F.count(F.lit(1)).alias("cnt")))
    return _start(counts, path, checkpoint, lambda b: b.where(F.col("url").isNotNull()).select(
        "url", "cnt", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")),
        available_now=available_now)


def start_window_uv(clicks: DataFrame, path: str, checkpoint: str, size: str = "10 seconds",
                    delay: str = "2 seconds", available_now: bool = True) -> StreamingQuery:
    """Exact distinct users per tumbling window: a (window, user) aggregate
    chained into a per-window count, both closed by the watermark."""
    per_user = (with_event_time(clicks, delay).groupBy(F.window("ts", size).alias("w"), "user_name")
                .agg(F.count(F.lit(1)).alias("pv")))
    uv = per_user.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
    return _start(uv, path, checkpoint, lambda b: b.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv"),
        available_now=available_now)


def start_dedup(clicks: DataFrame, path: str, checkpoint: str, horizon: str | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Drop re-delivered copies (equal ``seq``); see :func:`once` for ``horizon``."""
    return _start(once(clicks, ["seq"], horizon), path, checkpoint, lambda b: b, available_now=available_now)


def start_global_top_users(clicks: DataFrame, path: str, checkpoint: str, n: int = 2,
                           available_now: bool = True) -> StreamingQuery:
    """The ``n`` users with most clicks, re-ranked after every micro-batch
    from the running counts (complete output of a streaming aggregate)."""
    counts = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))

    def rank(batch: DataFrame) -> DataFrame:
        top = batch.orderBy(F.desc("cnt"), F.asc("user_name")).limit(n)
        rn = F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("user_name"))).cast("int")
        return top.select(rn.alias("rn"), "user_name", "cnt")

    return _start(counts, path, checkpoint, rank, mode="complete", available_now=available_now)


def start_payment_reconcile(app: DataFrame, provider: DataFrame, path: str, checkpoint: str,
                            wait: str = "5 seconds", available_now: bool = True) -> StreamingQuery:
    """Reconcile two payment feeds: a stream-stream full outer join on order id
    with both times within ``wait`` of each other. A side with no partner is
    emitted as missing once the watermark shows the wait has passed."""
    a = (with_event_time(app, wait).dropDuplicatesWithinWatermark(["order_id"])
         .select(F.col("order_id").alias("a_id"), F.col("ts_ms").alias("app_ts_ms"), F.col("ts").alias("a_ts")))
    p = (with_event_time(provider, wait).dropDuplicatesWithinWatermark(["order_id"])
         .select(F.col("order_id").alias("p_id"), F.col("ts_ms").alias("provider_ts_ms"), F.col("ts").alias("p_ts")))
    cond = F.expr(f"a_id = p_id AND p_ts BETWEEN a_ts - INTERVAL {wait} AND a_ts + INTERVAL {wait}")
    joined = a.join(p, cond, "fullOuter")

    def label(batch: DataFrame) -> DataFrame:
        status = (F.when(F.col("a_id").isNotNull() & F.col("p_id").isNotNull(), F.lit("matched"))
                  .when(F.col("a_id").isNotNull(), F.lit("missing_provider")).otherwise(F.lit("missing_app")))
        return batch.select(F.coalesce("a_id", "p_id").alias("order_id"), status.alias("status"),
                            "app_ts_ms", "provider_ts_ms")

    return _start(joined, path, checkpoint, label, available_now=available_now)


def start_click_log_ingest(log: DataFrame, path: str, quarantine_path: str, checkpoint: str,
                           topics=("web-clicks", "app-clicks"), horizon: str | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Parse click lines from the log as they arrive. Copies of a record
    (same topic, partition, offset) count once (see :func:`once`); parsed
    clicks and quarantined records go to their own folders per micro-batch."""
    records = once(log.where(F.col("topic").isin(list(topics))), RECORD_KEY, horizon, "timestamp")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        clicks, rejects = parse_clicks(batch_df, "value", keep=["topic", "partition", "offset"])
        clicks.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


WORD_COUNT_SCHEMA = "line_id long, pos int, word string, cnt long"


def _count_words(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else 0
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["line_id", "pos"])
    rows["cnt"] = range(seen + 1, seen + len(rows) + 1)
    state.update((seen + len(rows),))
    yield rows[["line_id", "pos", "word", "cnt"]]


def start_word_count_running(lines: DataFrame, path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """For each word occurrence, the word's count so far. The count per word
    is kept in the query's state store, so it survives restarts; lines are
    taken in ``line_id`` order within each micro-batch."""
    occ = (lines.select("line_id", F.posexplode(words("line")).alias("_p", "word"))
           .select("line_id", (F.col("_p") + 1).cast("int").alias("pos"), "word"))
    counted = occ.groupBy("word").applyInPandasWithState(
        _count_words, WORD_COUNT_SCHEMA, "seen long", "append", GroupStateTimeout.NoTimeout)
    return _start(counted, path, checkpoint, lambda b: b, available_now=available_now)


RUNNING_MAX_SCHEMA = "user_name string, step long, seq long, url string, max_ts_ms long"


def _running_max(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    step, first_url, best = state.get if state.exists else (0, None, None)
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq")
    if step == 0:
        first_url = rows["url"].iloc[0]
    running = rows["ts_ms"].cummax()
    if best is not None:
        running = running.clip(lower=best)
    out = pd.DataFrame({"user_name": key[0], "step": range(step + 1, step + len(rows) + 1),
                        "seq": rows["seq"].to_numpy(), "url": first_url, "max_ts_ms": running.to_numpy()})
    state.update((step + len(rows), first_url, int(running.iloc[-1])))
    yield out


def start_running_max(clicks: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per user and arriving row: the running maximum event time, with the URL
    of the user's first row; per-user state survives restarts. Rows are taken
    in ``seq`` order within each micro-batch."""
    out = clicks.groupBy("user_name").applyInPandasWithState(
        _running_max, RUNNING_MAX_SCHEMA, "step long, first_url string, best long", "append",
        GroupStateTimeout.NoTimeout)
    return _start(out, path, checkpoint, lambda b: b, available_now=available_now)


FOLLOWUP_SCHEMA = "kind string, user_name string, ts_ms long"


def _event_time_followups(delay_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for rows in batches:
                pending |= set((rows["ts_ms"] + delay_ms).tolist())
        # Times the watermark has passed can have no timer: they are due now.
        mark = state.getCurrentWatermarkMs()
        due = sorted(t for t in pending if t <= mark)
        pending -= set(due)
        if due:
            yield pd.DataFrame({"kind": "followup", "user_name": key[0], "ts_ms": due})
        if pending:
            state.update((sorted(pending),))
            state.setTimeoutTimestamp(min(pending))
        else:
            state.remove()
    return run


def start_event_time_followup(clicks: DataFrame, path: str, checkpoint: str, delay_ms: int = 10_000,
                              disorder: str = "2 seconds", available_now: bool = True) -> StreamingQuery:
    """For each click an ``arrival`` row, and one ``followup`` row per distinct
    (user, time + ``delay_ms``) fired by an event-time timer once the
    watermark passes it; all due follow-ups of a user fire together. A click
    later than ``disorder`` has its arrival row, but no follow-up."""
    timed = with_event_time(clicks, disorder).select("user_name", "ts_ms", "ts")
    followups = timed.groupBy("user_name").applyInPandasWithState(
        _event_time_followups(delay_ms), FOLLOWUP_SCHEMA, "pending array<long>", "append",
        GroupStateTimeout.EventTimeTimeout)
    arrivals = clicks.select(F.lit("arrival").alias("kind"), "user_name", "ts_ms")
    return _start(arrivals.union(followups), path, checkpoint, lambda b: b, available_now=available_now)


PROCESSING_FOLLOWUP_SCHEMA = "kind string, user_name string, seq long, at_ms long"


def _processing_time_followups(delay_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seqs, dues = (list(state.get[0]), list(state.get[1])) if state.exists else ([], [])
        now = state.getCurrentProcessingTimeMs()
        if not state.hasTimedOut:
            rows = pd.concat(list(batches), ignore_index=True)
            seqs += rows["seq"].tolist()
            dues += [now + delay_ms] * len(rows)
            yield pd.DataFrame({"kind": "arrival", "user_name": key[0], "seq": rows["seq"].to_numpy(), "at_ms": now})
        ready = [i for i, d in enumerate(dues) if d <= now]
        if ready:
            yield pd.DataFrame({"kind": "followup", "user_name": key[0], "seq": [seqs[i] for i in ready],
                                "at_ms": now})
        keep = [i for i, d in enumerate(dues) if d > now]
        if keep:
            state.update(([seqs[i] for i in keep], [dues[i] for i in keep]))
            state.setTimeoutDuration(max(1, min(dues[i] for i in keep) - now))
        else:
            state.remove()
    return run


def start_processing_time_followup(clicks: DataFrame, path: str, checkpoint: str, delay_ms: int = 10_000,
                                   interval: str = "1 second") -> StreamingQuery:
    """For each click an ``arrival`` row now and a ``followup`` row once
    ``delay_ms`` of wall-clock time have passed (checked every ``interval``)."""
    out = clicks.select("user_name", "seq").groupBy("user_name").applyInPandasWithState(
        _processing_time_followups(delay_ms), PROCESSING_FOLLOWUP_SCHEMA, "seqs array<long>, dues array<long>",
        "append", GroupStateTimeout.ProcessingTimeTimeout)
    return _start(out, path, checkpoint, lambda b: b, available_now=False, interval=interval)


def start_union_feeds(visits: DataFrame, log: DataFrame, path: str, checkpoint: str, disorder: str = "2 seconds",
                      available_now: bool = True) -> StreamingQuery:
    """Merge clicks from ``visits`` and clicks parsed from the log into one
    stream, duplicates kept. Each input declares its own watermark; the
    merged stream's event-time progress is the slower input's (Spark's
    default minimum policy)."""
    a = with_event_time(visits.select(F.lit("visits").alias("feed"), "user_name", "url", "ts_ms"), disorder)
    clicks, _ = parse_clicks(log.where(F.col("topic").isin("web-clicks", "app-clicks")), "value")
    b = with_event_time(clicks.select(F.lit("log").alias("feed"), "user_name", "url", "ts_ms"), disorder)
    return _start(a.unionByName(b).drop("ts"), path, checkpoint, lambda x: x, available_now=available_now)


def synthetic_click_stream(spark: SparkSession, users: DataFrame, urls: DataFrame, rows_per_second: int,
                           seed: int = 42, step_ms: int = 1_000, t0_ms: int = 0) -> DataFrame:
    """A load-test click stream at ``rows_per_second``: row ``id`` of Spark's
    rate source takes its user and URL by seeded hashes of ``id`` (as the
    batch generator does), and time ``t0_ms + id * step_ms``."""
    from rivulet.plans.row_jobs import indexed_values

    # Number the lists once; the checkpoint (in the cluster's shared
    # checkpoint folder) keeps every micro-batch from recomputing them.
    u = indexed_values(users, "user_name").checkpoint(eager=True)
    r = indexed_values(urls, "url").checkpoint(eager=True)
    ku = u.select(F.count(F.lit(1))).first()[0]
    kr = r.select(F.count(F.lit(1))).first()[0]
    ids = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
           .select(F.col("value").alias("id"),
                   F.pmod(F.xxhash64(F.col("value"), F.lit(seed), F.lit(1)), F.lit(ku)).alias("_ui"),
                   F.pmod(F.xxhash64(F.col("value"), F.lit(seed), F.lit(2)), F.lit(kr)).alias("_ri")))
    out = ids.join(u.withColumnRenamed("_idx", "_ui"), "_ui").join(r.withColumnRenamed("_idx", "_ri"), "_ri")
    return out.select("id", "user_name", "url", (F.lit(t0_ms) + F.col("id") * F.lit(step_ms)).alias("ts_ms"))


def start_live_top_urls_from_log(log: DataFrame, path: str, checkpoint: str, topics=("web-clicks", "app-clicks"),
                                 size: str = "10 seconds", slide: str = "5 seconds", n: int = 2,
                                 available_now: bool = True) -> StreamingQuery:
    """End to end: parse click lines from the log stream and report the top
    ``n`` URLs per sliding window.

    Every parsed record counts however late it comes, so windows stay open:
    each micro-batch writes the ranking of all windows so far, and the latest
    one holds (see :func:`read_latest`). Unparsable records are left out here;
    the ingest job keeps them in its quarantine.
    """
    records = once(log.where(F.col("topic").isin(list(topics))), RECORD_KEY, None)
    clicks, _ = parse_clicks(records, "value", keep=["topic", "partition", "offset"])
    counts = clicks.groupBy(F.window(F.timestamp_millis("ts_ms"), size, slide), "url").agg(F.count(F.lit(1)).alias("cnt"))
    return _start(counts, path, checkpoint, rank_windows(n), mode="complete", available_now=available_now)


def start_log_archive(log: DataFrame, path: str, checkpoint: str, topics: Sequence[str],
                      available_now: bool = True) -> StreamingQuery:
    """Land every record of the ``topics`` in a table partitioned by topic and
    UTC day, unchanged. Redelivered copies count once. The file sink's own log
    makes a restart neither repeat nor lose records."""
    records = once(log.where(F.col("topic").isin(list(topics))), RECORD_KEY, None)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86_400)).cast("int"))
    writer = (records.select(*LOG_COLUMNS, day.alias("day")).writeStream.format("parquet").partitionBy("topic", "day")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def log_topic_archive(spark: SparkSession, folder: str, topics: Sequence[str] = ("web-clicks", "app-clicks")) -> DataFrame:
    """The click topics of the recorded log, landed in a dated archive table and read back."""
    out = run_folder(spark, "log-archive")
    start_log_archive(load_stream(spark, folder, "log_records"), f"{out}/table", f"{out}/checkpoint",
                      topics).awaitTermination()
    schema = "partition int, offset long, timestamp timestamp, key string, value string, topic string, day date"
    return spark.read.schema(schema).parquet(f"{out}/table").select(*LOG_COLUMNS, "day")


LOG_TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT topic, partition, "offset" AS offset, timestamp, key, value, CAST(timestamp AS DATE) AS day
FROM log_records WHERE topic IN ('web-clicks', 'app-clicks')
"""


def start_click_log_relay(log: DataFrame, source_topic: str, checkpoint: str, path: str | None = None,
                          bootstrap_servers: str | None = None, target_topic: str | None = None,
                          horizon: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Relay click records of ``source_topic`` re-rendered as ``user, url, ts``.

    With ``bootstrap_servers`` and ``target_topic`` the messages go to that
    topic through Spark's Kafka sink; otherwise each micro-batch is written
    to ``path``. Unparsable records are not relayed; the checkpoint makes a
    restart resume after the last relayed micro-batch.
    """
    from rivulet.functions.parse import render_click

    records = once(log.where(F.col("topic") == source_topic), RECORD_KEY, horizon, "timestamp")
    clicks, _ = parse_clicks(records, "value", keep=["partition", "offset", "key"])
    messages = clicks.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key",
                             render_click().alias("value"))
    if bootstrap_servers and target_topic:
        writer = (messages.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", target_topic)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()
    if not path:
        raise ValueError("give a target topic or an output path")
    return _start(messages, path, checkpoint, lambda b: b, available_now=available_now)


# Per-user processors below keep a small state per user in the query's state
# store (so it survives restarts) and take rows in arrival order. Jobs that need
# event-time order are in rivulet.streaming.ordered.

PREVIOUS_EVENT_SCHEMA = "user_name string, seq long, url string, prev_url string, prev_seq long"


def _previous_event(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    last_seq, last_url = state.get if state.exists else (None, None)
    prev_seq = [last_seq] + rows["seq"].tolist()[:-1]
    prev_url = [last_url] + rows["url"].tolist()[:-1]
    state.update((int(rows["seq"].iloc[-1]), rows["url"].iloc[-1]))
    yield pd.DataFrame({"user_name": key[0], "seq": rows["seq"].to_numpy(), "url": rows["url"].to_numpy(),
                        "prev_url": prev_url, "prev_seq": pd.array(prev_seq, dtype="Int64")})


def start_previous_event(clicks: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each click with the same user's previous click in arrival order."""
    out = clicks.select("user_name", "seq", "url").groupBy("user_name").applyInPandasWithState(
        _previous_event, PREVIOUS_EVENT_SCHEMA, "last_seq long, last_url string", "append",
        GroupStateTimeout.NoTimeout)
    return _start(out, path, checkpoint, lambda b: b, available_now=available_now)


CHANGELOG_SCHEMA = "user_name string, step long, change string, cnt long"


def _url_count_changelog(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    step, cnt = state.get if state.exists else (0, 0)
    out = []
    for url in rows["url"]:
        step += 1
        if step == 1:
            cnt = 0 if url is None else 1
            out.append((step, "+I", cnt))
        elif url is not None:
            out.append((step, "-U", cnt))
            cnt += 1
            out.append((step, "+U", cnt))
    state.update((step, cnt))
    yield pd.DataFrame({"user_name": key[0], "step": [o[0] for o in out], "change": [o[1] for o in out],
                        "cnt": [o[2] for o in out]})


def start_user_url_count_changelog(clicks: DataFrame, path: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Per-user count of non-null URLs as a changelog (``+I``, then ``-U``/``+U``
    pairs), continuing across micro-batches and restarts."""
    out = clicks.select("user_name", "seq", "url").groupBy("user_name").applyInPandasWithState(
        _url_count_changelog, CHANGELOG_SCHEMA, "step long, cnt long", "append", GroupStateTimeout.NoTimeout)
    return _start(out, path, checkpoint, lambda b: b, available_now=available_now)


def start_session_count(clicks: DataFrame, path: str, checkpoint: str, gap: str = "5 seconds",
                        delay: str = "2 seconds", available_now: bool = True) -> StreamingQuery:
    """Clicks per user session (a session ends after ``gap`` without a click),
    each session emitted once the watermark passes its end."""
    sessions = (with_event_time(clicks, delay).groupBy(F.session_window("ts", gap).alias("s"), "user_name")
                .agg(F.count(F.lit(1)).alias("cnt")))
    return _start(sessions, path, checkpoint, lambda b: b.select(
        "user_name", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "cnt"),
        available_now=available_now)


PROFILE_SCHEMA = ("user_name string, step long, seq long, cnt long, url_cnt long, first_url string, "
                  "last_ts_ms long")


def _running_profile(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    if state.exists:
        step, first_url, urls, counts = state.get
        per_url = dict(zip(urls, counts))
    else:
        step, first_url, per_url = 0, rows["url"].iloc[0], {}
    steps, url_cnts = [], []
    for url in rows["url"]:
        step += 1
        steps.append(step)
        if url is None:
            url_cnts.append(None)
        else:
            per_url[url] = per_url.get(url, 0) + 1
            url_cnts.append(per_url[url])
    state.update((step, first_url, list(per_url), list(per_url.values())))
    yield pd.DataFrame({"user_name": key[0], "step": steps, "seq": rows["seq"].to_numpy(), "cnt": steps,
                        "url_cnt": pd.array(url_cnts, dtype="Int64"), "first_url": first_url,
                        "last_ts_ms": rows["ts_ms"].to_numpy()})


def start_running_profile(clicks: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per user and arriving row: visits so far, visits of this URL so far, the
    first URL and this row's time; the per-user profile (with its URL counts)
    lives in the state store and survives restarts."""
    out = clicks.select("user_name", "seq", "url", "ts_ms").groupBy("user_name").applyInPandasWithState(
        _running_profile, PROFILE_SCHEMA, "step long, first_url string, urls array<string>, counts array<long>",
        "append", GroupStateTimeout.NoTimeout)
    return _start(out, path, checkpoint, lambda b: b, available_now=available_now)


def start_most_active_user(clicks: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The user with the most clicks so far (ties to the user whose last click
    arrived later), re-decided after every micro-batch from running counts."""
    counts = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"), F.max("seq").alias("_last"))
    return _start(counts, path, checkpoint,
                  lambda b: b.orderBy(F.desc("cnt"), F.desc("_last")).limit(1).select("user_name", "cnt"),
                  mode="complete", available_now=available_now)
