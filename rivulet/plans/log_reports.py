"""Jobs over the message-log archive ``log_records``.

Parsing, relaying, reading chosen partitions, replaying from an offset or a
time, routing to partitions, disorder statistics and the end-to-end top-URL
report. Each distinct record (topic, partition, offset) counts once. DuckDB
SQL stating the same result sits beside each function where it can be stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parse import parse_clicks, render_click
from rivulet.operators import windows as W
from rivulet.operators.ordered import prior_max
from rivulet.sources import log_archive as L
from rivulet.sources.tables import load

CLICK_TOPICS = ("web-clicks", "app-clicks")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "log_records")


def click_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks parsed from the click topics; :func:`click_log_quarantine`
    holds the records that do not parse."""
    clicks, _ = L.parse_log_clicks(_log(spark, folder), CLICK_TOPICS)
    return clicks.select("user_name", "url", "ts_ms", "topic", "partition", "offset")


def click_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Click-topic records that do not parse, with identity, key and raw value."""
    _, rejects = L.parse_log_clicks(_log(spark, folder), CLICK_TOPICS)
    return rejects


# DuckDB form of the click-line parser: drop one leading U+FEFF, split on
# commas, trim characters up to U+0020, require a signed 1-19 digit time.
_PARSED_SQL = r"""
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM log_records),
f AS (SELECT topic, partition, "offset", key,
             string_split(regexp_replace(value, '^' || chr(65279), ''), ',') AS parts
      FROM r WHERE value IS NOT NULL),
t AS (SELECT topic, partition, "offset", key,
             regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
             regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_text,
             len(parts) AS n FROM f),
p AS (SELECT topic, partition, "offset", key, user_name, url, TRY_CAST(ts_text AS BIGINT) AS ts_ms FROM t
      WHERE n >= 3 AND regexp_full_match(ts_text, '[+-]?[0-9]{1,19}') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL)
"""

CLICK_LOG_INGEST_SQL = _PARSED_SQL + """
SELECT user_name, url, ts_ms, topic, partition, "offset" AS offset FROM p WHERE topic IN ('web-clicks', 'app-clicks')
"""


def relay_clicks(log: DataFrame, source_topic: str) -> DataFrame:
    """Messages for relaying ``source_topic``: parsed clicks re-rendered as
    ``user, url, ts`` with their source partition, offset and key."""
    records = L.distinct_records(log.where(F.col("topic") == source_topic))
    clicks, _ = parse_clicks(records, "value", keep=["partition", "offset", "key"])
    return clicks.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key",
                         render_click().alias("value"))


def click_log_relay(spark: SparkSession, folder: str, source_topic: str = "web-clicks") -> DataFrame:
    """Click records of ``source_topic`` in one canonical line format."""
    return relay_clicks(_log(spark, folder), source_topic)


CLICK_LOG_RELAY_SQL = _PARSED_SQL + """
SELECT partition AS src_partition, "offset" AS src_offset, key,
       user_name || ', ' || url || ', ' || CAST(ts_ms AS VARCHAR) AS value
FROM p WHERE topic = 'web-clicks'
"""


def log_read_partition(spark: SparkSession, folder: str, topic: str = "web-clicks",
                       partitions: tuple[int, ...] = (0,)) -> DataFrame:
    """Records of the chosen partitions of one topic."""
    return L.read_partitions(_log(spark, folder), topic, partitions)


LOG_READ_PARTITION_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset" AS offset, timestamp, key, value
FROM log_records WHERE topic = 'web-clicks' AND partition IN (0)
"""


def log_replay_offset(spark: SparkSession, folder: str, topic: str = "web-clicks", start_offset: int = 60) -> DataFrame:
    """Every partition of a topic replayed from ``start_offset``, inclusive."""
    return L.replay_from_offset(_log(spark, folder), topic, start_offset)


LOG_REPLAY_OFFSET_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset" AS offset, timestamp, key, value
FROM log_records WHERE topic = 'web-clicks' AND "offset" >= 60
"""


def log_replay_time(spark: SparkSession, folder: str, topic: str = "web-clicks",
                    instant: str = "2026-05-05 00:00:00+00:00") -> DataFrame:
    """Each partition of a topic from its first offset at or after ``instant``
    (UTC), then every later record whatever its timestamp."""
    return L.replay_from_time(_log(spark, folder), topic, instant)


LOG_REPLAY_TIME_SQL = """
WITH s AS (SELECT partition, min("offset") AS o FROM log_records
           WHERE topic = 'web-clicks' AND timestamp >= TIMESTAMPTZ '2026-05-05 00:00:00+00' GROUP BY partition)
SELECT DISTINCT ON (l.topic, l.partition, l."offset") l.topic, l.partition, l."offset" AS offset, l.timestamp, l.key, l.value
FROM log_records l JOIN s ON l.partition = s.partition AND l."offset" >= s.o
WHERE l.topic = 'web-clicks'
"""


def routed_messages(log: DataFrame, marker: str = "[urgent]") -> DataFrame:
    """Each distinct record with the target partition: 0 when the value
    contains ``marker`` (exact, case-sensitive), 1 otherwise."""
    part = F.when(F.coalesce(F.col("value").contains(marker), F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    return L.distinct_records(log).select(
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), "key", "value", part.alias("partition"))


def routed_log_write(spark: SparkSession, folder: str, marker: str = "[urgent]") -> DataFrame:
    """Messages with the partition chosen by ``marker``; write them with
    :func:`rivulet.sinks.external.write_to_topic`."""
    return routed_messages(_log(spark, folder), marker)


ROUTED_LOG_WRITE_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM log_records)
SELECT topic AS src_topic, partition AS src_partition, "offset" AS src_offset, key, value,
       CASE WHEN coalesce(contains(value, '[urgent]'), false) THEN 0 ELSE 1 END AS partition
FROM r
"""


def delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of how far each record's timestamp lies behind
    the largest timestamp of earlier offsets in its partition.

    Lags come from the order-bucket running maximum; quantiles from Spark's
    mergeable percentile sketch with rank error about ``1 / accuracy``.
    """
    lags = L.order_lag(_log(spark, folder))
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    agg = lags.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"),
                                                F.max("lag_ms").alias("max_lag"))
    return agg.select("topic", "partition", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"), "max_lag")


def live_top_urls_from_log(spark: SparkSession, folder: str, size_ms: int = 10_000, slide_ms: int = 5_000,
                           n: int = 2) -> DataFrame:
    """Top ``n`` URLs per sliding window over clicks parsed from the log."""
    clicks, _ = L.parse_log_clicks(_log(spark, folder), CLICK_TOPICS)
    counts = W.window_counts(clicks.select("url", "ts_ms"), ["url"], size_ms, slide_ms)
    ranked = W.top_n(counts, ["window_start"], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select("window_start", "window_end", "url", "cnt", "rn")


LIVE_TOP_URLS_FROM_LOG_SQL = _PARSED_SQL + """,
w AS (SELECT url, ts_ms, ts_ms - (ts_ms % 5000 + 5000) % 5000 - i * 5000 AS ws FROM p, range(2) t(i)
      WHERE topic IN ('web-clicks', 'app-clicks')),
c AS (SELECT ws, url, count(*) AS cnt FROM w WHERE ws + 10000 > ts_ms GROUP BY ws, url),
rk AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rn FROM c)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, url, cnt, CAST(rn AS INTEGER) AS rn
FROM rk WHERE rn <= 2
"""


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of ``visits`` and clicks parsed from the log, merged with
    duplicates kept and the source feed named."""
    visits = load(spark, folder, "visits").select(F.lit("visits").alias("feed"), "user_name", "url", "ts_ms")
    clicks, _ = L.parse_log_clicks(_log(spark, folder), CLICK_TOPICS)
    return visits.unionByName(clicks.select(F.lit("log").alias("feed"), "user_name", "url", "ts_ms"))


UNION_FEEDS_SQL = _PARSED_SQL + """
SELECT 'visits' AS feed, user_name, url, ts_ms FROM visits
UNION ALL
SELECT 'log' AS feed, user_name, url, ts_ms FROM p WHERE topic IN ('web-clicks', 'app-clicks')
"""


def log_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The offsets missing between neighbouring records of each partition, with
    the times of the records around each gap.

    A partition of the log can hold most of the table, so the record before
    each one comes from a running maximum on ranges of offsets. Copies of a
    record see the same one before them, and only gaps are made distinct.
    """
    log = _log(spark, folder).select("topic", "partition", "offset", "timestamp")
    rows = prior_max(log, "offset", F.struct("offset", "timestamp"), keys=["topic", "partition"], out="_before")
    first, last = F.col("_before.offset") + 1, F.col("offset") - 1
    return rows.where(first <= last).select(
        "topic", "partition", first.alias("first_missing"), last.alias("last_missing"),
        (last - first + 1).alias("missing"), F.col("_before.timestamp").alias("before_ts"),
        F.col("timestamp").alias("after_ts")).distinct()


LOG_GAP_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset" AS o, timestamp AS t FROM log_records),
p AS (SELECT *, lag(o) OVER w AS po, lag(t) OVER w AS pt FROM r WINDOW w AS (PARTITION BY topic, partition ORDER BY o))
SELECT topic, partition, po + 1 AS first_missing, o - 1 AS last_missing, o - po - 1 AS missing, pt AS before_ts, t AS after_ts
FROM p WHERE o - po > 1
"""
