"""Reading a partitioned message log: live topics or an archive of one.

The archive has the message-log schema ``topic, partition, offset,
timestamp, key, value``. A record is identified by (topic, partition,
offset); an archive may hold copies of a record, which count once.

The same selections work on a live log through Spark's Kafka source:
:func:`read_live_log` subscribes to chosen partitions and starts each one at
its first record, an offset or a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parse import parse_clicks

RECORD_KEY = ["topic", "partition", "offset"]
LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]

#: The Kafka source's number for a partition's first offset.
EARLIEST = -2


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); archive copies collapse."""
    return log.dropDuplicates(RECORD_KEY)


def read_partitions(log: DataFrame, topic: str, partitions: Iterable[int]) -> DataFrame:
    """Records of the chosen partitions of one topic, each once.

    The filter is on plain columns, so on a partitioned archive it prunes
    files and on Parquet it is pushed into the scan.
    """
    parts = sorted(set(int(p) for p in partitions))
    chosen = log.where((F.col("topic") == topic) & F.col("partition").isin(parts))
    return distinct_records(chosen).select(*LOG_COLUMNS)


def replay_from_offset(log: DataFrame, topic: str, start_offset: int) -> DataFrame:
    """Every partition of ``topic`` from ``start_offset`` on, inclusive, each record once."""
    chosen = log.where((F.col("topic") == topic) & (F.col("offset") >= F.lit(start_offset)))
    return distinct_records(chosen).select(*LOG_COLUMNS)


def replay_from_time(log: DataFrame, topic: str, instant) -> DataFrame:
    """Each partition of ``topic`` from its first offset whose timestamp is at or
    after ``instant``, then every later record whatever its timestamp.

    The start offsets are one row per partition (a topic has a fixed, small
    number of partitions), so joining them back is a broadcast of a table
    whose size is bounded by the partition count.
    """
    records = log.where(F.col("topic") == topic)
    at = F.lit(instant).cast("timestamp")
    starts = (records.where(F.col("timestamp") >= at)
              .groupBy("partition").agg(F.min("offset").alias("_start")))
    return (distinct_records(records)
            .join(F.broadcast(starts), "partition")
            .where(F.col("offset") >= F.col("_start"))
            .select(*LOG_COLUMNS))


def parse_log_clicks(log: DataFrame, topics: Iterable[str] = ("web-clicks", "app-clicks")) -> tuple[DataFrame, DataFrame]:
    """Parse click lines of the click topics, each distinct record once.

    Returns ``(clicks, quarantine)``: clicks with ``user_name, url, ts_ms,
    topic, partition, offset``, and the records that did not parse with
    their identity, key and raw value.
    """
    records = distinct_records(log.where(F.col("topic").isin(list(topics))))
    clicks, rejects = parse_clicks(records, "value", keep=["topic", "partition", "offset", "key"])
    return clicks.drop("key"), rejects


def order_lag(log: DataFrame) -> DataFrame:
    """Per distinct record: how far its timestamp lies behind the largest
    timestamp of earlier offsets in its partition, in ms (0 when not behind)."""
    from rivulet.operators.ordered import prior_max

    records = distinct_records(log).select("topic", "partition", "offset",
                                           F.unix_millis("timestamp").alias("_ts"))
    with_prior = prior_max(records, "offset", "_ts", keys=["topic", "partition"], out="_prior")
    lag = F.greatest(F.lit(0), F.coalesce(F.col("_prior") - F.col("_ts"), F.lit(0)))
    return with_prior.select("topic", "partition", "offset", lag.cast("long").alias("lag_ms"))


def kafka_options(bootstrap_servers: str, starts: dict[str, dict[int, int | datetime]]) -> list[dict[str, str]]:
    """Options for ``spark.readStream.format("kafka")`` that read the partitions
    named in ``starts`` (by topic), each from its own position: an offset,
    ``EARLIEST``, or a time (UTC if it names no zone), which means the first
    offset with a timestamp at or after it.

    One Kafka source starts either by offsets or by times, so there is one set of
    options for each kind in use.
    """
    offsets, times = {}, {}
    for topic, positions in starts.items():
        for partition, at in positions.items():
            if isinstance(at, datetime):
                utc = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
                times.setdefault(topic, {})[partition] = round(utc.timestamp() * 1000)
            else:
                offsets.setdefault(topic, {})[partition] = int(at)
    return [{"kafka.bootstrap.servers": bootstrap_servers,
             "assign": json.dumps({topic: sorted(at) for topic, at in positions.items()}),
             option: json.dumps(positions), "startingOffsetsByTimestampStrategy": "latest"}
            for option, positions in (("startingOffsets", offsets), ("startingOffsetsByTimestamp", times)) if positions]


def read_live_log(spark: SparkSession, bootstrap_servers: str, starts: dict[str, dict[int, int | datetime]]) -> DataFrame:
    """Stream the partitions in ``starts`` (see :func:`kafka_options`) with the
    archive's columns. Needs Spark's Kafka connector on the classpath."""
    sources = [as_log_schema(spark.readStream.format("kafka").options(**options).load())
               for options in kafka_options(bootstrap_servers, starts)]
    return reduce(DataFrame.unionByName, sources)


def as_log_schema(kafka_df: DataFrame) -> DataFrame:
    """Turn the Kafka source's binary key and value into the archive schema."""
    return kafka_df.select("topic", "partition", "offset", "timestamp",
                           F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))
