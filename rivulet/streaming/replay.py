"""Replaying a recorded click history through a streaming job.

Rows arrive in micro-batches cut by arrival number, and the job is started anew
from its checkpoint for each of them, as after a planned stop. Use it to fill a
new report with history before it goes live, or to see what a stream would have
reported on recorded data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import run_folder
from rivulet.sources.tables import load
from rivulet.streaming.jobs import read_output, start_top_urls
from rivulet.streaming.kept_tables import LIVE_COUNT_SCHEMA, start_live_url_counts

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
DAY_MS = 86_400_000


def replay(clicks: DataFrame, batch: Column, start: Callable[[DataFrame, str, str], StreamingQuery],
           schema: str) -> DataFrame:
    """Feed ``clicks`` to a job in micro-batches and return all that it wrote.

    ``batch`` numbers the micro-batches and rises with ``seq``; only the bounds
    of each one reach the driver, and its rows are found by a filter on ``seq``.
    ``start`` takes the stream, an output folder and a checkpoint folder. Windows
    close only as clicks arrive, and at the end a row without user and URL, one
    day after all others, closes those still open.
    """
    spark = clicks.sparkSession
    folder = run_folder(spark, "replay")
    inbox, output, checkpoint = f"{folder}/in", f"{folder}/out", f"{folder}/checkpoint"
    bounds = clicks.groupBy(batch.alias("_batch")).agg(
        F.min("seq").alias("low"), F.max("seq").alias("high")).orderBy("low").collect()
    end = clicks.agg((F.max("ts_ms") + F.lit(DAY_MS)).alias("ts_ms"))
    parts = [clicks.where(F.col("seq").between(b.low, b.high)) for b in bounds]
    closing = clicks.limit(0).unionByName(end, allowMissingColumns=True)

    before = spark.conf.get(EMPTY_BATCHES)
    try:
        for part in [*parts, closing]:
            spark.conf.set(EMPTY_BATCHES, str(part is closing).lower())
            part.write.mode("append").parquet(inbox)
            start(spark.readStream.schema(clicks.schema).parquet(inbox), output, checkpoint).awaitTermination()
    finally:
        spark.conf.set(EMPTY_BATCHES, before)
    return read_output(spark, output, schema)


def live_url_counts(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Every report of the live dashboard over the recorded clicks: a URL's count in
    each 10 s window, every second while the window is open, and a corrected one
    for each late click.

    The recording is cut into about ``batches`` micro-batches of equal spans of
    arrival numbers; the cuts don't change the reports.
    """
    clicks = load(spark, folder, "visits").select("seq", "url", "ts_ms")
    low, high = clicks.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return spark.createDataFrame([], LIVE_COUNT_SCHEMA)

    def start(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
        return start_live_url_counts(stream, output, f"{checkpoint}-late", f"{checkpoint}-counts", checkpoint)

    batch = F.floor((F.col("seq") - F.lit(low)) / F.lit(max(1, -(-(high - low + 1) // batches))))
    return replay(clicks, batch, start, LIVE_COUNT_SCHEMA)


# A click counts from the first tick after both its own time and the stream's time when it came.
LIVE_URL_COUNTS_SQL = """
WITH p AS (SELECT url, ts_ms, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS mark
           FROM visits QUALIFY url IS NOT NULL),
w AS (SELECT url, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws, greatest(ts_ms, coalesce(mark, ts_ms)) AS t FROM p),
early AS (SELECT url, ws, k AS report, count(*) AS cnt FROM w, range(1, 11) r(k) WHERE t < ws + 1000 * k GROUP BY ALL),
late AS (SELECT url, ws, row_number() OVER (PARTITION BY url, ws) AS i FROM w WHERE t >= ws + 10000 AND t < ws + 70000),
reports AS (SELECT url, ws, report, cnt FROM early UNION ALL
            SELECT l.url, l.ws, 10 + i, coalesce(e.cnt, 0) + i
            FROM late l LEFT JOIN early e ON e.url = l.url AND e.ws = l.ws AND e.report = 10)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, report, cnt FROM reports
"""


def hop_top_urls_stream(spark: SparkSession, folder: str, every: int = 4 * 10**12, pause: int = 10**10) -> DataFrame:
    """The two most viewed URLs per 10 s window sliding by 5 s, as a stream over
    the recorded clicks reports them: once, when the window closes.

    A micro-batch begins at every multiple of ``every`` in arrival number and
    again ``pause`` later.
    """
    seq = F.col("seq")
    batch = F.floor(seq / F.lit(every)) * 2 + F.when(F.pmod(seq, F.lit(every)) >= pause, 1).otherwise(0)
    return replay(load(spark, folder, "visits"), batch, start_top_urls,
                  "window_start timestamp, window_end timestamp, url string, cnt long, rn int")


# Clicks are late for a window that closed before their micro-batch: its end lies
# at or before the time mark that the previous micro-batch started with.
HOP_TOP_URLS_STREAM_SQL = """
WITH v AS (SELECT *, seq // 4000000000000 * 2 + CASE WHEN seq % 4000000000000 >= 10000000000 THEN 1 ELSE 0 END AS b
           FROM visits),
m AS (SELECT b, max(max(ts_ms)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 2000 AS mark
      FROM v GROUP BY b),
w AS (SELECT url, ts_ms - ts_ms % 5000 - i * 5000 AS ws, mark FROM v JOIN m USING (b), range(2) r(i) WHERE url IS NOT NULL),
c AS (SELECT ws, url, count(*) AS cnt FROM w WHERE mark IS NULL OR ws + 10000 > mark GROUP BY ALL)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, url, cnt,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS INTEGER) AS rn
FROM c QUALIFY rn <= 2
"""
