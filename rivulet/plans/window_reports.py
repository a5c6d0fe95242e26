"""Windowed page-view reports over the ``visits`` click table.

Each function takes a session and the folder holding the tables and returns
a DataFrame. Times in ``visits`` are epoch milliseconds; results carry UTC
timestamps. Where a report follows a live stream, rows that reach a window
after it closed (``end <= M - delay``, see :mod:`rivulet.operators.windows`)
are not counted, exactly as a streaming job with that tolerated delay would.

Beside each report is the DuckDB SQL that states the same result over the
tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import windows as W
from rivulet.operators.progress import completed_windows
from rivulet.sources.tables import load

# Largest event time among earlier arrivals, shared by the SQL below.
_PROGRESS = "max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _clicks_with_url(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "visits").where(F.col("url").isNotNull()).select("seq", "url", "ts_ms")


def _all_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks for URL counts. Those without a URL are not counted, but do advance event time."""
    return load(spark, folder, "visits").select("seq", "url", "ts_ms")


def hop_top_urls(spark: SparkSession, folder: str, size_ms: int = 10_000, slide_ms: int = 5_000,
                 delay_ms: int = 2_000, n: int = 2) -> DataFrame:
    """The ``n`` most viewed URLs in every sliding window, ties by URL."""
    counts = W.window_counts(_all_clicks(spark, folder), ["url"], size_ms, slide_ms, delay_ms)
    ranked = W.top_n(counts, ["window_start"], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select("window_start", "window_end", "url", "cnt", "rn")


HOP_TOP_URLS_SQL = f"""
WITH p AS (SELECT url, ts_ms, {_PROGRESS} AS m FROM visits QUALIFY url IS NOT NULL),
w AS (SELECT url, ts_ms, m, ts_ms - (ts_ms % 5000 + 5000) % 5000 - i * 5000 AS ws FROM p, range(2) t(i)),
c AS (SELECT ws, url, count(*) AS cnt FROM w
      WHERE ws + 10000 > ts_ms AND (m IS NULL OR ws + 10000 > m - 2000) GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rn FROM c)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, url, cnt, CAST(rn AS INTEGER) AS rn
FROM r WHERE rn <= 2
"""


def url_view_counts(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 2_000) -> DataFrame:
    """Views per URL per tumbling window."""
    counts = W.window_counts(_all_clicks(spark, folder), ["url"], size_ms, None, delay_ms)
    return counts.select("url", "cnt", "window_start", "window_end")


URL_VIEW_COUNTS_SQL = f"""
WITH p AS (SELECT url, ts_ms, {_PROGRESS} AS m FROM visits QUALIFY url IS NOT NULL),
w AS (SELECT url, m, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM p)
SELECT url, count(*) AS cnt, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end
FROM w WHERE m IS NULL OR ws + 10000 > m - 2000 GROUP BY url, ws
"""


def _uv_rows(spark: SparkSession, folder: str, size_ms: int, slide_ms: int | None, delay_ms: int) -> DataFrame:
    visits = load(spark, folder, "visits").select("seq", "user_name", "ts_ms")
    return W.windowed_rows(visits, size_ms, slide_ms, delay_ms)


def window_uv(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 2_000) -> DataFrame:
    """Exact distinct users per tumbling window.

    Distinct users are found by grouping on (window, user) first, so no
    window's user set is ever held in one place.
    """
    rows = _uv_rows(spark, folder, size_ms, None, delay_ms)
    per_user = rows.groupBy("_ws", "_we", "user_name").agg(F.count(F.lit(1)).alias("pv"))
    uv = per_user.groupBy("_ws", "_we").agg(F.count(F.lit(1)).alias("uv"))
    return uv.select(*W.window_bounds(), "uv")


WINDOW_UV_SQL = f"""
WITH p AS (SELECT user_name, ts_ms, {_PROGRESS} AS m FROM visits),
w AS (SELECT user_name, m, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM p)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(DISTINCT user_name) AS uv
FROM w WHERE m IS NULL OR ws + 10000 > m - 2000 GROUP BY ws
"""


def _pv_per_uv(rows: DataFrame) -> DataFrame:
    per_user = rows.groupBy("_ws", "_we", "user_name").agg(F.count(F.lit(1)).alias("pv"))
    agg = per_user.groupBy("_ws", "_we").agg(F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return agg.select(*W.window_bounds(), F.col("pv").cast("long").alias("pv"), "uv",
                      (F.col("pv") / F.col("uv")).cast("double").alias("ratio"))


def window_pv_per_uv(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 2_000) -> DataFrame:
    """Page views per distinct user in each tumbling window."""
    return _pv_per_uv(_uv_rows(spark, folder, size_ms, None, delay_ms))


WINDOW_PV_PER_UV_SQL = f"""
WITH p AS (SELECT user_name, ts_ms, {_PROGRESS} AS m FROM visits),
w AS (SELECT user_name, m, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM p)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS pv,
       count(DISTINCT user_name) AS uv, count(*) / count(DISTINCT user_name) AS ratio
FROM w WHERE m IS NULL OR ws + 10000 > m - 2000 GROUP BY ws
"""


def hop_pv_per_uv(spark: SparkSession, folder: str, size_ms: int = 10_000, slide_ms: int = 2_000,
                  delay_ms: int = 5_000) -> DataFrame:
    """Page views per distinct user in sliding windows."""
    return _pv_per_uv(_uv_rows(spark, folder, size_ms, slide_ms, delay_ms))


HOP_PV_PER_UV_SQL = f"""
WITH p AS (SELECT user_name, ts_ms, {_PROGRESS} AS m FROM visits),
w AS (SELECT user_name, ts_ms, m, ts_ms - (ts_ms % 2000 + 2000) % 2000 - i * 2000 AS ws FROM p, range(5) t(i))
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS pv,
       count(DISTINCT user_name) AS uv, count(*) / count(DISTINCT user_name) AS ratio
FROM w WHERE ws + 10000 > ts_ms AND (m IS NULL OR ws + 10000 > m - 5000) GROUP BY ws
"""


def window_avg_time(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 2_000) -> DataFrame:
    """Integer mean event time of each user's clicks per tumbling window.

    The sum is taken as DECIMAL(38,0), which cannot overflow for any
    realistic row count, and divided with floor semantics.
    """
    rows = _uv_rows(spark, folder, size_ms, None, delay_ms)
    agg = rows.groupBy("user_name", "_ws", "_we").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("ts_ms").cast("decimal(38,0)")).alias("_sum"))
    avg = F.expr("_sum div cnt").cast("long")
    return agg.select("user_name", *W.window_bounds(), "cnt", avg.alias("avg_ts_ms"))


WINDOW_AVG_TIME_SQL = f"""
WITH p AS (SELECT user_name, ts_ms, {_PROGRESS} AS m FROM visits),
w AS (SELECT user_name, ts_ms, m, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM p)
SELECT user_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS cnt,
       CAST(sum(CAST(ts_ms AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts_ms
FROM w WHERE m IS NULL OR ws + 10000 > m - 2000 GROUP BY user_name, ws
"""


def early_fire_counts(spark: SparkSession, folder: str, size_ms: int = 10_000, tick_ms: int = 1_000,
                      delay_ms: int = 2_000) -> DataFrame:
    """Partial view count per URL at every tick of each tumbling window.

    A row first counts at the tick after it. Counts change only at ticks that
    received rows, so the running sum is taken over those within each
    (url, window) and each count is expanded over its run of ticks up to the
    next change or the window end.
    """
    rows = W.windowed_rows(_all_clicks(spark, folder), size_ms, None, delay_ms).where(F.col("url").isNotNull())
    fire = rows.withColumn("_fire", W.floor_to("ts_ms", tick_ms) + F.lit(tick_ms))
    per_tick = fire.groupBy("url", "_ws", "_we", "_fire").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("url", "_ws").orderBy("_fire")
    runs = per_tick.select(
        "url", "_ws", "_we", "_fire",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cnt"),
        F.coalesce(F.lead("_fire").over(w) - F.lit(tick_ms), F.col("_we")).alias("_until"))
    ticks = runs.withColumn("_t", F.explode(F.sequence("_fire", "_until", F.lit(tick_ms).cast("long"))))
    return ticks.select("url", *W.window_bounds(), W.to_ts("_t").alias("fire_ts"), F.col("_cnt").cast("long").alias("cnt"))


EARLY_FIRE_COUNTS_SQL = f"""
WITH p AS (SELECT url, ts_ms, {_PROGRESS} AS m FROM visits QUALIFY url IS NOT NULL),
w AS (SELECT url, ts_ms, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM p
      WHERE m IS NULL OR ts_ms - (ts_ms % 10000 + 10000) % 10000 + 10000 > m - 2000),
f AS (SELECT DISTINCT url, ws, ws + 1000 * k AS fire FROM w, range(1, 11) t(k))
SELECT f.url, epoch_ms(f.ws) AS window_start, epoch_ms(f.ws + 10000) AS window_end,
       epoch_ms(f.fire) AS fire_ts, count(*) AS cnt
FROM f JOIN w ON f.url = w.url AND f.ws = w.ws AND w.ts_ms < f.fire
GROUP BY f.url, f.ws, f.fire
"""


def _routed(spark: SparkSession, folder: str, size_ms: int, delay_ms: int) -> tuple[DataFrame, Column]:
    """Clicks with a URL in their windows, and whether they came after the window was given up."""
    clicks = _all_clicks(spark, folder)
    rows = W.assign_windows(clicks, "ts_ms", size_ms).join(W.window_cutoffs(clicks, size_ms, None, delay_ms), "_we")
    return rows.where(F.col("url").isNotNull()), W.closed_before()


def late_data_routing(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                      lateness_ms: int = 60_000) -> DataFrame:
    """URL counts per window where rows up to ``lateness_ms`` late still count
    and later rows are counted apart as ``too_late``."""
    rows, too_late = _routed(spark, folder, size_ms, delay_ms + lateness_ms)
    agg = rows.groupBy("url", "_ws", "_we").agg(
        F.count(F.when(~too_late, F.lit(1))).alias("cnt"),
        F.count(F.when(too_late, F.lit(1))).alias("too_late"))
    return agg.select("url", *W.window_bounds(), "cnt", "too_late")


LATE_DATA_ROUTING_SQL = f"""
WITH p AS (SELECT url, ts_ms, {_PROGRESS} AS m FROM visits QUALIFY url IS NOT NULL),
w AS (SELECT url, m, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM p)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*) FILTER (WHERE NOT (m IS NOT NULL AND ws + 10000 + 60000 <= m - 2000)) AS cnt,
       count(*) FILTER (WHERE m IS NOT NULL AND ws + 10000 + 60000 <= m - 2000) AS too_late
FROM w GROUP BY url, ws
"""


def late_rows(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 2_000,
              lateness_ms: int = 60_000) -> DataFrame:
    """The separate output of :func:`late_data_routing`: the too-late rows themselves."""
    rows, too_late = _routed(spark, folder, size_ms, delay_ms + lateness_ms)
    return rows.where(too_late).select("seq", "url", "ts_ms", *W.window_bounds())


def tumble_offset_count(spark: SparkSession, folder: str, size_ms: int = 10 * W.MINUTE,
                        offset_ms: int = 2 * W.MINUTE) -> DataFrame:
    """Views per URL in tumbling windows shifted from the epoch by ``offset_ms``."""
    counts = W.window_counts(_clicks_with_url(spark, folder), ["url"], size_ms, None, None, offset_ms)
    return counts.select("url", "window_start", "window_end", "cnt")


TUMBLE_OFFSET_COUNT_SQL = """
WITH w AS (SELECT url, ts_ms - ((ts_ms - 120000) % 600000 + 600000) % 600000 AS ws FROM visits WHERE url IS NOT NULL)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 600000) AS window_end, count(*) AS cnt
FROM w GROUP BY url, ws
"""


def hop_offset_count(spark: SparkSession, folder: str, size_ms: int = 30 * W.MINUTE,
                     slide_ms: int = 5 * W.MINUTE, offset_ms: int = -8 * W.HOUR) -> DataFrame:
    """Views per URL in sliding windows shifted by ``offset_ms``."""
    counts = W.window_counts(_clicks_with_url(spark, folder), ["url"], size_ms, slide_ms, None, offset_ms)
    return counts.select("url", "window_start", "window_end", "cnt")


HOP_OFFSET_COUNT_SQL = """
WITH w AS (SELECT url, ts_ms, ts_ms - ((ts_ms + 28800000) % 300000 + 300000) % 300000 - i * 300000 AS ws
           FROM visits, range(6) t(i) WHERE url IS NOT NULL)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 1800000) AS window_end, count(*) AS cnt
FROM w WHERE ws + 1800000 > ts_ms GROUP BY url, ws
"""


def hour_completion(spark: SparkSession, folder: str, delay_ms: int = 2_000) -> DataFrame:
    """When each hour's clicks and actions were both complete: the arrival number of
    the row with which the slower feed had passed the hour by ``delay_ms``, or null
    if it hasn't. Reports over both feeds can be made from then on."""
    feeds = ["visits", "user_actions"]
    rows = [load(spark, folder, name).select(F.lit(name).alias("feed"), "seq", "ts_ms") for name in feeds]
    hours = completed_windows(rows[0].union(rows[1]), "feed", feeds, W.HOUR, delay_ms)
    return hours.select(*W.window_bounds(), "complete_seq")


HOUR_COMPLETION_SQL = """
WITH r AS (SELECT seq, ts_ms, 1 AS feed FROM visits UNION ALL SELECT seq, ts_ms, 2 FROM user_actions),
h AS (SELECT DISTINCT ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS ws FROM r WHERE ts_ms IS NOT NULL),
p AS (SELECT ws, min(seq) FILTER (WHERE feed = 1) AS v, min(seq) FILTER (WHERE feed = 2) AS a
      FROM h LEFT JOIN r ON r.ts_ms >= ws + 3602000 GROUP BY ws)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end,
       CASE WHEN v IS NOT NULL AND a IS NOT NULL THEN greatest(v, a) END AS complete_seq
FROM p
"""
