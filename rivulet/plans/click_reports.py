"""Per-user and whole-history click reports over ``visits``.

Includes the SQL jobs, which declare a click view with a computed event-time
column (event time truncated to whole seconds) and run their windows and
rankings as Spark SQL, and the session, ranking, approximate and timer-like
reports. DuckDB SQL stating the same results sits beside each function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import windows as W
from rivulet.session import shuffle_tasks
from rivulet.sources.tables import load


def declare_click_view(spark: SparkSession, clicks: DataFrame, name: str = "clicks") -> str:
    """Register ``clicks`` with a computed event-time column ``et``: the click
    time truncated down to a whole second."""
    clicks.createOrReplaceTempView(f"{name}_raw")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT user_name, url, ts_ms, timestamp_seconds(floor(ts_ms / 1000)) AS et FROM {name}_raw""")
    return name


def declare_csv_click_view(spark: SparkSession, csv_path: str, name: str = "clicks") -> str:
    """Declare a typed click view over headerless UTF-8 CSV files, with the
    computed event-time column ``et``."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name}_raw (user_name STRING, url STRING, ts_ms BIGINT)
        USING csv OPTIONS (path '{csv_path}', header 'false', encoding 'UTF-8',
                           ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT user_name, url, ts_ms, timestamp_seconds(floor(ts_ms / 1000)) AS et FROM {name}_raw""")
    return name


def _clicks(spark: SparkSession, folder: str) -> str:
    return declare_click_view(spark, load(spark, folder, "visits"))


def tumble_top_users(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` most active users in each 5 s tumbling window, as SQL."""
    view = _clicks(spark, folder)
    return spark.sql(f"""
        WITH counts AS (
          SELECT window.start AS window_start, window.end AS window_end, user_name, count(*) AS cnt
          FROM {view} GROUP BY window(et, '5 seconds'), user_name),
        ranked AS (
          SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_name) AS INT) AS rn
          FROM counts)
        SELECT window_start, window_end, user_name, cnt, rn FROM ranked WHERE rn <= {int(n)}""")


TUMBLE_TOP_USERS_SQL = """
WITH c AS (SELECT (ts_ms // 1000) * 1000 AS t, user_name FROM visits),
w AS (SELECT t - t % 5000 AS ws, user_name, count(*) AS cnt FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, user_name) AS rn FROM w)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, user_name, cnt, CAST(rn AS INTEGER) AS rn
FROM r WHERE rn <= 2
"""


def user_counts_per_window(spark: SparkSession, view: str, size: str = "2 seconds") -> DataFrame:
    """Clicks per user in tumbling windows of ``size`` over a declared click
    view with the computed event-time column ``et``, as SQL."""
    return spark.sql(f"""
        SELECT user_name, window.start AS window_start, window.end AS window_end, count(*) AS cnt
        FROM {view} GROUP BY user_name, window(et, '{size}')""")


def tumble_user_counts_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 2 s tumbling windows, as SQL over the click table."""
    return user_counts_per_window(spark, _clicks(spark, folder))


def tumble_user_counts_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Clicks per user in 2 s tumbling windows, as SQL over a click table
    declared on headerless CSV files."""
    return user_counts_per_window(spark, declare_csv_click_view(spark, csv_path, "csv_window_clicks"))


TUMBLE_USER_COUNTS_SQL_SQL = """
WITH c AS (SELECT (ts_ms // 1000) * 1000 AS t, user_name FROM visits)
SELECT user_name, epoch_ms(t - t % 2000) AS window_start, epoch_ms(t - t % 2000 + 2000) AS window_end, count(*) AS cnt
FROM c GROUP BY user_name, t - t % 2000
"""


def hop_user_counts_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 4 s windows sliding by 2 s, as SQL."""
    view = _clicks(spark, folder)
    return spark.sql(f"""
        SELECT user_name, window.start AS window_start, window.end AS window_end, count(*) AS cnt
        FROM {view} GROUP BY user_name, window(et, '4 seconds', '2 seconds')""")


HOP_USER_COUNTS_SQL_SQL = """
WITH c AS (SELECT (ts_ms // 1000) * 1000 AS t, user_name FROM visits),
w AS (SELECT user_name, t - t % 2000 - i * 2000 AS ws FROM c, range(2) r(i))
SELECT user_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 4000) AS window_end, count(*) AS cnt
FROM w GROUP BY user_name, ws
"""


def cumulate_user_counts(spark: SparkSession, folder: str, step_s: int = 2, size_s: int = 4) -> DataFrame:
    """Clicks per user in cumulating windows: each period of ``size_s`` seconds
    reports at every ``step_s`` seconds how many clicks it has so far."""
    view = _clicks(spark, folder)
    step, size = int(step_s) * 1000, int(size_s) * 1000
    return spark.sql(f"""
        WITH p AS (
          SELECT user_name, unix_millis(et) AS t, unix_millis(et) - pmod(unix_millis(et), {size}) AS ps FROM {view})
        SELECT user_name, timestamp_millis(ps) AS window_start, timestamp_millis(e) AS window_end, count(*) AS cnt
        FROM p LATERAL VIEW explode(sequence(ps + (floor((t - ps) / {step}) + 1) * {step}, ps + {size}, {step})) s AS e
        GROUP BY user_name, ps, e""")


CUMULATE_USER_COUNTS_SQL = """
WITH c AS (SELECT (ts_ms // 1000) * 1000 AS t, user_name FROM visits),
p AS (SELECT user_name, t, t - t % 4000 AS ps FROM c),
e AS (SELECT user_name, ps, ps + 2000 * k AS we FROM p, range(1, 3) r(k) WHERE t < ps + 2000 * k)
SELECT user_name, epoch_ms(ps) AS window_start, epoch_ms(we) AS window_end, count(*) AS cnt
FROM e GROUP BY user_name, ps, we
"""


def session_count(spark: SparkSession, folder: str, gap_ms: int = 5_000) -> DataFrame:
    """Clicks per user session; a session ends after ``gap_ms`` without a click."""
    visits = load(spark, folder, "visits").select("user_name", "ts_ms")
    s = W.sessions(visits, ["user_name"], "ts_ms", gap_ms)
    agg = s.groupBy("user_name", "_session").agg(F.count(F.lit(1)).alias("cnt"), F.max("ts_ms").alias("_last"))
    return agg.select("user_name", W.to_ts("_session").alias("session_start"),
                      W.to_ts(F.col("_last") + F.lit(gap_ms)).alias("session_end"), "cnt")


_SESSIONS_SQL = """
WITH p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) AS prev FROM {src}),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 5000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid FROM p)
"""

SESSION_COUNT_SQL = _SESSIONS_SQL.format(src="visits") + """
SELECT user_name, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 5000) AS session_end, count(*) AS cnt
FROM s GROUP BY user_name, sid
"""


def session_summary(spark: SparkSession, folder: str, gap_ms: int = 5_000) -> DataFrame:
    """Per-session report: size, distinct pages, entry and exit page.

    Repeated deliveries (equal ``seq``) count once.
    """
    visits = load(spark, folder, "visits").select("seq", "user_name", "url", "ts_ms")
    s = W.sessions(visits, ["user_name"], "ts_ms", gap_ms, once="seq")
    # Two-level aggregate: per (session, url) first, so distinct pages need no
    # separate distinct-aggregation pass over the rows.
    order = F.struct("ts_ms", "seq")
    per_url = s.groupBy("user_name", "_session", "url").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    agg = per_url.groupBy("user_name", "_session").agg(
        F.sum("_n").alias("clicks"), F.count("url").alias("pages"),
        F.min_by("url", "_first").alias("entry_url"), F.max_by("url", "_last").alias("exit_url"),
        F.max("_last.ts_ms").alias("_end"))
    return agg.select("user_name", W.to_ts("_session").alias("session_start"),
                      W.to_ts(F.col("_end") + F.lit(gap_ms)).alias("session_end"),
                      F.col("clicks").cast("long").alias("clicks"), "pages", "entry_url", "exit_url")


SESSION_SUMMARY_SQL = _SESSIONS_SQL.format(src="(SELECT DISTINCT * FROM visits)") + """
SELECT user_name, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 5000) AS session_end,
       count(*) AS clicks, count(DISTINCT url) AS pages,
       arg_min_null(url, (ts_ms, seq)) AS entry_url, arg_max_null(url, (ts_ms, seq)) AS exit_url
FROM s GROUP BY user_name, sid
"""


def global_top_users(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` users with the most clicks, ties by user name.

    Counting is a partial aggregate; the ranking is a distributed top-k
    (each partition keeps its best ``n``), so no task sees all users.
    """
    counts = load(spark, folder, "visits").groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.desc("cnt"), F.asc("user_name")).limit(n)
    rn = F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("user_name"))).cast("int")
    return top.select(rn.alias("rn"), "user_name", "cnt")


GLOBAL_TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, user_name) AS INTEGER) AS rn, user_name, cnt
FROM (SELECT user_name, count(*) AS cnt FROM visits GROUP BY user_name)
ORDER BY cnt DESC, user_name LIMIT 2
"""


def most_active_user(spark: SparkSession, folder: str) -> DataFrame:
    """The user with the most clicks; a tie goes to the user whose last click
    arrived later."""
    per_user = load(spark, folder, "visits").groupBy("user_name").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("seq").alias("_last"))
    return per_user.orderBy(F.desc("cnt"), F.desc("_last")).limit(1).select("user_name", "cnt")


MOST_ACTIVE_USER_SQL = """
SELECT user_name, count(*) AS cnt FROM visits GROUP BY user_name ORDER BY cnt DESC, max(seq) DESC LIMIT 1
"""


def approx_window_uv(spark: SparkSession, folder: str, size_ms: int = W.HOUR, rsd: float = 0.01) -> DataFrame:
    """Page views and estimated distinct users per tumbling window.

    Distinct users come from a HyperLogLog++ sketch per window (relative
    standard deviation ``rsd``), so memory per window is fixed however many
    users there are.
    """
    rows = W.assign_windows(load(spark, folder, "visits").select("user_name", "ts_ms"), "ts_ms", size_ms)
    agg = rows.groupBy("_ws", "_we").agg(F.count(F.lit(1)).alias("pv"),
                                        F.approx_count_distinct("user_name", rsd).alias("uv_approx"))
    return agg.select(*W.window_bounds(), "pv", "uv_approx")


def approx_top_urls(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed URLs over the whole history.

    Counts are pre-aggregated in every task before the shuffle, and the
    ranking is a distributed top-k, so the counts are exact (well within the
    allowed error) at the cost of one partial aggregate.
    """
    counts = (load(spark, folder, "visits").where(F.col("url").isNotNull())
              .groupBy("url").agg(F.count(F.lit(1)).alias("cnt_approx")))
    top = counts.orderBy(F.desc("cnt_approx"), F.asc("url")).limit(n)
    rn = F.row_number().over(Window.orderBy(F.desc("cnt_approx"), F.asc("url"))).cast("int")
    return top.select(rn.alias("rn"), "url", "cnt_approx")


def disorder_audit(spark: SparkSession, folder: str, delay_ms: int = 2_000) -> DataFrame:
    """Per row: the event-time progress mark before it (largest earlier
    arrival's time minus the delay minus 1 ms) and how far the row is behind."""
    rows = W.with_progress(load(spark, folder, "visits").select("seq", "ts_ms"), out="_m")
    mark = F.col("_m") - F.lit(delay_ms + 1)
    behind = F.when(mark.isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), mark - F.col("ts_ms")))
    return rows.select("seq", "ts_ms", mark.alias("mark_ms"), behind.cast("long").alias("behind_ms"))


DISORDER_AUDIT_SQL = """
WITH p AS (SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS mark_ms
           FROM visits)
SELECT seq, ts_ms, mark_ms, CASE WHEN mark_ms IS NULL THEN 0 ELSE greatest(0, mark_ms - ts_ms) END AS behind_ms FROM p
"""


def periodic_user_pv(spark: SparkSession, folder: str, period_ms: int = 10_000) -> DataFrame:
    """Each user's cumulative page views every ``period_ms`` from the user's
    first click, up to the last event time of the table, idle ticks included.

    A row first counts at the first tick at or after it. Counts change only
    at ticks that received rows, so the running sum is taken over those
    (at most one per row); each count then holds until the next such tick
    and is expanded over its run of ticks with a narrow ``explode``. No
    join or window touches the full grid of ticks.

    The grid is far larger than the clicks, and nearly all of a written row is
    its tick time. Users whose ticks fall on the same instants are therefore
    expanded next to each other, an hour or so at a time: the same times then
    repeat within a short distance, which column files compress well.
    """
    visits = load(spark, folder, "visits").select("user_name", "ts_ms")
    horizon = visits.select(F.max("ts_ms")).scalar()
    first = visits.groupBy("user_name").agg(F.min("ts_ms").alias("_f"))
    rows = visits.join(first, "user_name")
    k = F.greatest(F.lit(1), F.ceil((F.col("ts_ms") - F.col("_f")) / F.lit(period_ms))).cast("long")
    per_tick = rows.groupBy("user_name", "_f", k.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("user_name").orderBy("_k")
    last_k = F.floor((horizon - F.col("_f")) / F.lit(period_ms)).cast("long")
    runs = per_tick.select(
        "user_name", "_f", "_k",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cnt"),
        F.coalesce(F.lead("_k").over(w) - 1, last_k).alias("_until"))
    runs = runs.where(F.col("_k") <= last_k).withColumn("_until", F.least("_until", last_k))
    ticks = _by_instant(runs, period_ms).withColumn("_t", F.explode(F.sequence("_k", "_until")))
    return ticks.select("user_name", W.to_ts(F.col("_f") + F.col("_t") * F.lit(period_ms)).alias("tick_ts"),
                        F.col("_cnt").cast("long").alias("cnt"))


def _by_instant(runs: DataFrame, period_ms: int, block: int = 360) -> DataFrame:
    """Cut runs of ticks ``_k`` to ``_until`` where a block of ``block`` periods
    ends, and put those of one block and the same instants next to each other."""
    phase = F.pmod("_f", F.lit(period_ms))
    period = ((F.col("_f") - phase) / F.lit(period_ms)).cast("long")
    at = lambda tick: F.floor((period + F.col(tick)) / F.lit(block))
    start = F.col("_block") * F.lit(block) - period
    return (runs.repartition(shuffle_tasks(runs.sparkSession), phase)
            .withColumn("_block", F.explode(F.sequence(at("_k"), at("_until"))))
            .withColumn("_k", F.greatest("_k", start))
            .withColumn("_until", F.least(F.col("_until"), start + F.lit(block - 1)))
            .sortWithinPartitions(phase, "_block", "user_name", "_k"))


PERIODIC_USER_PV_SQL = """
WITH f AS (SELECT user_name, min(ts_ms) AS f FROM visits GROUP BY user_name),
h AS (SELECT max(ts_ms) AS h FROM visits),
c AS (SELECT v.user_name, greatest(1, CAST(ceil((v.ts_ms - f.f) / 10000.0) AS BIGINT)) AS k, count(*) AS n
      FROM visits v JOIN f USING (user_name) GROUP BY ALL),
t AS (SELECT f.user_name, f.f, k FROM f, h, range(1, 100000) r(k) WHERE f.f + 10000 * k <= h.h)
SELECT t.user_name, epoch_ms(t.f + 10000 * t.k) AS tick_ts,
       CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY t.user_name ORDER BY t.k) AS BIGINT) AS cnt
FROM t LEFT JOIN c USING (user_name, k)
"""


def event_time_followup(spark: SparkSession, folder: str, delay_ms: int = 10_000) -> DataFrame:
    """An arrival row per click and one follow-up row ``delay_ms`` later in
    event time per distinct (user, time)."""
    visits = load(spark, folder, "visits")
    arrivals = visits.select(F.lit("arrival").alias("kind"), "user_name", "ts_ms")
    followups = (visits.select("user_name", (F.col("ts_ms") + F.lit(delay_ms)).alias("ts_ms")).distinct()
                 .select(F.lit("followup").alias("kind"), "user_name", "ts_ms"))
    return arrivals.unionByName(followups)


EVENT_TIME_FOLLOWUP_SQL = """
SELECT 'arrival' AS kind, user_name, ts_ms FROM visits
UNION ALL
SELECT DISTINCT 'followup' AS kind, user_name, ts_ms + 10000 AS ts_ms FROM visits
"""


def processing_time_followup(spark: SparkSession, folder: str, delay_ms: int = 10_000) -> DataFrame:
    """For each click, the wall-clock time its follow-up is due: ``delay_ms``
    after the click was processed. The streaming form fires real timers; this
    batch form records when they would fire."""
    visits = load(spark, folder, "visits")
    due = F.current_timestamp() + F.make_dt_interval(secs=F.lit(delay_ms / 1000.0))
    return visits.select("seq", "user_name", "url", "ts_ms", F.current_timestamp().alias("processed_at"),
                         due.alias("followup_at"))
