"""Running, per-row reports over each user's clicks in arrival order.

A user's rows are taken in ``seq`` order and numbered from 1 (the *step*);
repeated deliveries are separate, adjacent steps. Every report here emits one
row per input row (or per step of interest) and is computed with the
order-bucket primitives of :mod:`rivulet.operators.ordered`, so a user holding
a large share of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import add_order_bucket, drop_halo, prior_max, running, with_lookback
from rivulet.sources.tables import load


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "visits").select("seq", "user_name", "url", "ts_ms")


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and step: the largest event time so far; the URL stays that of
    the user's first row."""
    r = running(_visits(spark, folder), "user_name", "seq", {
        "step": ("count", F.lit(1)),
        "_first": ("min", F.struct("seq", "url")),
        "max_ts_ms": ("max", F.col("ts_ms")),
    })
    return r.select("user_name", "step", "seq", F.col("_first.url").alias("url"), "max_ts_ms")


RUNNING_MAX_SQL = """
SELECT user_name, row_number() OVER w AS step, seq, first_value(url) OVER w AS url, max(ts_ms) OVER w AS max_ts_ms
FROM visits WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and step: the whole row with the largest event time so far;
    among equal times the earlier row wins."""
    r = running(_visits(spark, folder), "user_name", "seq", {
        "step": ("count", F.lit(1)),
        "_best": ("max", F.struct("ts_ms", (-F.col("seq")).alias("neg_seq"), "url")),
    })
    return r.select("user_name", "step", "seq", (-F.col("_best.neg_seq")).alias("best_seq"),
                    F.col("_best.url").alias("best_url"), F.col("_best.ts_ms").alias("best_ts_ms"))


RUNNING_MAX_BY_SQL = """
SELECT user_name, row_number() OVER w AS step, seq,
       -(max((ts_ms, -seq, url)) OVER w)[2] AS best_seq, (max((ts_ms, -seq, url)) OVER w)[3] AS best_url,
       (max((ts_ms, -seq, url)) OVER w)[1] AS best_ts_ms
FROM visits WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def visit_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each user's visits, one row per arriving row."""
    r = running(_visits(spark, folder), "user_name", "seq", {"cnt": ("count", F.lit(1))})
    return r.select("user_name", "seq", "cnt")


VISIT_COUNT_RUNNING_SQL = """
SELECT user_name, seq, count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt FROM visits
"""


def running_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and step: total visits, visits of the current URL so far, the
    first URL and the current row's event time."""
    rows = add_order_bucket(_visits(spark, folder), "seq", name="_vb")
    r = running(rows, "user_name", "seq", {
        "cnt": ("count", F.lit(1)),
        "_first": ("min", F.struct("seq", "url")),
    }, bucket="_vb")
    r = running(r, ["user_name", "url"], ["seq", "cnt"], {"_url_cnt": ("count", F.lit(1))}, bucket="_vb")
    url_cnt = F.when(F.col("url").isNotNull(), F.col("_url_cnt"))
    return r.select("user_name", F.col("cnt").alias("step"), "seq", "cnt", url_cnt.alias("url_cnt"),
                    F.col("_first.url").alias("first_url"), F.col("ts_ms").alias("last_ts_ms"))


RUNNING_PROFILE_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS step,
                  first_value(url) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS first_url
           FROM visits)
SELECT user_name, step, seq, step AS cnt,
       CASE WHEN url IS NULL THEN NULL ELSE
         count(*) OVER (PARTITION BY user_name, url ORDER BY step ROWS UNBOUNDED PRECEDING) END AS url_cnt,
       first_url, ts_ms AS last_ts_ms
FROM s
"""


def leader_history(spark: SparkSession, folder: str) -> DataFrame:
    """After every arriving click: which user leads in visit count, and with
    how many. A user whose count reaches the leader's takes the lead.

    Every row is a step of its own. Copies of one delivery are taken in the
    order of their user's count, so steps and counts rise together. The lead
    passes at a step exactly when the updated user's count is at least the
    highest count reached before, so the leader after any step is the user of
    the latest such step: running maxima over the global arrival order.
    """
    clicks = add_order_bucket(load(spark, folder, "visits").select("seq", "user_name"), "seq", name="_db")
    d = running(clicks, "user_name", "seq", {"_cnt": ("count", F.lit(1))}, bucket="_db")
    d = running(d, [], ["seq", "user_name", "_cnt"],
                {"step": ("count", F.lit(1)), "_highest": ("prev_max", F.col("_cnt"))}, bucket="_db")
    takes = F.col("_highest").isNull() | (F.col("_cnt") >= F.col("_highest"))
    d = d.select("step", "seq", "_db", F.greatest("_cnt", "_highest").alias("leader_cnt"),
                 F.when(takes, F.struct("step", "user_name")).alias("_new_lead"))
    d = prior_max(d, "step", "_new_lead", out="_lead_before", bucket="_db")
    leader = F.coalesce("_new_lead", "_lead_before")["user_name"]
    return d.select("step", "seq", leader.alias("leader"), "leader_cnt")


LEADER_HISTORY_SQL = """
WITH RECURSIVE d AS (SELECT seq, user_name, row_number() OVER (PARTITION BY seq) AS k FROM visits),
s AS (
  SELECT seq, user_name,
         count(*) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + k AS step,
         count(*) OVER (PARTITION BY user_name ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + k AS c
  FROM d),
l AS (
  SELECT step, seq, user_name AS leader, c AS leader_cnt FROM s WHERE step = 1
  UNION ALL
  SELECT s.step, s.seq, CASE WHEN s.c >= l.leader_cnt THEN s.user_name ELSE l.leader END,
         CASE WHEN s.c >= l.leader_cnt THEN s.c ELSE l.leader_cnt END
  FROM l JOIN s ON s.step = l.step + 1)
SELECT step, seq, leader, leader_cnt FROM l
"""


def moving_avg_time(spark: SparkSession, folder: str, preceding: int = 3) -> DataFrame:
    """Per click: integer mean event time of the click and the user's
    ``preceding`` clicks before it in event-time order (then ``seq``)."""
    order = ["ts_ms", "seq"]
    rows, parts = with_lookback(_visits(spark, folder), "user_name", order, preceding)
    w = Window.partitionBy(*parts).orderBy(*order).rowsBetween(-preceding, 0)
    avg = F.floor(F.sum("ts_ms").over(w) / F.count(F.lit(1)).over(w)).cast("long")
    return drop_halo(rows.withColumn("avg_ts_ms", avg)).select("user_name", "seq", "ts_ms", "avg_ts_ms")


MOVING_AVG_TIME_SQL = """
SELECT user_name, seq, ts_ms,
       CAST(sum(ts_ms) OVER w // count(*) OVER w AS BIGINT) AS avg_ts_ms
FROM visits WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def sliding_count_window(spark: SparkSession, folder: str, size: int = 10, slide: int = 2) -> DataFrame:
    """On every ``slide``-th row of a user, summarise the user's last ``size`` rows."""
    rows = add_order_bucket(_visits(spark, folder), "seq", name="_vb")
    stepped = running(rows, "user_name", "seq", {"step": ("count", F.lit(1))}, bucket="_vb")
    rows, parts = with_lookback(stepped, "user_name", "seq", size - 1, bucket="_vb")
    w = Window.partitionBy(*parts).orderBy("seq", "step").rowsBetween(-(size - 1), 0)
    out = drop_halo(rows.withColumn("max_ts_ms", F.max("ts_ms").over(w)))
    return (out.where(F.col("step") % slide == 0)
            .select("user_name", "step", F.least(F.col("step"), F.lit(size)).cast("int").alias("rows"), "max_ts_ms"))


SLIDING_COUNT_WINDOW_SQL = """
WITH s AS (SELECT user_name, ts_ms, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS step FROM visits)
SELECT user_name, step, CAST(count(*) OVER w AS INTEGER) AS rows, max(ts_ms) OVER w AS max_ts_ms
FROM s WINDOW w AS (PARTITION BY user_name ORDER BY step ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
QUALIFY step % 2 = 0
"""


def count_batch_avg(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Integer mean event time of each full group of ``size`` consecutive rows
    per user; an incomplete last group gives nothing."""
    stepped = running(_visits(spark, folder), "user_name", "seq", {"_step": ("count", F.lit(1))})
    batch = (F.floor((F.col("_step") - 1) / F.lit(size)) + 1).cast("long")
    agg = stepped.groupBy("user_name", batch.alias("batch_no")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("ts_ms").cast("decimal(38,0)")).alias("_sum"))
    return (agg.where(F.col("_n") == size)
            .select("user_name", "batch_no", F.floor(F.col("_sum") / F.lit(size)).cast("long").alias("avg_ts_ms")))


COUNT_BATCH_AVG_SQL = """
WITH s AS (SELECT user_name, ts_ms, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS step FROM visits)
SELECT user_name, (step - 1) // 5 + 1 AS batch_no, CAST(sum(ts_ms) // 5 AS BIGINT) AS avg_ts_ms
FROM s GROUP BY user_name, (step - 1) // 5 + 1 HAVING count(*) = 5
"""


def previous_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each click paired with the same user's previous click in arrival order."""
    rows, parts = with_lookback(_visits(spark, folder), "user_name", "seq", 1)
    w = Window.partitionBy(*parts).orderBy("seq")
    out = rows.withColumn("prev_url", F.lag("url").over(w)).withColumn("prev_seq", F.lag("seq").over(w))
    return drop_halo(out).select("user_name", "seq", "url", "prev_url", "prev_seq")


PREVIOUS_EVENT_SQL = """
SELECT user_name, seq, url, lag(url) OVER w AS prev_url, lag(seq) OVER w AS prev_seq
FROM visits WINDOW w AS (PARTITION BY user_name ORDER BY seq)
"""


def user_url_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user count of non-null URLs as a changelog: ``+I`` at the first
    step, then a ``-U``/``+U`` pair at every step that changes the count."""
    r = running(_visits(spark, folder), "user_name", "seq", {
        "step": ("count", F.lit(1)), "cnt": ("count", F.col("url"))})
    change = F.when(F.col("step") == 1, F.array(F.struct(F.lit("+I").alias("change"), F.col("cnt").alias("cnt")))) \
        .when(F.col("url").isNotNull(), F.array(
            F.struct(F.lit("-U").alias("change"), (F.col("cnt") - 1).alias("cnt")),
            F.struct(F.lit("+U").alias("change"), F.col("cnt").alias("cnt"))))
    return (r.select("user_name", "step", F.explode(change).alias("_c"))
            .select("user_name", "step", "_c.change", F.col("_c.cnt").cast("long").alias("cnt")))


USER_URL_COUNT_CHANGELOG_SQL = """
WITH s AS (SELECT user_name, url, row_number() OVER w AS step, count(url) OVER w AS cnt
           FROM visits WINDOW w AS (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT user_name, step, '+I' AS change, cnt FROM s WHERE step = 1
UNION ALL SELECT user_name, step, '-U', cnt - 1 FROM s WHERE step > 1 AND url IS NOT NULL
UNION ALL SELECT user_name, step, '+U', cnt FROM s WHERE step > 1 AND url IS NOT NULL
"""


def top_values(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The ``k`` largest event times of each user, ranked from 1; equal values
    take separate ranks. The per-user limit is applied in every task before
    the shuffle, so a hot user ships only ``k`` rows per task."""
    w = Window.partitionBy("user_name").orderBy(F.desc("ts_ms"))
    ranked = _visits(spark, folder).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("user_name", "rank", F.col("ts_ms").alias("value"))


TOP_VALUES_SQL = """
SELECT user_name, CAST(rn AS INTEGER) AS rank, ts_ms AS value FROM (
  SELECT user_name, ts_ms, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms DESC) AS rn FROM visits)
WHERE rn <= 2
"""
