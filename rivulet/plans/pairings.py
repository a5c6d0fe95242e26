"""Reports that pair rows: clicks with actions, actions with rules, app
payments with provider notifications, and runs of failed logins.

DuckDB SQL stating the same result sits beside each function where SQL can
state it plainly; the repeated-id reconciliation is a per-order state
machine and is checked against a direct simulation in the tests instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import joins as J
from rivulet.operators import windows as W
from rivulet.operators.ordered import add_order_bucket, drop_halo, running, with_lookback
from rivulet.sources.tables import load


def window_join_actions(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Each user's clicks paired with the same user's actions in the same
    tumbling window."""
    visits = load(spark, folder, "visits").select(
        "user_name", F.col("seq").alias("visit_seq"), F.col("ts_ms").alias("visit_ts_ms"))
    actions = load(spark, folder, "user_actions").select(
        "user_name", F.col("seq").alias("action_seq"), F.col("ts_ms").alias("action_ts_ms"))
    pairs = J.window_join(visits, actions, ["user_name"], "visit_ts_ms", "action_ts_ms", size_ms)
    return pairs.select("user_name", W.to_ts("_ws").alias("window_start"), "visit_seq", "visit_ts_ms",
                        "action_seq", "action_ts_ms")


WINDOW_JOIN_ACTIONS_SQL = """
SELECT v.user_name, epoch_ms(v.ts_ms - v.ts_ms % 5000) AS window_start, v.seq AS visit_seq, v.ts_ms AS visit_ts_ms,
       a.seq AS action_seq, a.ts_ms AS action_ts_ms
FROM visits v JOIN user_actions a
  ON v.user_name = a.user_name AND v.ts_ms - v.ts_ms % 5000 = a.ts_ms - a.ts_ms % 5000
"""


def interval_join_actions(spark: SparkSession, folder: str, lower_ms: int = -5_000,
                          upper_ms: int = 10_000) -> DataFrame:
    """Each action paired with the same user's clicks from ``-lower_ms``
    before to ``upper_ms`` after it, both ends inclusive."""
    actions = load(spark, folder, "user_actions").select(
        "user_name", F.col("seq").alias("action_seq"), "action", F.col("ts_ms").alias("action_ts_ms"))
    visits = load(spark, folder, "visits").select(
        "user_name", F.col("seq").alias("visit_seq"), "url", F.col("ts_ms").alias("visit_ts_ms"))
    pairs = J.interval_join(actions, visits, ["user_name"], "action_ts_ms", "visit_ts_ms", lower_ms, upper_ms)
    return pairs.select("user_name", "action_seq", "action", "action_ts_ms", "visit_seq", "url", "visit_ts_ms")


INTERVAL_JOIN_ACTIONS_SQL = """
SELECT a.user_name, a.seq AS action_seq, a.action, a.ts_ms AS action_ts_ms, v.seq AS visit_seq, v.url,
       v.ts_ms AS visit_ts_ms
FROM user_actions a JOIN visits v
  ON a.user_name = v.user_name AND v.ts_ms BETWEEN a.ts_ms - 5000 AND a.ts_ms + 10000
"""


def history_join_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Every action paired with every click of the same user (inner join over
    the whole history). The result is as large as the sum over users of
    actions times clicks; adaptive execution splits a hot user's share."""
    actions = load(spark, folder, "user_actions").select(
        "user_name", F.col("seq").alias("action_seq"), F.col("ts_ms").alias("action_ts_ms"))
    visits = load(spark, folder, "visits").select(
        "user_name", F.col("seq").alias("visit_seq"), F.col("ts_ms").alias("visit_ts_ms"))
    return actions.join(visits, "user_name").select(
        "user_name", "action_seq", "action_ts_ms", "visit_seq", "visit_ts_ms")


HISTORY_JOIN_ACTIONS_SQL = """
SELECT a.user_name, a.seq AS action_seq, a.ts_ms AS action_ts_ms, v.seq AS visit_seq, v.ts_ms AS visit_ts_ms
FROM user_actions a JOIN visits v ON a.user_name = v.user_name
"""


def behavior_rule_match(spark: SparkSession, folder: str) -> DataFrame:
    """Alert when a user's previous and current actions equal the two-step
    rule in force at the current action's time.

    The previous action comes from a one-row lookback per user (on order
    buckets); the rule in force from an as-of lookup on ``valid_from_ms``.
    Repeated deliveries count once; action names compare exactly.
    """
    actions = load(spark, folder, "user_actions").dropDuplicates(["seq"]).select("seq", "user_name", "action", "ts_ms")
    order = ["ts_ms", "seq"]
    rows, parts = with_lookback(actions, "user_name", order, 1)
    rows = drop_halo(rows.withColumn("prev_action", F.lag("action").over(Window.partitionBy(*parts).orderBy(*order))))
    rules = load(spark, folder, "action_rules")
    ruled = J.as_of_lookup(rows, "ts_ms", rules, "valid_from_ms", ["rule_id"], ["action1", "action2"])
    hit = (F.col("prev_action") == F.col("v_action1")) & (F.col("action") == F.col("v_action2"))
    return ruled.where(hit).select("seq", "user_name", "prev_action", "action", F.col("v_rule_id").alias("rule_id"))


BEHAVIOR_RULE_MATCH_SQL = """
WITH a AS (SELECT DISTINCT seq, user_name, action, ts_ms FROM user_actions),
p AS (SELECT *, lag(action) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS prev_action FROM a),
r AS (SELECT p.*, (SELECT rule_id FROM action_rules WHERE valid_from_ms <= p.ts_ms
                   ORDER BY valid_from_ms DESC, rule_id DESC LIMIT 1) AS rule_id FROM p)
SELECT r.seq, r.user_name, r.prev_action, r.action, r.rule_id
FROM r JOIN action_rules x ON x.rule_id = r.rule_id
WHERE r.prev_action = x.action1 AND r.action = x.action2
"""


def _earliest(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return load(spark, folder, table).groupBy("order_id").agg(F.min("ts_ms").alias("ts_ms"))


def reconcile(app: DataFrame, provider: DataFrame, wait_ms: int = 5_000) -> DataFrame:
    """Match app payments with provider notifications by order id, one row
    per id and side (``order_id, ts_ms``). A pair within ``wait_ms`` is
    ``matched``; otherwise each present side is reported missing on the other."""
    j = app.select("order_id", F.col("ts_ms").alias("app_ts_ms")).join(
        provider.select("order_id", F.col("ts_ms").alias("provider_ts_ms")), "order_id", "full")
    both = F.col("app_ts_ms").isNotNull() & F.col("provider_ts_ms").isNotNull()
    matched = both & (F.abs(F.col("app_ts_ms") - F.col("provider_ts_ms")) <= F.lit(wait_ms))
    m = F.struct(F.lit("matched").alias("status"), F.col("app_ts_ms").alias("a"), F.col("provider_ts_ms").alias("p"))
    mp = F.struct(F.lit("missing_provider").alias("status"), F.col("app_ts_ms").alias("a"), F.lit(None).cast("long").alias("p"))
    ma = F.struct(F.lit("missing_app").alias("status"), F.lit(None).cast("long").alias("a"), F.col("provider_ts_ms").alias("p"))
    outcomes = (F.when(matched, F.array(m))
                .when(both, F.array(mp, ma))
                .when(F.col("app_ts_ms").isNotNull(), F.array(mp))
                .otherwise(F.array(ma)))
    return (j.select("order_id", F.explode(outcomes).alias("_o"))
            .select("order_id", "_o.status", F.col("_o.a").alias("app_ts_ms"), F.col("_o.p").alias("provider_ts_ms")))


def payment_reconcile(spark: SparkSession, folder: str, wait_ms: int = 5_000) -> DataFrame:
    """Reconcile app payments with provider notifications, each order id
    reduced to its earliest time per side."""
    return reconcile(_earliest(spark, folder, "app_payments"), _earliest(spark, folder, "provider_payments"), wait_ms)


_RECONCILE_SQL = """
WITH a AS (SELECT order_id, min(ts_ms) AS app_ts_ms FROM app_payments GROUP BY order_id),
p AS (SELECT order_id, min(ts_ms) AS provider_ts_ms FROM provider_payments GROUP BY order_id),
j AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, app_ts_ms, provider_ts_ms FROM a FULL JOIN p USING (order_id)),
rec AS (
  SELECT order_id, 'matched' AS status, app_ts_ms, provider_ts_ms FROM j
  WHERE abs(app_ts_ms - provider_ts_ms) <= 5000
  UNION ALL
  SELECT order_id, 'missing_provider', app_ts_ms, NULL FROM j
  WHERE app_ts_ms IS NOT NULL AND (provider_ts_ms IS NULL OR abs(app_ts_ms - provider_ts_ms) > 5000)
  UNION ALL
  SELECT order_id, 'missing_app', NULL, provider_ts_ms FROM j
  WHERE provider_ts_ms IS NOT NULL AND (app_ts_ms IS NULL OR abs(app_ts_ms - provider_ts_ms) > 5000))
"""

PAYMENT_RECONCILE_SQL = _RECONCILE_SQL + "SELECT order_id, status, app_ts_ms, provider_ts_ms FROM rec"


def reconcile_outcome_counts(spark: SparkSession, folder: str, wait_ms: int = 5_000) -> DataFrame:
    """Hourly counts of reconciliation outcomes, by the app time of each
    outcome (the provider time when the app side is missing)."""
    rec = payment_reconcile(spark, folder, wait_ms)
    t = F.coalesce(F.col("app_ts_ms"), F.col("provider_ts_ms"))
    hours = rec.groupBy(W.floor_to(t, W.HOUR).alias("_h"), "status").agg(F.count(F.lit(1)).alias("orders"))
    return hours.select(W.to_ts("_h").alias("hour_start"), "status", "orders")


RECONCILE_OUTCOME_COUNTS_SQL = _RECONCILE_SQL + """
SELECT epoch_ms(coalesce(app_ts_ms, provider_ts_ms) - coalesce(app_ts_ms, provider_ts_ms) % 3600000) AS hour_start,
       status, count(*) AS orders
FROM rec GROUP BY ALL
"""

_APP, _PROVIDER, _END = 0, 1, 2


def reconcile_repeated(app: DataFrame, provider: DataFrame, wait_ms: int = 5_000) -> DataFrame:
    """Reconcile payments whose order ids repeat.

    Per order id, rows of both sides are taken in time order (app first at
    equal times) and at most one row waits: an expired waiting row is
    reported missing, a row from the other side matches and clears it, a row
    from the same side silently replaces it, otherwise the row waits. At the
    end a waiting row is reported missing.

    After each row the waiting row is either nothing or that row itself.
    Call a row *linked* to its predecessor when the predecessor is from the
    other side and has not expired; along a run of linked rows the sides
    alternate and so does waiting, hence a row waits exactly when its side
    equals the side of the first row of its run. That needs one look back,
    one running maximum and one look ahead per order id, all on order
    buckets, so an order id with very many rows is still split across tasks.
    """
    rows = (app.select("order_id", "ts_ms", F.lit(_APP).alias("side"))
            .unionByName(provider.select("order_id", "ts_ms", F.lit(_PROVIDER).alias("side"))))
    # One end marker per order id, after every real row, flushes the last waiting row.
    ends = rows.groupBy("order_id").agg((F.max("ts_ms") + F.lit(wait_ms + 1)).alias("ts_ms")) \
        .withColumn("side", F.lit(_END))
    rows = rows.unionByName(ends)
    # Exact repeats tie on (time, side); numbering them makes the order total,
    # so every window below sees the same sequence. Copies are identical, so
    # any numbering gives the same result.
    rows = rows.withColumn("_copy", F.row_number().over(
        Window.partitionBy("order_id", "ts_ms", "side").orderBy("side")))
    order = ["ts_ms", "side", "_copy"]
    # One bucket column for all passes; its negation rises with the reverse order.
    rows = add_order_bucket(rows, "ts_ms", name="_rb")
    back, parts = with_lookback(rows, "order_id", order, 1, bucket="_rb")
    w = Window.partitionBy(*parts).orderBy(*order)
    back = drop_halo(back.withColumn("_pts", F.lag("ts_ms").over(w)).withColumn("_pside", F.lag("side").over(w)))
    linked = (F.col("_pts").isNotNull() & (F.col("_pts") + F.lit(wait_ms) >= F.col("ts_ms"))
              & (F.col("_pside") != F.col("side")) & (F.col("side") != _END))
    run_start = F.when(~linked, F.struct("ts_ms", "side", "_copy", F.col("side").alias("first_side")))
    runs = running(back.withColumn("_linked", linked), "order_id", order, {"_run": ("max", run_start)}, bucket="_rb")
    waiting = runs.withColumn("_waiting", F.col("side") == F.col("_run.first_side"))
    # Look ahead by looking back in reverse order.
    rev = (waiting.withColumn("_rts", -F.col("ts_ms")).withColumn("_rside", -F.col("side"))
           .withColumn("_rcopy", -F.col("_copy")).withColumn("_rrb", -F.col("_rb")))
    ahead, parts = with_lookback(rev, "order_id", ["_rts", "_rside", "_rcopy"], 1, bucket="_rrb")
    wr = Window.partitionBy(*parts).orderBy("_rts", "_rside", "_rcopy")
    ahead = drop_halo(ahead.withColumn("_nts", F.lag("ts_ms").over(wr)).withColumn("_nside", F.lag("side").over(wr)))
    live = ahead.where(F.col("_waiting") & (F.col("side") != _END))
    expired = F.col("ts_ms") + F.lit(wait_ms) < F.col("_nts")
    matched = ~expired & (F.col("_nside") != F.col("side")) & (F.col("_nside") != _END)
    is_app = F.col("side") == _APP
    status = (F.when(expired, F.when(is_app, F.lit("missing_provider")).otherwise(F.lit("missing_app")))
              .when(matched, F.lit("matched")))
    app_ts = F.when(is_app, F.col("ts_ms")).when(matched, F.col("_nts"))
    prov_ts = F.when(~is_app, F.col("ts_ms")).when(matched, F.col("_nts"))
    return (live.where(status.isNotNull())
            .select("order_id", status.alias("status"), app_ts.cast("long").alias("app_ts_ms"),
                    prov_ts.cast("long").alias("provider_ts_ms")))


def payment_reconcile_repeated(spark: SparkSession, folder: str, wait_ms: int = 5_000) -> DataFrame:
    """Reconcile payments whose order ids repeat, all rows of both feeds."""
    return reconcile_repeated(load(spark, folder, "app_payments"), load(spark, folder, "provider_payments"), wait_ms)


def login_fail_detect(spark: SparkSession, folder: str, run: int = 3) -> DataFrame:
    """Three adjacent failed logins of one user, in event-time order, with no
    time limit; overlapping matches are all reported. Only the exact value
    ``fail`` is a failure; anything else breaks the run."""
    logins = load(spark, folder, "logins").dropDuplicates(["seq"]).select("seq", "user_name", "event_type", "ts_ms")
    order = ["ts_ms", "seq"]
    rows, parts = with_lookback(logins, "user_name", order, run - 1)
    w = Window.partitionBy(*parts).orderBy(*order)
    fail = F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False))
    rows = rows.withColumn("_fail", fail)
    all_fail = F.col("_fail")
    for i in range(1, run):
        all_fail = all_fail & F.coalesce(F.lag("_fail", i).over(w), F.lit(False))
    out = rows.select("*", all_fail.alias("_match"), F.lag("seq", run - 1).over(w).alias("first_seq"),
                      F.lag("ts_ms", run - 1).over(w).alias("first_ts_ms"),
                      F.lag("ts_ms", run - 2).over(w).alias("second_ts_ms"))
    return drop_halo(out).where("_match").select(
        "user_name", "first_seq", "first_ts_ms", "second_ts_ms", F.col("ts_ms").alias("third_ts_ms"))


LOGIN_FAIL_DETECT_SQL = """
WITH l AS (SELECT DISTINCT seq, user_name, event_type, ts_ms FROM logins),
w AS (SELECT *, lag(event_type, 1) OVER o AS e1, lag(event_type, 2) OVER o AS e2,
             lag(seq, 2) OVER o AS s2, lag(ts_ms, 1) OVER o AS t1, lag(ts_ms, 2) OVER o AS t2
      FROM l WINDOW o AS (PARTITION BY user_name ORDER BY ts_ms, seq))
SELECT user_name, s2 AS first_seq, t2 AS first_ts_ms, t1 AS second_ts_ms, ts_ms AS third_ts_ms
FROM w WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail'
"""
