"""What users do across tables and over time: the page behind each action,
products viewed together, the way from login to payment, accounts sharing an
address, and a daily table of users.

DuckDB SQL stating the same result sits beside each function where SQL can
state it plainly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import windows as W
from rivulet.operators.components import connected_components
from rivulet.operators.ordered import add_order_bucket, running
from rivulet.session import run_folder, staged
from rivulet.sources.tables import load

DAY = 24 * W.HOUR

#: Products of one session that meet the session's other products in one task.
PRODUCTS_PER_SHARE = 1_000


def action_last_page(spark: SparkSession, folder: str) -> DataFrame:
    """Every action with the page its user was on: the latest click with a URL
    at or before the action, and how long before (``since_ms``).

    Clicks and actions are merged into one time order per user, and each action
    takes the latest click before it from a running maximum, so no pairs of
    clicks and actions are formed and a busy user is split across tasks.
    """
    clicks = load(spark, folder, "visits").where(F.col("url").isNotNull()).select(
        "user_name", "ts_ms", F.lit(0).alias("_kind"), F.struct("ts_ms", "seq", "url").alias("_page"))
    actions = load(spark, folder, "user_actions").dropDuplicates(["seq"]).select(
        "seq", "user_name", "action", "ts_ms", F.lit(1).alias("_kind"))
    both = actions.unionByName(clicks, allowMissingColumns=True)
    seen = running(both, "user_name", ["ts_ms", "_kind"], {"_last": ("max", F.col("_page"))})
    return seen.where("_kind = 1").select(
        "seq", "user_name", "action", "ts_ms", F.col("_last.url").alias("url"),
        (F.col("ts_ms") - F.col("_last.ts_ms")).alias("since_ms"))


ACTION_LAST_PAGE_SQL = """
WITH v AS (SELECT user_name, ts_ms, arg_max(url, seq) AS url FROM visits WHERE url IS NOT NULL GROUP BY ALL)
SELECT a.seq, a.user_name, a.action, a.ts_ms, v.url, a.ts_ms - v.ts_ms AS since_ms
FROM (SELECT DISTINCT * FROM user_actions) a ASOF LEFT JOIN v ON a.user_name = v.user_name AND a.ts_ms >= v.ts_ms
"""


def also_viewed_products(spark: SparkSession, folder: str, n: int = 10, gap_ms: int = 5_000) -> DataFrame:
    """For each product, the ``n`` others most often viewed in the same session.

    A session's products are dealt into shares of bounded size, and each share
    meets all products of the session in a task of its own, so a session that
    never ends (a monitoring bot's) doesn't hold up one task. Pairs are formed
    once, counted, and only then turned around.
    """
    visits = load(spark, folder, "visits").select("user_name", "ts_ms", "url")
    digits = F.regexp_extract("url", r"^\./prod\?id=([0-9]+)", 1)
    viewed = (W.sessions(visits, ["user_name"], "ts_ms", gap_ms)
              .select("user_name", "_session", digits.try_cast("long").alias("product_id"))
              .where(F.col("product_id").isNotNull()).distinct())
    viewed = staged(viewed, "viewed-products")
    sizes = viewed.groupBy("user_name", "_session").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(PRODUCTS_PER_SHARE)).cast("int").alias("_shares"))
    viewed = viewed.join(sizes, ["user_name", "_session"])
    one = viewed.withColumn("_share", F.pmod(F.xxhash64("product_id"), F.col("_shares")).cast("int")).drop("_shares")
    other = viewed.select("user_name", "_session", F.col("product_id").alias("also_id"),
                          F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_share"))
    pairs = (one.join(other, ["user_name", "_session", "_share"]).where("product_id < also_id")
             .groupBy("product_id", "also_id").agg(F.count(F.lit(1)).alias("sessions")))
    ends = F.array(F.struct("product_id", "also_id"),
                   F.struct(F.col("also_id").alias("product_id"), F.col("product_id").alias("also_id")))
    both = pairs.select(F.explode(ends).alias("_p"), "sessions").select("_p.*", "sessions")
    return W.top_n(both, ["product_id"], [F.desc("sessions"), F.asc("also_id")], n).select(
        "product_id", "also_id", "sessions", "rn")


ALSO_VIEWED_PRODUCTS_SQL = r"""
WITH p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) AS prev FROM visits),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 5000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid FROM p),
v AS (SELECT DISTINCT user_name, sid, TRY_CAST(regexp_extract(url, '^\./prod\?id=([0-9]+)', 1) AS BIGINT) AS id FROM s),
c AS (SELECT a.id AS product_id, b.id AS also_id, count(*) AS sessions
      FROM v a JOIN v b ON a.user_name = b.user_name AND a.sid = b.sid AND a.id <> b.id GROUP BY ALL)
SELECT product_id, also_id, sessions,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, also_id) AS INTEGER) AS rn
FROM c QUALIFY rn <= 10
"""


def purchase_funnel(spark: SparkSession, folder: str, limit_ms: int = 30 * W.MINUTE) -> DataFrame:
    """Per hour, how many logins lead on to the cart and then to a payment,
    both at most ``limit_ms`` after the login.

    Walking each user's actions backwards, a running minimum knows the next
    payment at every cart action, and a second one the next cart action, with
    its payment, at every login.
    """
    steps = ["login", "cart", "pay"]
    actions = (load(spark, folder, "user_actions").where(F.col("action").isin(steps)).dropDuplicates(["seq"])
               .select("user_name", "action", "ts_ms", (-F.col("ts_ms")).alias("_back"), (-F.col("seq")).alias("_back_seq")))
    rows = add_order_bucket(actions, "_back", name="_fb")
    order = ["_back", "_back_seq"]
    rows = running(rows, "user_name", order, {
        "_next_pay": ("min", F.when(F.col("action") == "pay", F.col("ts_ms")))}, bucket="_fb")
    in_cart = F.col("action") == "cart"
    rows = running(rows, "user_name", order, {
        "_cart": ("min", F.when(in_cart, F.col("ts_ms"))),
        "_pay": ("min", F.when(in_cart, F.col("_next_pay")))}, bucket="_fb")
    until = F.col("ts_ms") + F.lit(limit_ms)
    hours = rows.where("action = 'login'").groupBy(W.floor_to("ts_ms", W.HOUR).alias("_h")).agg(
        F.count(F.lit(1)).alias("_1"), F.count_if(F.col("_cart") <= until).alias("_2"),
        F.count_if(F.col("_pay") <= until).alias("_3"))
    reached = F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("action"), F.col(f"_{i}").alias("attempts"))
        for i, name in enumerate(steps, 1)]))
    return hours.select("_h", "_1", reached.alias("_s")).select(
        W.to_ts("_h").alias("hour_start"), "_s.step", "_s.action", "_s.attempts",
        (F.col("_s.attempts") / F.col("_1")).alias("share"))


PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_actions WHERE action IN ('login', 'cart', 'pay')),
p AS (SELECT *, min(CASE WHEN action = 'pay' THEN ts_ms END) OVER n AS next_pay FROM a
      WINDOW n AS (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
c AS (SELECT *, min(CASE WHEN action = 'cart' THEN ts_ms END) OVER n - ts_ms AS to_cart,
             min(CASE WHEN action = 'cart' THEN next_pay END) OVER n - ts_ms AS to_pay FROM p
      WINDOW n AS (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
h AS (SELECT ts_ms - ts_ms % 3600000 AS h, count(*) AS n, count(*) FILTER (to_cart <= 1800000) AS carts,
             count(*) FILTER (to_pay <= 1800000) AS pays FROM c WHERE action = 'login' GROUP BY ALL),
s AS (SELECT h, n, 1 AS step, 'login' AS action, n AS attempts FROM h
      UNION ALL SELECT h, n, 2, 'cart', carts FROM h UNION ALL SELECT h, n, 3, 'pay', pays FROM h)
SELECT epoch_ms(h) AS hour_start, step, action, attempts, attempts / n AS share FROM s
"""


def linked_accounts(spark: SparkSession, folder: str, most_users: int = 5) -> DataFrame:
    """Groups of accounts that logged in from the same addresses, directly or
    through other accounts.

    An address with more than ``most_users`` users is a shared network and
    links nobody. The others link each of their users to the first one, which
    connects them all with few edges.
    """
    used = (load(spark, folder, "logins").where("event_type = 'success' AND ip_address IS NOT NULL")
            .select("ip_address", "user_name").distinct())
    addresses = used.groupBy("ip_address").agg(F.count(F.lit(1)).alias("_users"), F.min("user_name").alias("_first"))
    links = (used.join(addresses.where(F.col("_users").between(2, most_users)), "ip_address")
             .where("user_name > _first").select("user_name", "_first"))
    groups = connected_components(links)
    members = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(members, "component").select(
        F.col("node").alias("user_name"), F.col("component").alias("group_id"), "members")


def user_days(visits: DataFrame, actions: DataFrame, logins: DataFrame) -> DataFrame:
    """One row per user and UTC day with the counts of clicks, actions and
    logins. Counting goes through (user, day, URL) first, so a busy user's
    clicks spread over tasks and distinct pages need no second pass."""
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(DAY)).cast("int"))

    def rows(table: DataFrame, kind: str, **more) -> DataFrame:
        flags = {"clicks": F.lit(0), "actions": F.lit(0), "payments": F.lit(0), "logins": F.lit(0),
                 "failed_logins": F.lit(0), "url": F.lit(None).cast("string"), kind: F.lit(1), **more}
        return table.dropDuplicates(["seq"]).select("user_name", day.alias("day"), "ts_ms",
                                                    *[c.alias(name) for name, c in flags.items()])

    def is_exactly(column: str, value: str):
        return F.when(F.col(column) == value, 1).otherwise(0)

    counts = ["clicks", "actions", "payments", "logins", "failed_logins"]
    every = (rows(visits, "clicks", url=F.col("url"))
             .unionByName(rows(actions, "actions", payments=is_exactly("action", "pay")))
             .unionByName(rows(logins, "logins", failed_logins=is_exactly("event_type", "fail"))))
    per_url = every.groupBy("user_name", "day", "url").agg(
        *[F.sum(c).alias(c) for c in counts], F.min("ts_ms").alias("_first"), F.max("ts_ms").alias("_last"))
    total = {c: F.sum(c).alias(c) for c in counts}
    return per_url.groupBy("user_name", "day").agg(
        total["clicks"], F.count("url").alias("pages"), *[total[c] for c in counts[1:]],
        W.to_ts(F.min("_first")).alias("first_ts"), W.to_ts(F.max("_last")).alias("last_ts"))


def refresh_user_days(rows: DataFrame, path: str) -> None:
    """Write rows of :func:`user_days` to the table at ``path``, partitioned by
    day. Days in ``rows`` are replaced, all others stay as they are."""
    (rows.repartition("day", F.pmod(F.xxhash64("user_name"), F.lit(16))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def user_day_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The daily user table, written in full and read back."""
    rows = user_days(*[load(spark, folder, t) for t in ("visits", "user_actions", "logins")])
    path = run_folder(spark, "user-days")
    refresh_user_days(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


USER_DAY_MART_SQL = """
WITH e AS (
  SELECT user_name, ts_ms, 'v' AS k, url AS x FROM (SELECT DISTINCT * FROM visits)
  UNION ALL SELECT user_name, ts_ms, 'a', action FROM (SELECT DISTINCT * FROM user_actions)
  UNION ALL SELECT user_name, ts_ms, 'l', event_type FROM (SELECT DISTINCT * FROM logins))
SELECT user_name, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) FILTER (k = 'v') AS clicks,
       count(DISTINCT x) FILTER (k = 'v') AS pages, count(*) FILTER (k = 'a') AS actions,
       count(*) FILTER (k = 'a' AND x = 'pay') AS payments, count(*) FILTER (k = 'l') AS logins,
       count(*) FILTER (k = 'l' AND x = 'fail') AS failed_logins,
       epoch_ms(min(ts_ms)) AS first_ts, epoch_ms(max(ts_ms)) AS last_ts
FROM e GROUP BY ALL
"""
