"""Row-level click jobs: reshaping, routing, merging, partitioning, the SQL
function surface (scalar, table and aggregate functions), per-task mapping,
per-window user functions, de-duplication, word counts and load generation.

DuckDB SQL stating the same result sits beside each function where it can be
stated plainly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import strings as S
from rivulet.operators import windows as W
from rivulet.operators.ordered import running
from rivulet.session import shuffle_tasks
from rivulet.sources.tables import load

PROBE_USER = "uptime_probe"


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "visits").select("seq", "user_name", "url", "ts_ms")


def first_other_user(visits: DataFrame, other_than: str) -> Column:
    """The handle of the earliest-arriving user other than ``other_than``, as a
    scalar subquery (so the plan stays lazy)."""
    return visits.where(F.col("user_name") != other_than).select(F.min_by("user_name", "seq")).scalar()


def explode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each click as three text rows: 1 user, 2 URL, 3 time."""
    fields = F.array(F.col("user_name"), F.col("url"), F.col("ts_ms").cast("string"))
    return (_visits(spark, folder).select("seq", F.posexplode(fields).alias("_p", "field"))
            .select("seq", (F.col("_p") + 1).cast("int").alias("pos"), "field"))


EXPLODE_FIELDS_SQL = """
SELECT seq, 1 AS pos, user_name AS field FROM visits
UNION ALL SELECT seq, 2, url FROM visits
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM visits
"""


def conditional_emit(spark: SparkSession, folder: str, one_row_user: str = PROBE_USER,
                     two_row_user: str | None = None) -> DataFrame:
    """Zero, one or two text rows per click depending on its user: the first
    user gives ``<user> clicks <url>`` (``null`` for no URL), the second gives user then URL."""
    visits = _visits(spark, folder)
    u2 = F.lit(two_row_user) if two_row_user is not None else first_other_user(visits, one_row_user)
    rows = (F.when(F.col("user_name") == F.lit(one_row_user),
                   F.array(F.concat(F.col("user_name"), F.lit(" clicks "), F.coalesce("url", F.lit("null")))))
            .when(F.col("user_name") == u2, F.array(F.col("user_name"), F.col("url")))
            .otherwise(F.array().cast("array<string>")))
    return (visits.select("seq", F.posexplode(rows).alias("_p", "text"))
            .select("seq", (F.col("_p") + 1).cast("int").alias("pos"), "text"))


CONDITIONAL_EMIT_SQL = """
WITH u2 AS (SELECT arg_min(user_name, seq) AS u FROM visits WHERE user_name <> 'uptime_probe')
SELECT seq, 1 AS pos, user_name || ' clicks ' || coalesce(url, 'null') AS text FROM visits WHERE user_name = 'uptime_probe'
UNION ALL SELECT seq, 1, user_name FROM visits, u2 WHERE user_name = u2.u
UNION ALL SELECT seq, 2, url FROM visits, u2 WHERE user_name = u2.u
"""


def split_routes(spark: SparkSession, folder: str, routes: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Route each click to the first route whose user handle matches, else to
    ``main``. Write each route as its own output with
    :func:`rivulet.sinks.files.write_routes`."""
    visits = _visits(spark, folder)
    pairs = list(routes) if routes is not None else [("r1", F.lit(PROBE_USER)),
                                                     ("r2", first_other_user(visits, PROBE_USER))]
    route = F.lit("main")
    for name, handle in reversed(pairs):
        h = handle if isinstance(handle, Column) else F.lit(handle)
        route = F.when(F.col("user_name") == h, F.lit(name)).otherwise(route)
    return visits.select(route.alias("route"), "seq", "user_name", "url", "ts_ms")


SPLIT_ROUTES_SQL = """
WITH u2 AS (SELECT arg_min(user_name, seq) AS u FROM visits WHERE user_name <> 'uptime_probe')
SELECT CASE WHEN user_name = 'uptime_probe' THEN 'r1' WHEN user_name = u2.u THEN 'r2' ELSE 'main' END AS route,
       seq, user_name, url, ts_ms
FROM visits, u2
"""


def co_map_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and logins mapped to one common shape."""
    visits = load(spark, folder, "visits").select(F.lit("visit").alias("source"), "user_name", "ts_ms",
                                                  F.col("url").alias("detail"))
    logins = load(spark, folder, "logins").select(F.lit("login").alias("source"), "user_name", "ts_ms",
                                                  F.col("event_type").alias("detail"))
    return visits.unionByName(logins)


CO_MAP_FEEDS_SQL = """
SELECT 'visit' AS source, user_name, ts_ms, url AS detail FROM visits
UNION ALL SELECT 'login', user_name, ts_ms, event_type FROM logins
"""


def partition_by_rule(spark: SparkSession, folder: str, partitions: int = 4, modulus: int = 2) -> DataFrame:
    """Place rows in output partition ``pmod(seq, modulus)`` out of
    ``partitions``; ``p`` is the partition each row actually landed in."""
    placed = _visits(spark, folder).repartitionById(partitions, F.pmod(F.col("seq"), F.lit(modulus)).cast("int"))
    return placed.select("seq", F.spark_partition_id().alias("p"))


PARTITION_BY_RULE_SQL = "SELECT seq, CAST(((seq % 2) + 2) % 2 AS INTEGER) AS p FROM visits"


def rebalance_write(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Rows spread evenly over ``partitions`` output partitions whatever their
    key skew (round-robin), ready to be written as that many similar files."""
    return _visits(spark, folder).repartition(partitions)


REBALANCE_WRITE_SQL = "SELECT seq, user_name, url, ts_ms FROM visits"


def hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the 32-bit Java string hash of its user name, computed
    by a SQL function registered under ``java_hash``."""
    S.register_java_hash(spark)
    _visits(spark, folder).createOrReplaceTempView("hash_keys_visits")
    return spark.sql("SELECT seq, user_name, java_hash(user_name) AS h FROM hash_keys_visits")


def lateral_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each URL split on ``?`` into pieces, one row per piece with its length
    in UTF-16 units, through a SQL table expression."""
    visits = _visits(spark, folder)
    pieces = S.split_java("url", r"[?]")
    return (visits.select("seq", "user_name", "url", F.posexplode(pieces).alias("_p", "word"))
            .select("seq", "user_name", "url", (F.col("_p") + 1).cast("int").alias("pos"), "word",
                    S.utf16_length("word").alias("length")))


def weighted_avg_expr(value: str, weight: str = "1") -> Column:
    """Aggregate: ``sum(value * weight) div sum(weight)`` truncated toward zero,
    0 when the weights sum to 0. Sums are DECIMAL(38,0), so they cannot
    overflow for any realistic row count. ``value`` and ``weight`` are SQL
    expressions over the grouped rows."""
    v = f"CAST({value} AS DECIMAL(38,0))"
    w = f"CAST({weight} AS DECIMAL(38,0))"
    return F.expr(f"CASE WHEN sum({w}) = 0 THEN 0L ELSE CAST(sum({v} * {w}) div sum({w}) AS BIGINT) END")


def weighted_avg(spark: SparkSession, folder: str, weight: str = "1") -> DataFrame:
    """Per user, the integer weighted mean of event time (weight 1 by default)."""
    return _visits(spark, folder).groupBy("user_name").agg(weighted_avg_expr("ts_ms", weight).alias("w_avg"))


WEIGHTED_AVG_SQL = """
SELECT user_name, CAST(sum(CAST(ts_ms AS HUGEINT)) // count(*) AS BIGINT) AS w_avg FROM visits GROUP BY user_name
"""


class Utf16Meter:
    """Per-task helper with explicit set-up and tear-down; it measures
    strings in UTF-16 code units. A real job would hold a connection or a
    model here."""

    def __init__(self) -> None:
        self.rows = 0

    def lengths(self, values: pd.Series) -> pd.Series:
        self.rows += len(values)
        return values.map(lambda s: len(s.encode("utf-16-le")) // 2, na_action="ignore").astype("Int32")

    def close(self) -> None:
        self.rows = 0


def url_lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: set up once, map every Arrow batch, tear down once, also
    when the task fails part-way."""
    meter = Utf16Meter()
    try:
        for batch in batches:
            yield pd.DataFrame({"seq": batch["seq"], "len": meter.lengths(batch["url"])})
    finally:
        meter.close()


def partition_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's URL length in UTF-16 units, computed by a per-task mapper
    with set-up and tear-down (Arrow batches, one Python worker per task)."""
    return _visits(spark, folder).select("seq", "url").mapInPandas(url_lengths, "seq long, len int")


def window_apply(spark: SparkSession, folder: str, fn: Callable[[tuple, pd.DataFrame], pd.DataFrame] | None = None,
                 schema: str | None = None, size_ms: int = 10_000, arrays: bool = False) -> DataFrame:
    """Run ``fn(key, rows)`` over all rows of one user and tumbling window.

    ``key`` is ``(user_name, window_start_ms, window_end_ms)`` and ``rows``
    the window's rows as pandas, ordered by time then ``seq``; ``fn`` returns
    rows of ``schema``. With ``arrays``, ``rows`` is a dictionary of NumPy
    arrays by column instead: most windows hold a few rows, and making a
    DataFrame for each then costs more than the function. Without a function,
    each window is summarised by its row count, first and last URL and time span.

    Each group's rows are gathered into one row first, and groups are handed
    to Python many at a time through ``mapInPandas``; this avoids a round
    trip between the JVM and Python per group. A group holds one user's rows
    of one window, so its size is bounded by the window length times that
    user's click rate.
    """
    if fn is None:
        fn, schema, arrays = summarise_window, WINDOW_SUMMARY_SCHEMA, True
    rows = W.assign_windows(_visits(spark, folder), "ts_ms", size_ms)
    ordered = F.sort_array(F.collect_list(F.struct("ts_ms", "seq", "url")))
    groups = rows.groupBy("user_name", "_ws", "_we").agg(ordered.alias("_rows")).select(
        "user_name", "_ws", "_we",
        *[F.col("_rows").getField(c).alias(c) for c in ("ts_ms", "seq", "url")])
    return groups.mapInPandas(_apply_per_group(fn, arrays), schema)


def _apply_per_group(fn: Callable[[tuple, pd.DataFrame | dict], pd.DataFrame | list[dict]], arrays: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frames, records = [], []
            for user, start, end, ts, seq, url in zip(batch["user_name"], batch["_ws"], batch["_we"],
                                                      batch["ts_ms"], batch["seq"], batch["url"]):
                rows = {"ts_ms": ts, "seq": seq, "url": url}
                out = fn((user, start, end), rows if arrays else pd.DataFrame(rows))
                if isinstance(out, pd.DataFrame):
                    frames.append(out)
                else:
                    records.extend(out)
            if records:
                frames.append(pd.DataFrame.from_records(records))
            if frames:
                yield pd.concat(frames, ignore_index=True)
    return run


WINDOW_SUMMARY_SCHEMA = ("user_name string, window_start timestamp, window_end timestamp, cnt long, "
                         "first_url string, last_url string, span_ms long")


def summarise_window(key: tuple, rows: pd.DataFrame | dict[str, np.ndarray]) -> list[dict]:
    """Default per-window function: size, first and last URL, time span.

    A function may return a pandas DataFrame or, cheaper for a few rows,
    a list of row dictionaries."""
    user, start, end = key
    ts, urls = np.asarray(rows["ts_ms"]), np.asarray(rows["url"])
    return [{"user_name": user, "window_start": pd.Timestamp(int(start), unit="ms"),
             "window_end": pd.Timestamp(int(end), unit="ms"), "cnt": len(ts),
             "first_url": urls[0], "last_url": urls[-1], "span_ms": int(ts[-1] - ts[0])}]


def redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ``seq``: re-delivered copies dropped."""
    return _visits(spark, folder).dropDuplicates(["seq"])


REDELIVERY_DEDUP_SQL = "SELECT DISTINCT seq, user_name, url, ts_ms FROM visits"


def indexed_values(values: DataFrame, col: str) -> DataFrame:
    """Number the distinct values of ``col`` 0..k-1 without a single-task
    window: values are ordered by a 64-bit hash and numbered with the
    order-bucket running count."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_h", F.xxhash64(col))
    numbered = running(distinct, [], ["_h", col], {"_i": ("count", F.lit(1))})
    return numbered.select(col, (F.col("_i") - 1).alias("_idx"))


def generate_clicks(spark: SparkSession, users: DataFrame, urls: DataFrame, n: int, seed: int,
                    t0_ms: int, step_ms: int) -> DataFrame:
    """``n`` clicks with users and URLs drawn uniformly and independently from
    the given lists by seeded 64-bit hashes of the row id; the same arguments
    give the same rows. Rows are generated in parallel by ``spark.range``.

    URLs can be long and each is drawn many times, so they join last and by
    sorting: only ids and user names are shuffled, and rows come out grouped by
    URL, which column files store once per group."""
    u = indexed_values(users, "user_name")
    r = indexed_values(urls, "url")
    ku = u.select(F.count(F.lit(1))).scalar()
    kr = r.select(F.count(F.lit(1))).scalar()
    draw = lambda stream, size: F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(stream)), size)
    named = (spark.range(n).select("id", draw(1, ku).alias("_ui"))
             .join(u.withColumnRenamed("_idx", "_ui"), "_ui")
             .select("id", "user_name", draw(2, kr).alias("_ri"))
             .repartition(shuffle_tasks(spark), "_ri"))
    out = named.join(r.withColumnRenamed("_idx", "_ri").hint("merge"), "_ri")
    return out.select("id", "user_name", "url", (F.lit(t0_ms) + F.col("id") * F.lit(step_ms)).alias("ts_ms"))


def synthetic_clicks(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42,
                     t0_ms: int | None = None, step_ms: int = 1_000) -> DataFrame:
    """Load-test clicks drawn from the users and URLs seen in ``visits``;
    by default as many rows as ``visits`` has, starting at its first time."""
    visits = _visits(spark, folder)
    if n is None or t0_ms is None:
        stats = visits.agg(F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("t0")).first()
        n = stats["n"] if n is None else n
        t0_ms = stats["t0"] if t0_ms is None else t0_ms
    return generate_clicks(spark, visits, visits, n, seed, t0_ms, step_ms)


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all lines; words are the non-empty
    pieces between single spaces, case kept. Counting is pre-aggregated in
    each task, so very frequent words do not overload one task."""
    lines = load(spark, folder, "word_lines")
    return (lines.select(F.explode(S.words("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


WORD_COUNT_BATCH_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(line, ' ')) AS word FROM word_lines)
WHERE word <> '' GROUP BY word
"""


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """For each word occurrence in (line, position) order, the word's count so
    far. Running counts use order buckets over line numbers, so a very
    frequent word is spread over many tasks."""
    lines = load(spark, folder, "word_lines")
    occ = (lines.select("line_id", F.posexplode(S.words("line")).alias("_p", "word"))
           .select("line_id", (F.col("_p") + 1).cast("int").alias("pos"), "word"))
    return running(occ, "word", ["line_id", "pos"], {"cnt": ("count", F.lit(1))}).select(
        "line_id", "pos", "word", "cnt")


WORD_COUNT_RUNNING_SQL = """
WITH w AS (SELECT line_id, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word,
                  unnest(range(1, len(list_filter(string_split(line, ' '), lambda x: x <> '')) + 1)) AS pos
           FROM word_lines)
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM w
"""
