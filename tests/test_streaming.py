"""Streaming forms against their batch results.

Input tables are split into files that arrive as separate micro-batches,
and every query is stopped after the first file and restarted from its
checkpoint for the rest, so the results also show that a restart neither
repeats nor loses rows. A far-future sentinel row closes the last windows.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.operators import windows as W
from rivulet.plans import log_reports as L
from rivulet.plans import row_jobs as R
from rivulet.plans import running_reports as U
from rivulet.streaming import jobs as S
from rivulet.streaming import kept_tables as K
from rivulet.streaming import ordered as O


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.001")


def _run_in_two_parts(spark, frame: pd.DataFrame, split: int, start, extra: pd.DataFrame | None = None):
    """Stream ``frame[:split]``, stop, add the rest (and ``extra``), restart."""
    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    os.makedirs(f"{d}/in")
    frame.iloc[:split].to_parquet(f"{d}/in/part-0.parquet")
    schema = spark.createDataFrame(frame.head(1)).schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{d}/in")

    start(stream(), f"{d}/out", f"{d}/ck").awaitTermination()
    frame.iloc[split:].to_parquet(f"{d}/in/part-1.parquet")
    if extra is not None:
        extra.to_parquet(f"{d}/in/part-2.parquet")
    start(stream(), f"{d}/out", f"{d}/ck").awaitTermination()
    return spark.read.parquet(f"{d}/out")


def test_top_urls_stream(spark, src):
    v = pd.read_parquet(f"{src}/visits.parquet").sort_values("seq").reset_index(drop=True)
    split = len(v) // 2
    sentinel = pd.DataFrame({"seq": [v.seq.max() + 1], "user_name": ["sentinel"], "url": ["./sentinel"],
                             "ts_ms": [v.ts_ms.max() + 10 ** 9]})
    got = _run_in_two_parts(spark, v, split, S.start_top_urls, sentinel).where("url != './sentinel'").drop("batch_id")
    # Batch result with the stream's watermark: rows of the second micro-batch
    # are late for a window that ended at or before max(first batch) - 2 s.
    mark = int(v.ts_ms.iloc[:split].max()) - 2000
    rows = spark.createDataFrame(v.assign(batch=[0] * split + [1] * (len(v) - split)))
    rows = W.assign_windows(rows.where("url IS NOT NULL"), "ts_ms", 10_000, 5_000)
    rows = rows.where((F.col("batch") == 0) | (F.col("_we") > mark))
    counts = rows.groupBy("_ws", "_we", "url").agg(F.count(F.lit(1)).alias("cnt")).select(
        "url", *W.window_bounds(), "cnt")
    want = W.top_n(counts, ["window_start"], [F.desc("cnt"), F.asc("url")], 2)
    cols = ["window_start", "window_end", "url", "cnt", "rn"]
    assert Counter(tuple(r) for r in got.select(cols).collect()) == \
        Counter(tuple(r) for r in want.select(cols).collect())


def test_word_count_running_stream(spark, src):
    lines = pd.read_parquet(f"{src}/word_lines.parquet").sort_values("line_id").reset_index(drop=True)
    got = _run_in_two_parts(spark, lines, len(lines) // 3, S.start_word_count_running).drop("batch_id")
    want = R.word_count_running(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_running_max_stream(spark, src):
    v = pd.read_parquet(f"{src}/visits.parquet").sort_values("seq").reset_index(drop=True)
    got = _run_in_two_parts(spark, v, len(v) // 2, S.start_running_max).drop("batch_id")
    want = U.running_max(spark, src)
    cols = ["user_name", "step", "seq", "url", "max_ts_ms"]
    assert Counter(tuple(r) for r in got.select(cols).collect()) == \
        Counter(tuple(r) for r in want.select(cols).collect())


def test_dedup_stream(spark, src):
    v = pd.read_parquet(f"{src}/visits.parquet").sort_values("seq").reset_index(drop=True)
    got = _run_in_two_parts(spark, v, len(v) // 2, S.start_dedup).drop("batch_id")
    want = R.redelivery_dedup(spark, src)
    cols = ["seq", "user_name", "url", "ts_ms"]
    assert Counter(tuple(r) for r in got.select(cols).collect()) == \
        Counter(tuple(r) for r in want.select(cols).collect())


def test_global_top_users_stream(spark, src):
    from rivulet.plans.click_reports import global_top_users

    v = pd.read_parquet(f"{src}/visits.parquet").sort_values("seq").reset_index(drop=True)
    got = _run_in_two_parts(spark, v, len(v) // 2, S.start_global_top_users)
    last = got.agg(F.max("batch_id")).first()[0]
    final = sorted(tuple(r) for r in got.where(F.col("batch_id") == last).drop("batch_id").collect())
    assert final == sorted(tuple(r) for r in global_top_users(spark, src).collect())


def test_payment_reconcile_stream(spark, src):
    from rivulet.plans.pairings import payment_reconcile

    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    app = pd.read_parquet(f"{src}/app_payments.parquet").sort_values("ts_ms")
    prov = pd.read_parquet(f"{src}/provider_payments.parquet").sort_values("ts_ms")
    far = int(max(app.ts_ms.max(), prov.ts_ms.max())) + 10 ** 9
    for name, frame, extra in [("app", app, pd.DataFrame({"order_id": ["~end"], "source": ["app"], "ts_ms": [far]})),
                               ("prov", prov, pd.DataFrame({"order_id": ["~end"], "source": ["third-party"],
                                                            "status": ["success"], "ts_ms": [far]}))]:
        os.makedirs(f"{d}/{name}")
        frame.to_parquet(f"{d}/{name}/part-0.parquet")
        extra.to_parquet(f"{d}/{name}/part-1.parquet")
    a = spark.readStream.schema(spark.read.parquet(f"{src}/app_payments.parquet").schema) \
        .option("maxFilesPerTrigger", 1).parquet(f"{d}/app")
    p = spark.readStream.schema(spark.read.parquet(f"{src}/provider_payments.parquet").schema) \
        .option("maxFilesPerTrigger", 1).parquet(f"{d}/prov")
    S.start_payment_reconcile(a, p, f"{d}/out", f"{d}/ck").awaitTermination()
    got = S.read_output(spark, f"{d}/out").where("order_id != '~end'")
    want = payment_reconcile(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_click_log_ingest_stream(spark, src):
    log = pd.read_parquet(f"{src}/log_records.parquet").sort_values(["timestamp"]).reset_index(drop=True)
    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    os.makedirs(f"{d}/in")
    log.to_parquet(f"{d}/in/part-0.parquet")
    schema = spark.read.parquet(f"{src}/log_records.parquet").schema
    stream = spark.readStream.schema(schema).parquet(f"{d}/in")
    S.start_click_log_ingest(stream, f"{d}/clicks", f"{d}/quarantine", f"{d}/ck").awaitTermination()
    got = S.read_output(spark, f"{d}/clicks")
    want = L.click_log_ingest(spark, src)
    cols = ["user_name", "url", "ts_ms", "topic", "partition", "offset"]
    assert Counter(tuple(r) for r in got.select(cols).collect()) == \
        Counter(tuple(r) for r in want.select(cols).collect())
    rejected = S.read_output(spark, f"{d}/quarantine").count()
    assert rejected == L.click_log_quarantine(spark, src).count()


def test_event_time_followup_stream(spark, src):
    from rivulet.plans.click_reports import event_time_followup

    v = pd.read_parquet(f"{src}/visits.parquet").sort_values("ts_ms").reset_index(drop=True)
    sentinel = pd.DataFrame({"seq": [0], "user_name": ["~sentinel"], "url": [None], "ts_ms": [v.ts_ms.max() + 10 ** 9]})
    got = _run_in_two_parts(spark, v, len(v) // 2, S.start_event_time_followup, sentinel).drop("batch_id")
    got = got.where("user_name != '~sentinel'")
    want = event_time_followup(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_processing_time_followup_stream(spark, src):
    import time

    v = pd.read_parquet(f"{src}/visits.parquet").head(50)
    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    os.makedirs(f"{d}/in")
    v.to_parquet(f"{d}/in/part-0.parquet")
    stream = spark.readStream.schema(spark.createDataFrame(v.head(1)).schema).parquet(f"{d}/in")
    q = S.start_processing_time_followup(stream, f"{d}/out", f"{d}/ck", delay_ms=1_000, interval="500 milliseconds")
    deadline = time.time() + 60
    while time.time() < deadline:
        time.sleep(2)
        if os.path.exists(f"{d}/out") and S.read_output(spark, f"{d}/out", S.PROCESSING_FOLLOWUP_SCHEMA) \
                .where("kind = 'followup'").count() == len(v):
            break
    q.stop()
    out = S.read_output(spark, f"{d}/out", S.PROCESSING_FOLLOWUP_SCHEMA).toPandas()
    arrivals = out[out.kind == "arrival"].set_index("seq").at_ms
    follow = out[out.kind == "followup"].set_index("seq").at_ms
    assert sorted(arrivals.index) == sorted(v.seq) and sorted(follow.index) == sorted(v.seq)
    assert ((follow - arrivals.reindex(follow.index)) >= 1_000).all()


def test_union_feeds_stream(spark, src):
    from rivulet.plans.log_reports import union_feeds

    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    for name in ["visits", "log_records"]:
        os.makedirs(f"{d}/{name}")
        pd.read_parquet(f"{src}/{name}.parquet").to_parquet(f"{d}/{name}/part-0.parquet")
    vs = spark.readStream.schema(spark.read.parquet(f"{src}/visits.parquet").schema).parquet(f"{d}/visits")
    ls = spark.readStream.schema(spark.read.parquet(f"{src}/log_records.parquet").schema).parquet(f"{d}/log_records")
    # The archive holds copies of some records; the stream sees each copy.
    S.start_union_feeds(vs, ls.dropDuplicates(["topic", "partition", "offset"]), f"{d}/out", f"{d}/ck").awaitTermination()
    got = S.read_output(spark, f"{d}/out")
    want = union_feeds(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_synthetic_click_stream(spark, src):
    visits = spark.read.parquet(f"{src}/visits.parquet")
    stream = S.synthetic_click_stream(spark, visits, visits, rows_per_second=200, seed=5)
    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    q = (stream.writeStream.format("parquet").option("path", f"{d}/out").option("checkpointLocation", f"{d}/ck")
         .trigger(processingTime="1 second").start())
    import time

    deadline = time.time() + 90
    while time.time() < deadline:
        time.sleep(3)
        if q.lastProgress and os.path.exists(f"{d}/out") and spark.read.parquet(f"{d}/out").count() > 0:
            break
    q.stop()
    got = spark.read.parquet(f"{d}/out")
    from rivulet.plans.row_jobs import generate_clicks

    n = got.count()
    assert n > 0
    ids = [r.id for r in got.select("id").collect()]
    batch = generate_clicks(spark, visits, visits, max(ids) + 1, 5, 0, 1_000).where(F.col("id").isin(ids))
    assert Counter(tuple(r) for r in got.select("id", "user_name", "url", "ts_ms").collect()) == \
        Counter(tuple(r) for r in batch.collect())


def _log_stream(spark, src, d):
    os.makedirs(f"{d}/in", exist_ok=True)
    pd.read_parquet(f"{src}/log_records.parquet").to_parquet(f"{d}/in/part-0.parquet")
    return spark.readStream.schema(spark.read.parquet(f"{src}/log_records.parquet").schema).parquet(f"{d}/in")


def test_click_log_relay_stream(spark, src):
    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    S.start_click_log_relay(_log_stream(spark, src, d), "web-clicks", f"{d}/ck", path=f"{d}/out").awaitTermination()
    got = S.read_output(spark, f"{d}/out")
    want = L.click_log_relay(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def _in_four_batches(spark, frame: pd.DataFrame, start) -> str:
    """Stream ``frame`` as it stands in four micro-batches with a restart after two; returns the output folder."""
    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    os.makedirs(f"{d}/in")
    schema, quarter = None, -(-len(frame) // 4)
    for i in range(4):
        frame.iloc[i * quarter : (i + 1) * quarter].to_parquet(f"{d}/in/part-{i}.parquet")
        schema = schema or spark.read.parquet(f"{d}/in/part-0.parquet").schema
        if i % 2:
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{d}/in")
            start(stream, f"{d}/out", f"{d}/ck").awaitTermination()
    return f"{d}/out"


def test_live_top_urls_from_log_stream(spark, src):
    log = pd.read_parquet(f"{src}/log_records.parquet")
    got = S.read_latest(spark, _in_four_batches(spark, log, S.start_live_top_urls_from_log))
    want = L.live_top_urls_from_log(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_dedup_keeps_very_late_clicks(spark):
    # Made-up clicks: the third comes two hours late, the last is a copy.
    clicks = pd.DataFrame({"seq": [1, 2, 3, 1], "user_name": "u", "url": "./a", "ts_ms": [9_000_000, 9_100_000, 1_000_000, 9_000_000]})
    got = S.read_output(spark, _in_four_batches(spark, clicks, S.start_dedup))
    assert sorted(r.seq for r in got.collect()) == [1, 2, 3]


def test_window_uv_stream(spark, src):
    v = pd.read_parquet(f"{src}/visits.parquet").sort_values("seq").reset_index(drop=True)
    end = pd.DataFrame({"seq": [10**9], "user_name": ["~end"], "url": [None], "ts_ms": [v.ts_ms.max() + 10**9]})
    v = pd.concat([v, end], ignore_index=True)
    late = lambda c, p, k: S.start_window_uv(c, p, k, delay="2 hours")
    got = S.read_output(spark, _in_four_batches(spark, v, late))
    w = (v.ts_ms // 10_000)[:-1]
    assert {(int(r.window_start.timestamp()) // 10, r.uv) for r in got.collect()} == \
        set(v[:-1].groupby(w).user_name.nunique().items())


def test_event_time_followup_in_arrival_order(spark, src):
    from rivulet.plans.click_reports import event_time_followup

    v = pd.read_parquet(f"{src}/visits.parquet").sort_values("seq").reset_index(drop=True)
    end = pd.DataFrame({"seq": [10**9], "user_name": ["~end"], "url": [None], "ts_ms": [v.ts_ms.max() + 10**9]})
    late = lambda c, p, k: S.start_event_time_followup(c, p, k, disorder="2 hours")
    got = S.read_output(spark, _in_four_batches(spark, pd.concat([v, end], ignore_index=True), late)).where("user_name != '~end'")
    want = event_time_followup(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def _sorted_parts(src, table, order):
    frame = pd.read_parquet(f"{src}/{table}.parquet").sort_values(order).reset_index(drop=True)
    return frame, len(frame) // 2


def test_previous_event_stream(spark, src):
    v, split = _sorted_parts(src, "visits", ["seq"])
    got = _run_in_two_parts(spark, v, split, S.start_previous_event).drop("batch_id")
    want = U.previous_event(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_changelog_stream(spark, src):
    v, split = _sorted_parts(src, "visits", ["seq"])
    got = _run_in_two_parts(spark, v, split, S.start_user_url_count_changelog).drop("batch_id")
    want = U.user_url_count_changelog(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def _with_end(frame: pd.DataFrame, **end) -> pd.DataFrame:
    """Rows in arrival order and a last one, a day after all others, that the watermark follows."""
    last = {c: [end.get(c)] for c in frame.columns} | {"ts_ms": [int(frame.ts_ms.max()) + 86_400_000]}
    return pd.concat([frame, pd.DataFrame(last)], ignore_index=True)


def test_login_fail_stream_in_arrival_order(spark, src):
    from rivulet.plans.pairings import login_fail_detect

    logins = pd.read_parquet(f"{src}/logins.parquet").sort_values("seq")
    assert not logins.ts_ms.is_monotonic_increasing
    late = lambda s, out, ck: O.start_login_fail_detect(s, out, ck, delay="3 hours")
    got = S.read_output(spark, _in_four_batches(spark, _with_end(logins, seq=0, user_name="~end"), late))
    want = login_fail_detect(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_behavior_rule_match_stream_in_arrival_order(spark, src):
    from rivulet.plans.pairings import behavior_rule_match

    actions = pd.read_parquet(f"{src}/user_actions.parquet").sort_values("seq")
    late = lambda s, out, ck: O.start_behavior_rule_match(s, f"{src}/action_rules.parquet", out, ck, delay="3 hours")
    got = S.read_output(spark, _in_four_batches(spark, _with_end(actions, seq=0, user_name="~end"), late))
    want = behavior_rule_match(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_payment_reconcile_repeated_stream(spark, src):
    from rivulet.plans.pairings import payment_reconcile_repeated

    app = pd.read_parquet(f"{src}/app_payments.parquet").assign(status=None)
    provider = pd.read_parquet(f"{src}/provider_payments.parquet")
    # Both feeds in one, in time order but for a few seconds; the job reads each from it.
    feed = pd.concat([app, provider])[["order_id", "source", "ts_ms"]]
    feed = feed.iloc[(feed.ts_ms + feed.order_id.str[-2:].astype(int) * 400).argsort(kind="stable")]
    ends = [_with_end(feed, order_id="~end", source=s).tail(1) for s in ("app", "third-party")]

    def start(s, out, ck):
        return O.start_payment_reconcile_repeated(s.where("source = 'app'"), s.where("source != 'app'"), out, ck)

    got = S.read_output(spark, _in_four_batches(spark, pd.concat([feed, *ends], ignore_index=True), start))
    want = payment_reconcile_repeated(spark, src)
    assert Counter(tuple(r) for r in got.where("order_id != '~end'").collect()) == Counter(tuple(r) for r in want.collect())


@pytest.mark.parametrize("parts", ["sorted", "few late"])
def test_late_data_routing_stream(spark, src, parts):
    from rivulet.plans.window_reports import late_data_routing, late_rows

    clicks = pd.read_parquet(f"{src}/visits.parquet").sort_values("seq").reset_index(drop=True)
    if parts == "few late":
        # Made up from the first clicks: one URL, and times up to two minutes behind those of earlier arrivals.
        clicks = clicks.head(400).assign(url="./a", ts_ms=lambda c: 10**12 + c.index * 700 - c.seq % 7 * 20_000)
    clicks = _with_end(clicks, seq=int(clicks.seq.max()) + 1, user_name="~end")

    def start(stream, out, ck):
        return K.start_late_data_routing(stream, f"{out}/counts", f"{out}/late", f"{out}/state", ck)

    out = _in_four_batches(spark, clicks, start)
    d = tempfile.mkdtemp(prefix="rivulet-stream-")
    clicks.to_parquet(f"{d}/visits.parquet")
    key = ["url", "window_start", "window_end"]
    last = S.read_output(spark, f"{out}/counts").groupBy(*key).agg(F.max("cnt").alias("cnt"))
    want = late_data_routing(spark, d).where("cnt > 0").select(*key, "cnt")
    assert Counter(tuple(r) for r in last.collect()) == Counter(tuple(r) for r in want.collect())
    late = S.read_output(spark, f"{out}/late")
    assert Counter(tuple(r) for r in late.collect()) == Counter(tuple(r) for r in late_rows(spark, d).collect())
    assert parts == "sorted" or late.count() and S.read_output(spark, f"{out}/counts").count() > last.count()


def test_periodic_user_pv_stream_reports_idle_users(spark, src):
    from rivulet.plans.click_reports import periodic_user_pv

    clicks = pd.read_parquet(f"{src}/visits.parquet").sort_values("seq").reset_index(drop=True)
    # The last row takes the watermark exactly to the latest click.
    end = pd.DataFrame({"seq": [10**9], "user_name": ["~end"], "url": [None], "ts_ms": [clicks.ts_ms.max() + 3 * 3_600_000]})
    late = lambda s, out, ck: O.start_periodic_user_pv(s, out, ck, delay="3 hours")
    got = S.read_output(spark, _in_four_batches(spark, pd.concat([clicks, end], ignore_index=True), late))
    want = periodic_user_pv(spark, src)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_live_url_counts_open_window_and_corrections(spark):
    # Made-up clicks on one URL: two on time, one after the window's end, one far too late.
    clicks = pd.DataFrame({"seq": range(1, 7), "user_name": "u", "url": ["./a", "./a", None, "./a", None, "./a"],
                           "ts_ms": [500, 3_500, 15_000, 4_000, 100_000, 5_000]})

    def start(stream, out, ck):
        return K.start_live_url_counts(stream, f"{out}/reports", f"{out}/late", f"{out}/state", ck)

    out = _in_four_batches(spark, clicks, start)
    reports = sorted((r.report, r.cnt) for r in S.read_output(spark, f"{out}/reports").collect())
    assert reports == [(1, 1), (2, 1), (3, 1), *((k, 2) for k in range(4, 11)), (11, 3)]
    assert [r.seq for r in S.read_output(spark, f"{out}/late").collect()] == [6]


def test_history_join_stream(spark, src):
    from rivulet.plans.pairings import history_join_actions

    sides = [pd.read_parquet(f"{src}/{t}.parquet").assign(side=t)[["side", "user_name", "seq", "ts_ms"]]
             for t in ("user_actions", "visits")]
    feed = pd.concat(sides).sort_values("seq", kind="stable")

    def start(s, out, ck):
        return K.start_history_join(s.where("side = 'user_actions'"), s.where("side = 'visits'"), f"{out}/pairs", f"{out}/history", ck)

    got = S.read_output(spark, _in_four_batches(spark, feed, start) + "/pairs")
    want = history_join_actions(spark, src)
    assert got.columns == want.columns and got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_session_count_stream(spark, src):
    from rivulet.plans.click_reports import session_count

    v = pd.read_parquet(f"{src}/visits.parquet").sort_values("ts_ms").reset_index(drop=True)
    sentinel = pd.DataFrame({"seq": [0], "user_name": ["~sentinel"], "url": [None], "ts_ms": [v.ts_ms.max() + 10 ** 9]})
    # All clicks in one micro-batch (none late), then the sentinel closes the sessions.
    got = _run_in_two_parts(spark, v, len(v), S.start_session_count, sentinel).drop("batch_id")
    got = got.where("user_name != '~sentinel'")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in session_count(spark, src).collect())


def test_running_profile_stream(spark, src):
    v, split = _sorted_parts(src, "visits", ["seq"])
    got = _run_in_two_parts(spark, v, split, S.start_running_profile).drop("batch_id")
    want = U.running_profile(spark, src)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_most_active_user_stream(spark, src):
    from rivulet.plans.click_reports import most_active_user

    v, split = _sorted_parts(src, "visits", ["seq"])
    got = _run_in_two_parts(spark, v, split, S.start_most_active_user)
    last = got.agg(F.max("batch_id")).first()[0]
    final = [tuple(r) for r in got.where(F.col("batch_id") == last).drop("batch_id").collect()]
    assert final == [tuple(r) for r in most_active_user(spark, src).collect()]
