"""Small hand-built inputs with known results, run through the same query
functions the library registers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from rivulet.plans import click_reports as C
from rivulet.plans import pairings as P
from rivulet.plans import row_jobs as R
from rivulet.plans import running_reports as U
from rivulet.plans import window_reports as W
from rivulet.sinks.files import write_csv
from tables import ACTIONS, APP, CLICK_FILE, LOGINS, PROVIDER, RULES, VISITS, WORDS, write_tables


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def clicks(spark):
    return write_tables(spark, visits=(CLICK_FILE, VISITS))


def by_user(df, value):
    out = {}
    for r in df.collect():
        out.setdefault(r["user_name"], []).append(value(r))
    return {k: sorted(v) for k, v in out.items()}


def test_counts_weighted_avg_hash_top_values(spark, clicks):
    changes = U.user_url_count_changelog(spark, clicks).collect()
    last = {}
    for r in sorted(changes, key=lambda r: (r.step, r.change)):
        if r.change in ("+I", "+U"):
            last[r.user_name] = r.cnt
    assert last == {"令狐冲": 5, "依琳": 2, "任盈盈": 2, "jop": 1}
    wavg = {r.user_name: r.w_avg for r in R.weighted_avg(spark, clicks).collect()}
    assert wavg == {"令狐冲": 4000, "依琳": 3500, "任盈盈": 4000, "jop": 1500000}
    hashes = {r.user_name: r.h for r in R.hash_keys(spark, clicks).collect()}
    assert hashes == {"令狐冲": 20340422, "依琳": 661558, "任盈盈": 20403515, "jop": 105419}
    top = by_user(U.top_values(spark, clicks), lambda r: (r["rank"], r["value"]))
    assert top == {"令狐冲": [(1, 8000), (2, 6000)], "依琳": [(1, 5000), (2, 2000)],
                   "任盈盈": [(1, 7000), (2, 1000)], "jop": [(1, 1500000)]}


def test_moving_average(spark, clicks):
    got = by_user(U.moving_avg_time(spark, clicks), lambda r: (r["ts_ms"], r["avg_ts_ms"]))
    assert [a for _, a in got["令狐冲"]] == [1000, 1000, 2000, 3000, 4750]
    assert [a for _, a in got["依琳"]] == [2000, 3500]
    assert [a for _, a in got["任盈盈"]] == [1000, 4000]


def _windows(df):
    return by_user(df, lambda r: (int(r["window_end"].timestamp()) if r["window_end"].tzinfo else
                                  int((r["window_end"] - dt.datetime(1970, 1, 1)).total_seconds()), r["cnt"]))


def test_sql_window_jobs(spark, clicks):
    assert _windows(C.tumble_user_counts_sql(spark, clicks)) == {
        "令狐冲": [(2, 2), (6, 1), (8, 1), (10, 1)], "依琳": [(4, 1), (6, 1)],
        "任盈盈": [(2, 1), (8, 1)], "jop": [(1502, 1)]}
    assert _windows(C.hop_user_counts_sql(spark, clicks)) == {
        "令狐冲": [(2, 2), (4, 2), (6, 1), (8, 2), (10, 2), (12, 1)], "依琳": [(4, 1), (6, 2), (8, 1)],
        "任盈盈": [(2, 1), (4, 1), (8, 1), (10, 1)], "jop": [(1502, 1), (1504, 1)]}
    assert _windows(C.cumulate_user_counts(spark, clicks)) == {
        "令狐冲": [(2, 2), (4, 2), (6, 1), (8, 2), (10, 1), (12, 1)], "依琳": [(4, 1), (6, 1), (8, 1)],
        "任盈盈": [(2, 1), (4, 1), (8, 1)], "jop": [(1502, 1), (1504, 1)]}


def test_top_users(spark, clicks):
    got = sorted((r.window_end, r.rn, r.user_name, r.cnt) for r in C.tumble_top_users(spark, clicks).collect())
    assert got == [(ts(5000), 1, "令狐冲", 3), (ts(5000), 2, "任盈盈", 1), (ts(10000), 1, "令狐冲", 2),
                   (ts(10000), 2, "任盈盈", 1), (ts(1505000), 1, "jop", 1)]
    assert [tuple(r) for r in C.global_top_users(spark, clicks).collect()] == [(1, "令狐冲", 5), (2, "任盈盈", 2)]


def test_lateral_split(spark, clicks):
    rows = R.lateral_split(spark, clicks).collect()
    assert len(rows) == 13
    assert sorted((r.word, r.length) for r in rows if r.seq == 4) == [("./pro", 5), ("id=1001", 7)]


INLINE = [(1, "令狐冲", "/home", 1000), (2, "依琳", "/cat", 9000), (3, "任盈盈", "/pay", 8000),
          (4, "依琳", "/info?id=2", 8000), (5, "任盈盈", "/home", 8000), (6, "依琳", "/error", 100000)]


def test_running_max_and_max_by_and_leader(spark):
    folder = write_tables(spark, visits=(INLINE, VISITS))
    rm = {r.seq: (r.url, r.max_ts_ms) for r in U.running_max(spark, folder).collect()}
    assert [rm[i] for i in range(1, 7)] == [("/home", 1000), ("/cat", 9000), ("/pay", 8000), ("/cat", 9000),
                                            ("/pay", 8000), ("/cat", 100000)]
    mb = {r.seq: (r.best_url, r.best_ts_ms) for r in U.running_max_by(spark, folder).collect()}
    assert [mb[i] for i in range(1, 7)] == [("/home", 1000), ("/cat", 9000), ("/pay", 8000), ("/cat", 9000),
                                            ("/pay", 8000), ("/error", 100000)]
    lead = sorted((r.step, r.leader, r.leader_cnt) for r in U.leader_history(spark, folder).collect())
    assert [(l, c) for _, l, c in lead] == [("令狐冲", 1), ("依琳", 1), ("任盈盈", 1), ("依琳", 2),
                                           ("任盈盈", 2), ("依琳", 3)]


def test_leader_history_with_copies_and_unnamed_users(spark):
    # Made-up clicks: some arrive up to three times, some have no user name.
    rows = [(i, (None, "a", "b", "a", "c")[i * i % 5], "./a", i) for i in range(60) for _ in range(1 + i % 7 // 3)]
    got = sorted(tuple(r) for r in U.leader_history(spark, write_tables(spark, visits=(rows[::-1], VISITS))).collect())
    want, counts, lead, most = [], {}, None, 0
    for step, (seq, user, _, _) in enumerate(rows, 1):
        counts[user] = counts.get(user, 0) + 1
        if counts[user] >= most:
            lead, most = user, counts[user]
        want.append((step, seq, lead, most))
    assert got == want
    assert {lead for _, _, lead, _ in want} > {None}


def test_word_counts(spark):
    others = ["world", "spark", "hive", "kylin", "hbase", "scala", "flink", "flume", "hbase", "kafka", "zk", "music"]
    folder = write_tables(spark, word_lines=([(i, "word.txt", f"hello {w}") for i, w in enumerate(others)], WORDS))
    counts = {r.word: r.cnt for r in R.word_count_batch(spark, folder).collect()}
    assert len(counts) == 12 and counts["hello"] == 12 and counts["hbase"] == 2
    running = R.word_count_running(spark, folder).collect()
    assert len(running) == 24
    assert sorted(r.cnt for r in running if r.word == "hello") == list(range(1, 13))


def test_window_interval_history_joins(spark):
    visits = [(1, "a", None, 1000), (2, "b", None, 1000), (3, "a", None, 2000), (4, "b", None, 2000)]
    actions = [(11, "a", "x", 3000), (12, "b", "x", 4000), (13, "a", "x", 4500), (14, "b", "x", 5500)]
    folder = write_tables(spark, visits=(visits, VISITS), user_actions=(actions, ACTIONS))
    pairs = sorted((r.user_name, r.visit_ts_ms, r.action_ts_ms) for r in P.window_join_actions(spark, folder).collect())
    assert pairs == [("a", 1000, 3000), ("a", 1000, 4500), ("a", 2000, 3000), ("a", 2000, 4500),
                     ("b", 1000, 4000), ("b", 2000, 4000)]
    left = [(1, "依琳", "a", 5000), (2, "令狐冲", "a", 5000), (3, "依琳", "a", 20000), (4, "令狐冲", "a", 20000),
            (5, "依琳", "a", 51000)]
    right = [(1, "令狐冲", "/home", 1000), (2, "依琳", "/cat", 9000), (3, "任盈盈", "/pay", 36000),
             (4, "依琳", "/info?id=2", 30000), (5, "任盈盈", "/home", 23000), (6, "依琳", "/error", 33000)]
    folder = write_tables(spark, visits=(right, VISITS), user_actions=(left, ACTIONS))
    got = sorted((r.user_name, r.action_ts_ms, r.visit_ts_ms) for r in P.interval_join_actions(spark, folder).collect())
    assert got == sorted([("依琳", 5000, 9000), ("令狐冲", 5000, 1000), ("依琳", 20000, 30000)])
    hist_v = [(1, "a", None, 3000), (2, "b", None, 4000), (3, "c", None, 9000)]
    hist_a = [(1, "a", "x", 1000), (2, "b", "x", 2000)]
    folder = write_tables(spark, visits=(hist_v, VISITS), user_actions=(hist_a, ACTIONS))
    got = sorted((r.user_name, r.action_ts_ms, r.visit_ts_ms) for r in P.history_join_actions(spark, folder).collect())
    assert got == [("a", 1000, 3000), ("b", 2000, 4000)]


def test_payment_reconciliation(spark):
    app = [("1000", "app", 1000), ("1001", "app", 2000), ("1003", "app", 3500)]
    prov = [("1000", "third-party", "success", 100), ("1001", "third-party", "success", 200)]
    folder = write_tables(spark, app_payments=(app, APP), provider_payments=(prov, PROVIDER))
    got = sorted((r.order_id, r.status) for r in P.payment_reconcile(spark, folder).collect())
    assert got == [("1000", "matched"), ("1001", "matched"), ("1003", "missing_provider")]
    app = [("order-1", "app", 1000), ("order-1", "app", 1000), ("order-3", "app", 3500)]
    prov = [("order-1", "third-party", "success", 3000), ("order-3", "third-party", "success", 4000)]
    folder = write_tables(spark, app_payments=(app, APP), provider_payments=(prov, PROVIDER))
    got = sorted(tuple(r) for r in P.payment_reconcile_repeated(spark, folder).collect())
    assert got == [("order-1", "matched", 1000, 3000), ("order-3", "matched", 3500, 4000)]


def test_rule_match(spark):
    actions = [(1, "001", "login", 1000), (2, "001", "home", 2000), (3, "002", "login", 3000), (4, "002", "cart", 4000)]
    rules = [(1, "login", "home", 0), (2, "login", "cart", 3500)]
    folder = write_tables(spark, user_actions=(actions, ACTIONS), action_rules=(rules, RULES))
    got = sorted((r.user_name, r.rule_id) for r in P.behavior_rule_match(spark, folder).collect())
    assert got == [("001", 1), ("002", 2)]
    early = [(1, "login", "home", 0), (2, "login", "cart", 10)]
    folder = write_tables(spark, user_actions=(actions, ACTIONS), action_rules=(early, RULES))
    assert [(r.user_name, r.rule_id) for r in P.behavior_rule_match(spark, folder).collect()] == [("002", 2)]


def test_login_failures(spark):
    logins = [(1, "user_1", "10.0.0.1", "fail", 2000), (2, "user_1", "10.0.0.1", "fail", 3000),
              (3, "user_1", "10.0.0.1", "fail", 5000), (4, "user_2", "10.0.0.2", "fail", 4000),
              (5, "user_2", "10.0.0.2", "success", 6000), (6, "user_2", "10.0.0.2", "fail", 7000),
              (7, "user_2", "10.0.0.2", "fail", 8000)]
    folder = write_tables(spark, logins=(logins, LOGINS))
    got = [tuple(r) for r in P.login_fail_detect(spark, folder).collect()]
    assert got == [("user_1", 1, 2000, 3000, 5000)]
    folder = write_tables(spark, logins=(logins + [(8, "user_1", None, "fail", 9000)], LOGINS))
    assert len(P.login_fail_detect(spark, folder).collect()) == 2


def test_previous_event(spark):
    rows = [(1, "莫大", "./cat", 1000), (2, "依琳", "./home", 2000), (3, "莫大", "./pay", 3000),
            (4, "莫大", "./home", 4000), (5, "风清扬", "./cat", 5000), (6, "莫大", "./info", 6000),
            (7, "依琳", "./info", 7000), (8, "莫大", "./pay", 8000)]
    folder = write_tables(spark, visits=(rows, VISITS))
    got = {r.seq: r.prev_url for r in U.previous_event(spark, folder).collect()}
    assert [got[i] for i in range(1, 9)] == [None, None, "./cat", "./pay", None, "./home", "./home", "./info"]


def test_late_data(spark):
    times = [1000, 11999, 2000, 12000, 3000, 71999, 4000, 72000, 5000]
    folder = write_tables(spark, visits=([(i + 1, "u", "./a", t) for i, t in enumerate(times)], VISITS))
    first = {r.window_start: (r.cnt, r.too_late) for r in W.late_data_routing(spark, folder).collect()}
    assert first[ts(0)] == (4, 1)
    assert first[ts(10000)] == (2, 0) and first[ts(70000)] == (2, 0)
    on_time = {r.window_start: r.cnt for r in W.url_view_counts(spark, folder).collect()}
    assert on_time[ts(0)] == 2
    assert [r.seq for r in W.late_rows(spark, folder).collect()] == [9]
    audit = {r.seq: (r.mark_ms, r.behind_ms) for r in C.disorder_audit(spark, folder).collect()}
    assert audit[1] == (None, 0) and audit[3] == (11999 - 2001, 11999 - 2001 - 2000)


def test_sessions(spark):
    rows = [(1, "u", "./a", 0), (2, "u", "./b", 5000), (3, "u", "./a", 10001), (4, "u", None, 10001),
            (5, "v", "./c", 3)]
    folder = write_tables(spark, visits=(rows, VISITS))
    got = sorted((r.user_name, r.session_start, r.session_end, r.cnt) for r in C.session_count(spark, folder).collect())
    assert got == [("u", ts(0), ts(10000), 2), ("u", ts(10001), ts(15001), 2), ("v", ts(3), ts(5003), 1)]
    summary = sorted(tuple(r) for r in C.session_summary(spark, folder).collect())
    assert summary[1] == ("u", ts(10001), ts(15001), 2, 1, "./a", None)
    counts = Counter(r.user_name for r in C.session_count(spark, folder).collect())
    assert counts == {"u": 2, "v": 1}


def test_sessions_across_order_buckets(spark):
    # One session that runs through every order bucket, a copy of each of its rows, and one click after a pause.
    rows = [(i, "u", f"./{i % 7}", 5_000 * i) for i in range(500)] * 2 + [(500, "u", "./z", 5_000 * 499 + 5_001)]
    folder = write_tables(spark, visits=(rows, VISITS))
    got = sorted(tuple(r) for r in C.session_summary(spark, folder).collect())
    assert got == [("u", ts(0), ts(2_500_000), 500, 7, "./0", "./2"),
                   ("u", ts(2_500_001), ts(2_505_001), 1, 1, "./z", "./z")]
    assert sorted(r.cnt for r in C.session_count(spark, folder).collect()) == [1, 1000]


def test_sql_window_job_over_csv(spark, clicks):
    folder = tempfile.mkdtemp(prefix="rivulet-csv-")
    write_csv(spark.read.parquet(f"{clicks}/visits.parquet").select("user_name", "url", "ts_ms"), f"{folder}/in")
    assert _windows(C.tumble_user_counts_csv(spark, f"{folder}/in")) == {
        "令狐冲": [(2, 2), (6, 1), (8, 1), (10, 1)], "依琳": [(4, 1), (6, 1)],
        "任盈盈": [(2, 1), (8, 1)], "jop": [(1502, 1)]}
