"""Queries without SQL: checked against direct computations in Python, exact
round trips, stated error bounds and laws, on the sf0.01 and odd tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.plans import click_reports as C
from rivulet.plans import log_reports as L
from rivulet.plans import pairings as P
from rivulet.plans import row_jobs as R
from tables import VISITS, write_tables

FOLDERS = ["sf0.01", "odd"]


def java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def visits(folder):
    return pd.read_parquet(os.path.join(folder, "visits.parquet"))


def test_hash_keys(spark, folder, visits):
    got = Counter((r.seq, r.h) for r in R.hash_keys(spark, folder).collect())
    want = Counter((s, java_hash(u)) for s, u in zip(visits.seq, visits.user_name))
    assert got == want


def test_lateral_split(spark, folder, visits):
    got = Counter(tuple(r) for r in R.lateral_split(spark, folder).collect())
    want = Counter()
    for s, u, url in zip(visits.seq, visits.user_name, visits.url):
        if url is None:
            continue
        for i, w in enumerate(java_split(url, "?")):
            want[(s, u, url, i + 1, w, utf16_len(w))] += 1
    assert got == want


def test_partition_map(spark, folder, visits):
    got = Counter(tuple(r) for r in R.partition_map(spark, folder).collect())
    want = Counter((s, None if u is None else utf16_len(u)) for s, u in zip(visits.seq, visits.url))
    assert got == want


def reconcile_by_hand(app: pd.DataFrame, prov: pd.DataFrame, wait: int = 5000) -> Counter:
    rows = defaultdict(list)
    for o, t in zip(app.order_id, app.ts_ms):
        rows[o].append((t, 0))
    for o, t in zip(prov.order_id, prov.ts_ms):
        rows[o].append((t, 1))
    out = Counter()

    def missing(o, w):
        return (o, "missing_provider", w[0], None) if w[1] == 0 else (o, "missing_app", None, w[0])

    for o, rs in rows.items():
        w = None
        for t, side in sorted(rs):
            if w is not None and w[0] + wait < t:
                out[missing(o, w)] += 1
                w = None
            if w is None or w[1] == side:
                w = (t, side)
            else:
                a, p = (w[0], t) if w[1] == 0 else (t, w[0])
                out[(o, "matched", a, p)] += 1
                w = None
        if w is not None:
            out[missing(o, w)] += 1
    return out


def test_payment_reconcile_repeated(spark, folder):
    app = pd.read_parquet(os.path.join(folder, "app_payments.parquet"))
    prov = pd.read_parquet(os.path.join(folder, "provider_payments.parquet"))
    got = Counter(tuple(r) for r in P.payment_reconcile_repeated(spark, folder).collect())
    assert got == reconcile_by_hand(app, prov)


def test_approx_window_uv(spark, folder, visits):
    got = {r.window_start: (r.pv, r.uv_approx) for r in C.approx_window_uv(spark, folder).collect()}
    v = visits.assign(h=(visits.ts_ms // 3_600_000) * 3_600_000)
    exact = v.groupby("h").agg(pv=("seq", "size"), uv=("user_name", "nunique"))
    assert len(got) == len(exact)
    for h, row in exact.iterrows():
        pv, uv = got[pd.Timestamp(int(h), unit="ms").to_pydatetime()]
        assert pv == row.pv
        assert abs(uv - row.uv) <= 0.05 * row.uv


def test_approx_top_urls(spark, folder, visits):
    rows = C.approx_top_urls(spark, folder).collect()
    counts = visits.dropna(subset=["url"]).groupby("url").size()
    n = int(counts.sum())
    assert [r.rn for r in rows] == list(range(1, min(10, len(counts)) + 1))
    for r in rows:
        assert abs(r.cnt_approx - counts[r.url]) <= 0.001 * n
    tenth = sorted(counts, reverse=True)[min(10, len(counts)) - 1]
    must = set(counts[counts > tenth + 0.002 * n].index)
    assert must <= {r.url for r in rows}
    assert [(r.cnt_approx, r.url) for r in rows] == sorted(((r.cnt_approx, r.url) for r in rows),
                                                           key=lambda x: (-x[0], x[1]))


def test_delay_quantiles(spark, folder):
    log = pd.read_parquet(os.path.join(folder, "log_records.parquet")).drop_duplicates(["topic", "partition", "offset"])
    got = {(r.topic, r.partition): r for r in L.delay_quantiles(spark, folder).collect()}
    for (topic, part), g in log.groupby(["topic", "partition"]):
        g = g.sort_values("offset")
        ms = g["timestamp"].astype("int64") // (1000 if str(g["timestamp"].dtype).endswith("[us, UTC]") else 1_000_000)
        prior = ms.cummax().shift(1)
        lags = sorted((prior - ms).clip(lower=0).fillna(0).astype("int64").tolist())
        r = got[(topic, int(part))]
        n = len(lags)
        assert r.n == n and r.max_lag == lags[-1]
        for q, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in lags if x < value)
            hi = sum(1 for x in lags if x <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_click_log_quarantine_law(spark, folder):
    parsed = L.click_log_ingest(spark, folder).select("topic", "partition", "offset")
    rejected = L.click_log_quarantine(spark, folder).select("topic", "partition", "offset")
    log = pd.read_parquet(os.path.join(folder, "log_records.parquet"))
    clicks = log[log.topic.isin(["web-clicks", "app-clicks"])].drop_duplicates(["topic", "partition", "offset"])
    both = Counter(tuple(r) for r in parsed.unionByName(rejected).collect())
    assert both == Counter(zip(clicks.topic, clicks.partition, clicks.offset))


def test_window_apply_summary(spark, folder, visits):
    got = {(r.user_name, r.window_start): (r.cnt, r.span_ms) for r in R.window_apply(spark, folder).collect()}
    v = visits.assign(ws=(visits.ts_ms // 10_000) * 10_000)
    want = {}
    for (u, ws), g in v.groupby(["user_name", "ws"]):
        want[(u, pd.Timestamp(int(ws), unit="ms").to_pydatetime())] = (len(g), int(g.ts_ms.max() - g.ts_ms.min()))
    assert got == want


def test_window_apply_hands_over_arrays_or_frames(spark, folder, visits):
    def last_seq(key, rows):
        kind = type(rows).__name__
        return [{"user_name": key[0], "kind": kind, "n": len(rows["url"]), "last": int(list(rows["seq"])[-1])}]

    run = lambda arrays: {tuple(r) for r in R.window_apply(
        spark, folder, last_seq, "user_name string, kind string, n long, last long", arrays=arrays).collect()}
    frames, arrays = run(False), run(True)
    assert {r[1] for r in frames} == {"DataFrame"} and {r[1] for r in arrays} == {"dict"}
    assert {(u, n, s) for u, _, n, s in frames} == {(u, n, s) for u, _, n, s in arrays}


def test_processing_time_followup(spark, folder, visits):
    rows = C.processing_time_followup(spark, folder).collect()
    assert len(rows) == len(visits)
    assert all((r.followup_at - r.processed_at).total_seconds() == 10 for r in rows)


def test_rebalance_is_even(spark, folder):
    sizes = R.rebalance_write(spark, folder, 8).groupBy(F.spark_partition_id().alias("p")).count().collect()
    counts = [r["count"] for r in sizes]
    mean = sum(counts) / 8
    assert len(counts) == 8 and all(0.9 * mean <= c <= 1.1 * mean for c in counts)


def test_synthetic_clicks_repeatable_and_uniform(spark):
    users = [f"user{i}" for i in range(7)] + ["令狐冲"]
    urls = ["./home", "./cart", "./pay", "./prod?id=1", None]
    # Made-up visits, only to give the generator its value lists.
    rows = [(i, users[i % len(users)], urls[i % len(urls)], 1000 * i) for i in range(40)]
    folder = write_tables(spark, visits=(rows, VISITS))
    a = R.synthetic_clicks(spark, folder, n=1_000_000, seed=3, t0_ms=0, step_ms=10)
    shares = {r.user_name: r["count"] for r in a.groupBy("user_name").count().collect()}
    assert set(shares) == set(users)
    assert all(abs(c / 1_000_000 - 1 / 8) <= 0.1 / 8 for c in shares.values())
    url_shares = {r.url: r["count"] for r in a.groupBy("url").count().collect()}
    assert set(url_shares) == {u for u in urls if u}
    assert all(abs(c / 1_000_000 - 1 / 4) <= 0.1 / 4 for c in url_shares.values())
    small = lambda seed: sorted(tuple(r) for r in R.synthetic_clicks(spark, folder, n=200, seed=seed, t0_ms=5, step_ms=10).collect())
    assert small(3) == small(3)
    assert small(3) != small(4)
    assert [r[0] for r in small(3)] == list(range(200)) and small(3)[1][3] == 15


def test_synthetic_clicks_come_grouped_by_url(spark):
    # Made-up visits, only to give the generator its value lists.
    rows = [(i, f"user{i % 9}", f"./page{i % 30}", i) for i in range(90)]
    folder = write_tables(spark, visits=(rows, VISITS))
    urls = [r.url for r in R.synthetic_clicks(spark, folder, n=3_000, t0_ms=0).collect()]
    assert len(set(urls)) == 30
    assert sum(a != b for a, b in zip(urls, urls[1:])) == 29


def test_periodic_counts_take_little_room(spark):
    # Made-up clicks: 200 users start on 20 instants of the period and stay idle for a day.
    rows = [(i, f"u{i}", "./a", 10_000 * (i // 20) + 7 * (i % 20)) for i in range(200)] + [(200, "end", "./a", 86_400_000)]
    folder = write_tables(spark, visits=(rows, VISITS))
    out = f"{folder}/ticks"
    C.periodic_user_pv(spark, folder).write.parquet(out)
    n = spark.read.parquet(out).count()
    assert n == sum((86_400_000 - t) // 10_000 for _, _, _, t in rows)
    assert sum(os.path.getsize(f"{out}/{f}") for f in os.listdir(out)) < 3 * n
