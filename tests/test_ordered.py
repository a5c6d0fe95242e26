"""The order-bucket primitives against brute force, with buckets small
enough that every cross-bucket path is taken; includes null keys, a hot key
and repeated deliveries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators import ordered as O


def _key(x):
    return tuple((v is None, v) for v in x)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(500):
        u = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"u{rnd.randint(0, 15)}")
        out.append((i * 1000 + rnd.randint(0, 5), u, rnd.randint(0, 10_000)))
        if rnd.random() < 0.05:
            out.append(out[-1])
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "seq long, u string, ts long")


def test_prior_max_global(df, rows):
    got = sorted(((r.seq, r.u, r.ts, r.prior_max) for r in O.prior_max(df, "seq", "ts", rows_per_bucket=29).collect()), key=_key)
    want = []
    for s, u, t in rows:
        prior = [t2 for s2, _, t2 in rows if s2 < s]
        want.append((s, u, t, max(prior) if prior else None))
    assert got == sorted(want, key=_key)


def test_prior_max_keyed(df, rows):
    got = sorted(((r.seq, r.u, r.ts, r.pm) for r in
                  O.prior_max(df, "seq", "ts", keys="u", out="pm", rows_per_bucket=29).collect()), key=_key)
    want = []
    for s, u, t in rows:
        prior = [t2 for s2, u2, t2 in rows if s2 < s and u2 == u]
        want.append((s, u, t, max(prior) if prior else None))
    assert got == sorted(want, key=_key)


def _by_key(rows):
    by = defaultdict(list)
    for s, u, t in sorted(rows, key=lambda r: r[0]):
        by[u].append((s, t))
    return by


def test_running(df, rows):
    r = O.running(df, "u", "seq", {"step": ("count", F.lit(1)), "mx": ("max", F.col("ts")),
                                   "first": ("min", F.struct("seq", "ts"))}, rows_per_bucket=29)
    got = sorted(((x.u, x.step, x.mx, x.first.ts) for x in r.collect()), key=_key)
    want = [(u, i + 1, max(t for _, t in lst[:i + 1]), lst[0][1])
            for u, lst in _by_key(rows).items() for i in range(len(lst))]
    assert got == sorted(want, key=_key)


def test_lookback(df, rows):
    lb, parts = O.with_lookback(df, "u", "seq", 3, rows_per_bucket=29)
    w = Window.partitionBy(*parts).orderBy("seq")
    res = O.drop_halo(lb.select("*", F.lag("ts", 1).over(w).alias("p1"), F.lag("ts", 3).over(w).alias("p3")))
    got = sorted(((x.u, x.seq, x.ts, x.p1, x.p3) for x in res.collect()), key=_key)
    want = [(u, s, t, lst[i - 1][1] if i >= 1 else None, lst[i - 3][1] if i >= 3 else None)
            for u, lst in _by_key(rows).items() for i, (s, t) in enumerate(lst)]
    assert got == sorted(want, key=_key)


def test_running_prev_max(spark):
    # Unique order values, as after grouping repeated deliveries.
    rnd = random.Random(3)
    rows = [(i * 7 + rnd.randint(0, 3) * 0, rnd.choice(["hot", "hot", "a", "b"]), rnd.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, u string, ts long")
    got = sorted((r.seq, r.pm, r.gpm) for r in
                 O.running(O.running(df, "u", "seq", {"pm": ("prev_max", F.col("ts"))}, rows_per_bucket=17),
                           [], "seq", {"gpm": ("prev_max", F.col("ts"))}, rows_per_bucket=17).collect())
    want = []
    for s, u, t in rows:
        before_u = [t2 for s2, u2, t2 in rows if s2 < s and u2 == u]
        before = [t2 for s2, _, t2 in rows if s2 < s]
        want.append((s, max(before_u) if before_u else None, max(before) if before else None))
    assert got == sorted(want)
