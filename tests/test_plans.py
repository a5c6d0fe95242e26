"""Physical plans: native queries stay in the JVM, scans read only what they
need, and a user holding half of all rows is still spread over tasks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators.ordered import running
from rivulet.plans import click_reports, log_reports, pairings, row_jobs, running_reports, window_reports
from rivulet.plans import running_reports as U
from tables import VISITS, write_tables

PYTHON_BY_DESIGN = {"partition_map", "window_apply", "synthetic_clicks"}
MODULES = [window_reports, click_reports, running_reports, pairings, log_reports, row_jobs]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_queries():
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            code = getattr(fn, "__code__", None)
            if code is not None and fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and code.co_varnames[:2] == ("spark", "folder") and name not in PYTHON_BY_DESIGN:
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("fn", list(_batch_queries()))
def test_no_python_in_native_queries(spark, data_root, fn):
    plan = _plan(fn(spark, os.path.join(data_root, "sf0.001")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_window_count_scan_is_pruned_and_filtered(spark, data_root):
    df = window_reports.tumble_offset_count(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(url)]" in plan
    assert "ReadSchema: struct<url:string,ts_ms:bigint>" in plan


LATENESS_REPORTS = ["hop_top_urls", "url_view_counts", "window_uv", "window_pv_per_uv", "hop_pv_per_uv", "window_avg_time",
                    "early_fire_counts", "late_data_routing", "late_rows"]


@pytest.mark.parametrize("name", LATENESS_REPORTS)
def test_lateness_sorts_no_clicks(spark, data_root, name):
    plan = _plan(getattr(window_reports, name)(spark, os.path.join(data_root, "sf0.01")))
    # Deepest first: between the scan of the clicks and the first aggregate there is neither a sort nor a shuffle.
    below = plan.split("HashAggregate")[-1] if name != "late_rows" else plan
    assert "visits.parquet" in below
    assert "Sort" not in below and "hashpartitioning" not in below and "BroadcastHashJoin" in below


def test_sessions_shuffle_whole_rows_once(spark, data_root):
    plan = _plan(click_reports.session_summary(spark, os.path.join(data_root, "sf0.01")))
    # Copies are dropped where the sessions are labelled: rows are dealt by user and time, never by arrival number.
    assert "hashpartitioning(seq" not in plan
    assert plan.count("hashpartitioning(user_name") <= 5


def test_leader_history_deals_out_no_row_by_arrival_number(spark, data_root):
    plan = _plan(U.leader_history(spark, os.path.join(data_root, "sf0.01")))
    # Copies need no grouping of their own; rows go straight from the scan to the first running count.
    assert "hashpartitioning(seq" not in plan
    assert "Generate" not in plan


def test_totals_of_a_shared_bucket_need_no_second_sort(spark):
    rows = spark.range(1_000).select("id", (F.col("id") % 7).alias("u"), F.floor(F.col("id") / 100).alias("part"))
    first = running(rows, [], "id", {"n": ("count", F.lit(1))}, bucket="part")
    after = _plan(first.groupBy("part").agg(F.max(F.struct("n", "u")))).split("Window [")[0]
    # The running count leaves rows dealt out and sorted by bucket, which is all that the maximum needs.
    assert "Exchange" not in after and "Sort [" not in after


def test_hot_user_is_spread(spark):
    # Made-up clicks: one user holds half of all rows.
    rows = [(i, "hot" if i % 2 == 0 else f"u{i % 97}", f"./p{i % 5}", 1_000 * i) for i in range(4_000)]
    folder = write_tables(spark, visits=(rows, VISITS))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for job in (U.running_max, U.previous_event, U.moving_avg_time):
            out = job(spark, folder)
            # Aggregate every output column so the ordered computation is not pruned away.
            tagged = out.select("*", F.spark_partition_id().alias("_pid"))
            sizes = (tagged.where(F.col("user_name") == "hot").groupBy("_pid")
                     .agg(F.count(F.lit(1)).alias("n"), *[F.count(c) for c in out.columns]).collect())
            assert len(sizes) > 1, job.__name__
            assert max(r["n"] for r in sizes) < 2_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
