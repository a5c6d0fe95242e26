"""Account groups against a plain union of sets, the refresh of single days,
and the positions at which a live log is read."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pandas as pd
import pytest

from rivulet.plans import journeys as J
from rivulet.sinks.files import lines_per_file
from rivulet.sources.log_archive import EARLIEST, kafka_options


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_linked_accounts(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    logins = pd.read_parquet(f"{folder}/logins.parquet")
    used = logins[(logins.event_type == "success") & logins.ip_address.notna()]
    groups: dict[str, set] = {}
    for users in used.groupby("ip_address").user_name.agg(set):
        if 2 <= len(users) <= 5:
            merged = set().union(*[groups.get(u, {u}) for u in users])
            groups.update(dict.fromkeys(merged, merged))
    want = {(user, min(group), len(group)) for user, group in groups.items()}
    got = [tuple(r) for r in J.linked_accounts(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_refreshing_a_day_keeps_the_others(spark):
    schema = "user_name string, day date, clicks long"
    path = tempfile.mkdtemp(prefix="rivulet-days-") + "/table"

    def refresh(*rows):
        J.refresh_user_days(spark.sql("SELECT * FROM VALUES " + ", ".join(
            f"('{user}', DATE'{day}', {n}L)" for user, day, n in rows) + " AS t(user_name, day, clicks)"), path)

    refresh(("a", "2026-05-04", 1), ("b", "2026-05-04", 2), ("a", "2026-05-05", 3))
    refresh(("a", "2026-05-04", 7))
    rows = spark.read.schema(schema).parquet(path).select("user_name", "day", "clicks").collect()
    assert sorted((r[0], str(r[1]), r[2]) for r in rows) == [("a", "2026-05-04", 7), ("a", "2026-05-05", 3)]


def test_live_log_starts_each_partition_at_its_position():
    by_offset, by_time = kafka_options("broker:9092", {
        "web": {0: 17, 1: EARLIEST, 2: datetime(2026, 5, 5)}, "app": {0: datetime(2026, 5, 5, 0, 0, 1)}})
    assert json.loads(by_offset["assign"]) == {"web": [0, 1]}
    assert json.loads(by_offset["startingOffsets"]) == {"web": {"0": 17, "1": -2}}
    assert json.loads(by_time["assign"]) == {"web": [2], "app": [0]}
    assert json.loads(by_time["startingOffsetsByTimestamp"]) == {
        "web": {"2": 1777939200000}, "app": {"0": 1777939201000}}


def test_text_files_roll_by_size(spark):
    lines = spark.createDataFrame([("é" * 4,), ("a",)], "value string")
    assert lines_per_file(lines, 55) == 10
    assert lines_per_file(lines.limit(0), 55) == 55
