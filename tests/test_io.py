"""File sources and sinks: text lines, routed outputs, even file sizes and
event-time columns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rivulet.functions.time import event_time
from rivulet.plans import row_jobs as R
from rivulet.sinks.files import write_even_files, write_routes
from rivulet.sources.text import read_lines


def test_read_lines_keeps_every_line(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-text-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("hello world\n\n  spaced  line\nhello\tspark")
    rows = read_lines(spark, folder).collect()
    assert [r.line for r in rows] == ["hello world", "", "  spaced  line", "hello\tspark"]
    assert all(r.file_name.endswith("a.txt") for r in rows)


def test_routes_land_in_their_own_folders(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    routed = R.split_routes(spark, folder)
    out = tempfile.mkdtemp(prefix="rivulet-routes-") + "/out"
    write_routes(routed, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=main", "route=r1", "route=r2"]
    back = spark.read.parquet(out)
    assert back.count() == routed.count()
    assert back.where("route = 'r1'").where("user_name != 'uptime_probe'").count() == 0


def test_even_files(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "visits.parquet"))
    out = tempfile.mkdtemp(prefix="rivulet-even-") + "/out"
    write_even_files(df, out, 8)
    counts = spark.read.parquet(out).groupBy(F.input_file_name()).count().collect()
    sizes = [r["count"] for r in counts]
    mean = sum(sizes) / len(sizes)
    assert len(sizes) == 8 and all(0.9 * mean <= c <= 1.1 * mean for c in sizes)


def test_event_time_units(spark):
    df = spark.createDataFrame([(1_500,)], "t long")
    row = df.select(event_time("t").alias("ms"), event_time("t", "s").alias("s"),
                    event_time("t", truncate_to_second=True).alias("trunc")).first()
    epoch = dt.datetime(1970, 1, 1)
    assert row.ms == epoch + dt.timedelta(milliseconds=1_500)
    assert row.s == epoch + dt.timedelta(seconds=1_500)
    assert row.trunc == epoch + dt.timedelta(seconds=1)
