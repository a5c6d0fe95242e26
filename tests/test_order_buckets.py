"""Order buckets stay near their size whatever the spread of the order column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.operators.ordered import BUCKET, add_order_bucket

ROWS = 100_000


@pytest.mark.parametrize("order", [
    "id + 1000000000000",
    "if(id = 7, 0, id + 1000000000000)",
    f"if(id < {ROWS // 2}, id div 50, id)",
], ids=["even", "outlier", "burst"])
def test_bucket_sizes(spark, order):
    rows = spark.range(ROWS).select(F.expr(order).cast("long").alias("ts"))
    found = add_order_bucket(rows, "ts", rows_per_bucket=ROWS // 20, min_buckets=1) \
        .groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("low"), F.max("ts").alias("high")) \
        .orderBy(BUCKET).collect()
    assert sum(r.n for r in found) == ROWS and max(r.n for r in found) <= 2 * ROWS // 20
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
