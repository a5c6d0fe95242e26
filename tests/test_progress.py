"""Common progress of feeds that advance at different speed, on made-up rows with known marks."""

from __future__ import annotations

from rivulet.operators.progress import completed_windows, with_common_progress

# Feed a runs ahead, b follows; c isn't one of the feeds that count.
ROWS = [(1, "a", 5_000), (2, "a", 30_000), (3, "b", 4_000), (4, "c", 90_000), (5, "b", 12_000), (6, "a", 8_000),
        (7, "b", 25_000), (8, "a", 40_000)]


def test_the_slowest_feed_sets_the_mark(spark):
    rows = spark.createDataFrame(ROWS, "seq long, feed string, ts_ms long")
    marks = {r.seq: r.mark_ms for r in with_common_progress(rows, "feed", ["a", "b"], 1_000).collect()}
    assert marks == {1: None, 2: None, 3: None, 4: 3_000, 5: 3_000, 6: 11_000, 7: 11_000, 8: 24_000}


def test_windows_are_complete_when_every_feed_has_passed(spark):
    rows = spark.createDataFrame(ROWS, "seq long, feed string, ts_ms long")
    found = {r._ws: r.complete_seq for r in completed_windows(rows, "feed", ["a", "b"], 10_000, 2_000).collect()}
    assert found == {0: 5, 10_000: 7, 20_000: None, 30_000: None, 40_000: None, 90_000: None}
    assert completed_windows(rows.limit(0), "feed", ["a", "b"], 10_000).count() == 0
