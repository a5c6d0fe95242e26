"""Build small click tables for tests and write them where queries read them."""

from __future__ import annotations

import os
import tempfile

VISITS = "seq long, user_name string, url string, ts_ms long"
ACTIONS = "seq long, user_name string, action string, ts_ms long"
RULES = "rule_id long, action1 string, action2 string, valid_from_ms long"
LOGINS = "seq long, user_name string, ip_address string, event_type string, ts_ms long"
APP = "order_id string, source string, ts_ms long"
PROVIDER = "order_id string, source string, status string, ts_ms long"
LOG = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
WORDS = "line_id long, file_name string, line string"


def write_tables(spark, **tables) -> str:
    """Write each ``name=(rows, ddl)`` as ``<folder>/<name>.parquet``; return the folder."""
    folder = tempfile.mkdtemp(prefix="rivulet-tables-")
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# A small click file: four users, row 4 out of order (arrives after later times).
CLICK_FILE = [
    (1, "令狐冲", "./home", 1000), (2, "令狐冲", "./home", 1001), (3, "依琳", "./cart", 2000),
    (4, "任盈盈", "./pro?id=1001", 1000), (5, "令狐冲", "./home", 4000), (6, "依琳", "./pro?id=0003", 5000),
    (7, "令狐冲", "./pro?id=1021", 6000), (8, "任盈盈", "./cart", 7000), (9, "令狐冲", "./cart", 8000),
    (10, "jop", "./caty", 1500000),
]
