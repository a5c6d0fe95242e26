"""File sinks: rolling text archives, CSV tables filled by position, routed
outputs and files of even size.

Batch writes go through Spark's committers, so a failed job leaves no
partial output visible. Streaming writes keep their own commit log
(``_spark_metadata``) next to the data; readers going through
``spark.read`` see only files of committed micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.parse import render_click

#: Size at which a text file is closed and the next one begins.
FILE_BYTES = 1 << 30

#: Bytes of a line assumed for streams, whose lines can't be measured first.
STREAM_LINE_BYTES = 64


def click_lines(clicks: DataFrame) -> DataFrame:
    """Clicks rendered as ``user, url, ts`` text lines (null URL as an empty field)."""
    return clicks.select(render_click().alias("value"))


def lines_per_file(lines: DataFrame, file_bytes: int = FILE_BYTES) -> int:
    """How many of these lines, with their line ends, fill a file of ``file_bytes``."""
    mean = lines.agg(F.avg(F.octet_length("value") + 1)).first()[0]
    return max(1, int(file_bytes / (mean or 1)))


def write_text_archive(clicks: DataFrame, path: str, checkpoint: str | None = None,
                       file_bytes: int = FILE_BYTES, roll_interval: str = "5 minutes",
                       available_now: bool = False) -> StreamingQuery | None:
    """Append clicks as UTF-8 text lines to files under ``path``.

    A file closes at about ``file_bytes``, by the mean size of the lines (of
    ``STREAM_LINE_BYTES`` in a stream); a stream also starts new
    files at every trigger (``roll_interval``), which bounds file age and idle
    time, or processes what is there and stops with ``available_now``. For a
    stream, ``checkpoint`` is required and the started query is returned.
    """
    lines = click_lines(clicks)
    if clicks.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming archive needs a checkpoint location")
        writer = (lines.writeStream.format("text").option("path", path)
                  .option("checkpointLocation", checkpoint)
                  .option("maxRecordsPerFile", max(1, file_bytes // STREAM_LINE_BYTES)))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=roll_interval)
        return writer.start()
    lines.write.mode("append").option("maxRecordsPerFile", lines_per_file(lines, file_bytes)).text(path)
    return None


def write_routes(routed: DataFrame, path: str, route_col: str = "route", fmt: str = "parquet") -> None:
    """Write each route as its own output folder ``path/route=<name>`` in one pass."""
    routed.write.mode("append").partitionBy(route_col).format(fmt).save(path)


def write_even_files(df: DataFrame, path: str, files: int, fmt: str = "parquet") -> None:
    """Write ``files`` files of similar size whatever the key skew
    (round-robin repartitioning before the write)."""
    df.repartition(files).write.mode("append").format(fmt).save(path)


def declare_csv_table(spark: SparkSession, name: str, columns: str, path: str) -> None:
    """Declare a headerless UTF-8 CSV table at ``path`` with a DDL column list."""
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({columns}) USING csv
        OPTIONS (header 'false', encoding 'UTF-8', ignoreLeadingWhiteSpace 'false',
                 ignoreTrailingWhiteSpace 'false')
        LOCATION '{path}'""")


def insert_by_position(spark: SparkSession, view: str, table: str) -> None:
    """Append a named view to a table; columns are matched by position."""
    spark.sql(f"INSERT INTO {table} SELECT * FROM {view}")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headerless UTF-8 CSV copy that keeps spaces and empty strings."""
    (df.write.mode("overwrite").option("header", "false").option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
