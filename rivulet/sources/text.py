"""Text files as tables: one row per line, with the file it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``file_name, line``."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``file_name, line``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
