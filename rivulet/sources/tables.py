"""Loading the clickstream tables from a folder of Parquet files.

Each table is one Parquet file (or folder) named ``<table>.parquet`` under the
data folder. Reading through ``spark.read.parquet`` keeps filters and column
selection pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLICK_TABLES = (
    "visits", "user_actions", "action_rules", "logins", "app_payments",
    "provider_payments", "log_records", "word_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(folder, name))


def load_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of the data folder as a file stream.

    The file-stream source needs a glob or a folder; a bracket glob matching
    exactly the table's own path lets a single-file table be streamed too.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


def register_views(spark: SparkSession, folder: str, names=CLICK_TABLES) -> None:
    """Register each table as a temporary view under its own name, for SQL jobs."""
    for name in names:
        load(spark, folder, name).createOrReplaceTempView(name)
