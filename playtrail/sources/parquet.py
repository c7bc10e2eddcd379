"""Read Parquet tables stored in a data directory as ``<table>.parquet`` or ``<table>``.

A table can be a single file, a folder of files, or the output of the extract or compaction job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.sources.files import exists, join_path, list_names
from playtrail.sources.tables import SnapshotTable

LOG_TABLE = "common_log"
_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the default path of a table in ``data_dir``."""
    return join_path(data_dir, name + _SUFFIX)


def resolve_data_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to a table's current data, for use with any Parquet reader."""
    table = _resolve_table(spark, data_dir, name)
    return table.location() if table.exists() else table.path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using the schema it was written with."""
    table = _resolve_table(spark, data_dir, name)
    return table.read() if table.exists() else spark.read.parquet(table.path)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log from ``data_dir``."""
    return read_table(spark, data_dir, LOG_TABLE)


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in ``data_dir`` as a temporary view and return the table names."""
    names = [
        entry.removesuffix(_SUFFIX)
        for entry in list_names(spark, data_dir)
        if entry.endswith(_SUFFIX)
        or SnapshotTable(spark, join_path(data_dir, entry)).exists()
    ]
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(f"`{name}`")
    return names


def _resolve_table(spark: SparkSession, data_dir: str, name: str) -> SnapshotTable:
    default_path = table_path(data_dir, name)
    fallback_path = join_path(data_dir, name)
    return SnapshotTable(
        spark,
        (
            default_path
            if exists(spark, default_path) or not exists(spark, fallback_path)
            else fallback_path
        ),
    )
