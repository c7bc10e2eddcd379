"""Compact the arrival-ordered log into a deduplicated table partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_KEY, group_by_event
from playtrail.functions.times import utc_day
from playtrail.sources.daily import by_day
from playtrail.sources.parquet import read_log
from playtrail.sources.tables import SnapshotTable
from playtrail.workspace import new_scratch_path


class RowCountMismatch(RuntimeError):
    """Raised when the output row counts do not reconcile with the input."""


def first_deliveries(log: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first payload to arrive and the row count as ``copies``."""
    first_delivery = F.min(F.struct("stored_ms", "extra", "device_id"))
    events = group_by_event(log).agg(
        first_delivery.alias("first"), F.count("*").alias("copies")
    )
    log_day = utc_day(F.col("time_ms")).alias("log_day")
    return events.select(*EVENT_KEY, log_day, "first.*", "copies")


def compact_log(log: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with the deduplicated log, and return it.

    There is one partition per day and one for null event times, each sorted by time so date range
    queries can skip data. The new snapshot is committed only if ``copies`` sums to the input count.
    """
    input_count = log.count()

    def validate_row_count(written_df: DataFrame) -> None:
        total_copies = written_df.agg(F.sum("copies")).first()[0] or 0
        if total_copies != input_count:
            raise RowCountMismatch(
                f"read {input_count} rows, but the output accounts for {total_copies}"
            )

    table = SnapshotTable(log.sparkSession, path)
    events = by_day(first_deliveries(log)).sortWithinPartitions("log_day", "time_ms")
    table.replace(events, partition_by=["log_day"], check=validate_row_count)
    return table.read()


def run_log_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the log and rewrite it partitioned by day."""
    return compact_log(
        read_log(spark, data_dir), output or new_scratch_path(spark, "compacted")
    )
