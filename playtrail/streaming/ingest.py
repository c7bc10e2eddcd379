"""Exactly-once ingestion of the event stream into a table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_KEY, LOG_SCHEMA
from playtrail.jobs.compaction import first_deliveries
from playtrail.sources.daily import insert_missing, read_or_empty
from playtrail.sources.files import join_path
from playtrail.sources.tables import AppendTable
from playtrail.streaming.live_table import LiveTable


class LogIngest(LiveTable):
    """Write new events to ``events``, partitioned by day, and null-time rows to ``quarantine``.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict state. Events are
    deduplicated against the target table instead: a duplicate has the same event time as its
    original, so both belong to the same partition.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events_path = join_path(folder, "events")
        self.quarantine = AppendTable(
            spark, join_path(folder, "quarantine"), LOG_SCHEMA, order=["stored_ms"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        has_time = F.col("time_ms").isNotNull()
        self.quarantine.append(batch_df.where(~has_time), batch_id)
        events_df = first_deliveries(batch_df.where(has_time)).drop("copies")
        insert_missing(events_df, self.events_path, EVENT_KEY)

    def read(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.events_path, f"{LOG_SCHEMA}, log_day date"
        )


def run_stream_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log into a deduplicated event table partitioned by day."""
    return LogIngest.from_history(spark, data_dir, output).select(*EVENT_KEY, "log_day")
