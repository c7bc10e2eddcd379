"""Resumable backfill of the daily report for a table of requests.

The output directory contains:

* ``reports/pass=<id>/request_id=<n>/``: one CSV report per valid request;
* ``finished``: a table of completed requests, with the pass that wrote each;
* ``rejected``: a table of invalid requests, with the rejection reason.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_KEY, filter_dated_rows
from playtrail.functions.times import DAY_MS, utc_day, overlaps_any_range
from playtrail.funnel_spec import MATCH_FLOW, FunnelSpec
from playtrail.jobs.funnel_report import REPORT_SCHEMA, format_depth_flags
from playtrail.operators.funnel import compute_funnel_depths
from playtrail.plans.requests import resolve_request_windows
from playtrail.sources.csv_files import export_header, create_export_reader, write_csv
from playtrail.sources.files import join_path, list_names
from playtrail.sources.parquet import read_log, read_table
from playtrail.sources.tables import AppendTable, SnapshotTable, empty
from playtrail.window import filter_time_range
from playtrail.workspace import new_scratch_path

REQUESTS_PER_PASS = 64
_COMPLETED_REQUESTS_SCHEMA = "request_id bigint, pass_name string"


class ReportBackfill:
    """Writes backfill reports and tracks their progress in one output directory."""

    def __init__(
        self, spark: SparkSession, output_dir: str, spec: FunnelSpec = MATCH_FLOW
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.reports_folder = join_path(output_dir, "reports")
        self.rejected = SnapshotTable(spark, join_path(output_dir, "rejected"))
        self.finished = AppendTable(
            spark,
            join_path(output_dir, "finished"),
            _COMPLETED_REQUESTS_SCHEMA,
            order=["request_id"],
        )

    def run(
        self,
        requests: DataFrame,
        log: DataFrame,
        requests_per_pass: int = REQUESTS_PER_PASS,
    ) -> None:
        """Write a report for every valid request that is still pending.

        Each pass over the log processes ``requests_per_pass`` requests in date order. A batch is
        committed once all its reports are written, so an interruption loses at most one pass.
        """
        windows = resolve_request_windows(requests)
        is_valid = F.col("status") == "ok"
        self.rejected.replace(
            windows.where(~is_valid).select(
                *requests.columns, F.col("status").alias("reason")
            )
        )
        valid_requests = windows.where(is_valid).select("request_id", "t0")
        while True:
            pending_requests = valid_requests.join(
                self.finished.read(), "request_id", "left_anti"
            )
            batch = (
                pending_requests.orderBy("t0", "request_id")
                .limit(requests_per_pass)
                .toArrow()
            )
            if batch.num_rows:
                self._run_pass(batch, log)
            if batch.num_rows < requests_per_pass:
                return

    def read(self) -> DataFrame:
        """Read the rows of all completed reports, with their ``request_id``."""
        passes = self.finished.read().select("pass_name").distinct().collect()
        paths = [join_path(self.reports_folder, row.pass_name) for row in passes]
        schema = f"request_id bigint, {REPORT_SCHEMA}"
        empty_df = empty(self.spark, schema)
        if not paths:
            return empty_df
        reader = create_export_reader(self.spark, f"pass string, {schema}")
        return (
            reader.option("basePath", self.reports_folder)
            .load(paths)
            .select(*empty_df.columns)
        )

    def _run_pass(self, batch: pa.Table, log: DataFrame) -> None:
        """Process one batch of requests. The batch size bounds every broadcast in the pass."""
        requests = self.spark.createDataFrame(batch)
        reports = (
            self._depths_by_start(log, sorted(set(batch["t0"].to_pylist())))
            .join(F.broadcast(requests), "t0")
            .select(
                "request_id",
                "player_uid",
                "depth",
                format_depth_flags(self.spec).alias("flags"),
            )
            .hint("rebalance", "request_id")
        )
        pass_name = f"pass={uuid.uuid4().hex}"
        path = join_path(self.reports_folder, pass_name)
        write_csv(reports, path, partition_by=["request_id"])

        expected_partitions = {
            f"request_id={request_id}" for request_id in batch["request_id"].to_pylist()
        }
        for missing_partition in sorted(
            expected_partitions - set(list_names(self.spark, path))
        ):
            export_header(
                self.spark, join_path(path, missing_partition), reports.columns[1:]
            )
        self.finished.append(
            requests.select("request_id", F.lit(pass_name).alias("pass_name")).hint(
                "rebalance"
            )
        )

    def _depths_by_start(self, log: DataFrame, start_times: list[int]) -> DataFrame:
        """Compute each player's depth over the 24 hours from each start, joining on UTC date."""
        time_ms, t0 = F.col("time_ms"), F.col("t0")
        end_ms = t0 + (DAY_MS - 1)
        window_days = self.spark.createDataFrame(
            pa.table({"t0": start_times})
        ).withColumn(
            "log_day",
            F.explode(F.array_distinct(F.array(utc_day(t0), utc_day(end_ms)))),
        )
        filtered_log = filter_time_range(
            log, start_times[0], start_times[-1] + DAY_MS - 1
        ).where(
            overlaps_any_range(
                time_ms, time_ms, [(start, start + DAY_MS - 1) for start in start_times]
            )
        )
        events = filter_dated_rows(filtered_log.select(*EVENT_KEY)).join(
            F.broadcast(window_days), "log_day"
        )
        return compute_funnel_depths(
            events.where(time_ms.between(t0, end_ms)), ["t0", "player_uid"], self.spec
        )


def run_requested_reports_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the funnel report of every valid request, and return the reports' depths."""
    backfill = ReportBackfill(spark, output or new_scratch_path(spark, "backfill"))
    backfill.run(read_table(spark, data_dir, "run_requests"), read_log(spark, data_dir))
    return backfill.read().select("request_id", "player_uid", "depth")
