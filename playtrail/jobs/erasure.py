"""Erase closed accounts from a stored copy of the log and write an audit record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.times import utc_day
from playtrail.jobs.compaction import RowCountMismatch
from playtrail.operators.joins import fits_broadcast, join_lookup
from playtrail.sources.daily import by_day
from playtrail.sources.files import join_path
from playtrail.sources.parquet import read_log, read_table
from playtrail.sources.tables import ErasableTable, SnapshotTable
from playtrail.workspace import new_scratch_path, materialize_as_parquet


class StaleVersionsError(RuntimeError):
    """Raised when rows erased from the table may remain in ``folders`` left by an earlier run."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(f"to complete the erasure, remove: {', '.join(folders)}")
        self.folders = folders


class ErasableLog:
    """A full copy of the log, partitioned by day, that supports account erasure.

    An account is closed if it has rows but no profile. Rows with a null player ID are always kept.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ErasableTable(spark, path)

    def store(self, log: DataFrame) -> None:
        """Initialize the table with every row of ``log``, unless it already exists."""
        if not self.table.exists():
            dated_log = log.withColumn("log_day", utc_day(F.col("time_ms")))
            self.table.replace(by_day(dated_log), partition_by=["log_day"])

    def erase_closed_accounts(self, profiles: DataFrame) -> None:
        """Rewrite the table without closed accounts, and delete the previous version.

        The new version and its audit record are committed atomically, and only if the daily row
        counts reconcile, so an erasure is safe to rerun after any interruption. The rewrite is
        skipped if there are no closed accounts.

        Only versions written by this instance are deleted. If an earlier run left other versions,
        every call raises :class:`StaleVersionsError` listing them until they are removed.
        """
        log = self.table.read()
        player_days = materialize_as_parquet(_count_player_day_rows(log, profiles))
        closed_accounts = materialize_as_parquet(
            player_days.where("is_closed").select("player_uid").distinct()
        )
        audit_df = _build_erasure_audit(player_days)

        def validate_and_write_audit(written_df: DataFrame) -> None:
            expected_counts = audit_df.where("rows_left > 0").select(
                "log_day", "rows_left"
            )
            combined_counts = expected_counts.union(
                written_df.groupBy("log_day").count()
            )
            if (
                not combined_counts.groupBy(*combined_counts.columns)
                .count()
                .where("count = 1")
                .isEmpty()
            ):
                raise RowCountMismatch(
                    "the rows left and erased do not add up to the rows before"
                )
            self._receipt_of(self.table.newest_name()).replace(audit_df)

        if not closed_accounts.isEmpty():
            retained_df = join_lookup(log, closed_accounts, ["player_uid"], "left_anti")
            # A broadcast join preserves the partitioning by day, so it needs no repartition.
            retained_df = (
                retained_df if fits_broadcast(closed_accounts) else by_day(retained_df)
            )
            self.table.replace(
                retained_df, partition_by=["log_day"], check=validate_and_write_audit
            )
        elif not (audit_table := self._receipt_of(self.table.current_name())).exists():
            audit_table.replace(audit_df)

        self.table.remove_own_old_versions()
        if stale_folders := self.table.unused_folders():
            raise StaleVersionsError(stale_folders)

    def receipt(self) -> DataFrame:
        """Return the audit record of the erasure that produced the current version.

        It contains ``rows_before``, ``rows_erased`` and ``rows_left`` for each ``log_day``.
        """
        return self._receipt_of(self.table.current_name()).read()

    def _receipt_of(self, version: str) -> SnapshotTable:
        return SnapshotTable(
            self.table.spark, join_path(self.table.path, "receipts", version)
        )


def run_closed_account_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the log, partitioned by day, and erase accounts without a profile from the copy."""
    erasable_log = ErasableLog(spark, output or new_scratch_path(spark, "erased"))
    erasable_log.store(read_log(spark, data_dir))
    erasable_log.erase_closed_accounts(read_table(spark, data_dir, "player_profiles"))
    return erasable_log.table.read()


def _count_player_day_rows(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count rows per player-day and flag closed accounts. Aggregating first avoids join skew."""
    profile_ids = profiles.select(
        "player_uid", F.lit(True).alias("has_profile")
    ).distinct()
    counts = (
        log.groupBy("player_uid", "log_day")
        .count()
        .join(profile_ids, "player_uid", "left")
    )
    return counts.withColumn(
        "is_closed", F.isnotnull("player_uid") & F.isnull("has_profile")
    )


def _build_erasure_audit(player_days: DataFrame) -> DataFrame:
    erased_count = F.col("count") * F.col("is_closed").cast("long")
    return player_days.groupBy("log_day").agg(
        F.sum("count").alias("rows_before"),
        F.sum(erased_count).alias("rows_erased"),
        F.sum(F.col("count") - erased_count).alias("rows_left"),
    )
