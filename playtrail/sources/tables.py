"""Parquet tables with atomic, exactly-once commits.

Each write goes to a new directory under ``data/`` and becomes visible only when a numbered file
under ``commits/`` references it. A failed job leaves an orphaned directory that readers ignore, and
the previous version stays valid until the new one is committed. Data from earlier runs is never
deleted: ``unused_folders`` lists what a retention job can remove. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence, Set
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrail.functions.times import DAY_MS, floor_div
from playtrail.operators.joins import join_lookup
from playtrail.sources.files import (
    ManagedFolders,
    create_file,
    is_folder,
    join_path,
    list_names,
    read_bytes,
)

# Tiered compaction: this many commits in one tier are merged into one sorted directory in the next.
# Read and write amplification therefore grow only logarithmically with the number of batches.
BATCHES_PER_MERGE = 24
_DAY_NO = "day_no"


@dataclass(frozen=True)
class _Commit:
    """Metadata for a data directory covering versions ``first_version`` through ``version``."""

    version: int
    first_version: int
    folder: str
    schema: dict
    batch: int | None
    tier: int = 0


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return is_folder(self.spark, self.path) and any(self._history())

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted data directories. Call only while no job is writing."""
        live_folders = {commit.folder for commit in self._live_commits()}
        names = list_names(self.spark, join_path(self.path, "data"))
        return [self._data_path(name) for name in names if name not in live_folders]

    def _last_version(self) -> int:
        names = list_names(self.spark, join_path(self.path, "commits"))
        return int(names[-1].removesuffix(".json")) if names else 0

    def _history(self) -> Iterator[_Commit]:
        """Iterate over all commits, newest first."""
        return map(self._read_commit, range(self._last_version(), 0, -1))

    def _live_commits(self) -> list[_Commit]:
        """Return the commits that make up the current table state, newest first."""
        commits, version = [], self._last_version()
        while version:
            commits.append(self._read_commit(version))
            version = commits[-1].first_version - 1
        return commits

    def _read_commit(self, version: int) -> _Commit:
        return _Commit(**json.loads(read_bytes(self.spark, self._commit_path(version))))

    def _commit_path(self, version: int) -> str:
        return join_path(self.path, "commits", f"{version:012d}.json")

    def _data_path(self, folder: str) -> str:
        return join_path(self.path, "data", folder)

    def _new_folder(self) -> str:
        return uuid.uuid4().hex

    def _contents(self, commit: _Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        df = self.spark.read.schema(schema).parquet(self._data_path(commit.folder))
        return df.select(*schema.names)

    def _commit(
        self,
        df: DataFrame,
        *,
        batch: int | None = None,
        first_version: int | None = None,
        tier: int = 0,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        version = self._last_version() + 1
        folder = self._new_folder()
        schema = df.schema.jsonValue()
        commit = _Commit(version, first_version or version, folder, schema, batch, tier)
        df.write.partitionBy(*partition_by).parquet(self._data_path(folder))
        if check:
            check(self._contents(commit))
        create_file(
            self.spark, self._commit_path(version), json.dumps(asdict(commit)).encode()
        )


class SnapshotTable(_CommittedTable):
    """A table that is fully overwritten on each run."""

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, unless ``check`` raises on the written data."""
        self._commit(df, first_version=1, partition_by=partition_by, check=check)

    def location(self) -> str:
        """Return the path of the current snapshot, which any Parquet reader can open."""
        return self._data_path(self._current().folder)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._contents(self._current())

    def _current(self) -> _Commit:
        if current := next(self._history(), None):
            return current
        raise FileNotFoundError(f"nothing has been written to {self.path}")


class ErasableTable(SnapshotTable):
    """A snapshot table that can delete old versions written by the same instance."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._own = ManagedFolders(spark, join_path(path, "data"))

    def current_name(self) -> str:
        """Return the directory name of the current version."""
        return self._current().folder

    def newest_name(self) -> str:
        """Return the directory name of this instance's latest write, committed or not."""
        return self._own.newest_name

    def remove_own_old_versions(self) -> None:
        """Delete all data this instance wrote, committed or not, except the current version."""
        self._own.remove_all_but(self.current_name())

    def _new_folder(self) -> str:
        return self._own.new_name()


class _BatchTable(_CommittedTable):
    """A table written in batches with increasing IDs, each sorted by ``order``.

    If ``time`` (epoch milliseconds) is given, each batch is partitioned by UTC day. Reads can then
    pass any number of ``days`` (days since the epoch) to prune all other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str],
        time: Column | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.order = list(order)
        self._layout = {} if time is None else {_DAY_NO: floor_div(time, DAY_MS)}

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, if any."""
        return next((commit.batch for commit in self._history()), None)

    def compact(self) -> None:
        """Compact the whole table into one sorted directory."""
        if commits := self._live_commits():
            self._merge(commits)

    def _add_batch(self, df: DataFrame, batch: int | None, amend: bool = False) -> None:
        last_id = self.last_batch()
        if (
            batch is not None
            and last_id is not None
            and (batch < last_id or batch == last_id and not amend)
        ):
            if any(commit.batch == batch for commit in self._history()):
                return
            raise ValueError(
                f"batch {batch} comes too late: {self.path} is at batch {last_id}"
            )
        if self._layout:
            df = df.withColumns(self._layout).hint("rebalance", _DAY_NO)
        df = df.sortWithinPartitions(*self._layout, *self.order)
        self._commit(df, batch=batch, partition_by=list(self._layout))
        while self._last_version() >= BATCHES_PER_MERGE:
            recent = self._live_commits()[:BATCHES_PER_MERGE]
            if len(recent) < BATCHES_PER_MERGE or recent[0].tier < recent[-1].tier:
                return
            self._merge(recent)

    def _merge(self, commits: Sequence[_Commit]) -> None:
        self._commit(
            self._combine(self._scan(commits))
            .withColumns(self._layout)
            .orderBy(*self._layout, *self.order),
            batch=commits[0].batch,
            first_version=commits[-1].first_version,
            tier=commits[-1].tier + 1,
            partition_by=list(self._layout),
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce stored rows to the smallest equivalent set. A no-op by default."""
        return df

    def _scan(
        self, commits: Sequence[_Commit], days: Set[int] | None = None
    ) -> DataFrame:
        paths = [self._data_path(commit.folder) for commit in commits]
        if days is not None:
            partition_names = {f"{_DAY_NO}={day}" for day in days}
            paths = [
                join_path(path, name)
                for path in paths
                for name in list_names(self.spark, path)
                if name in partition_names or not name.startswith(_DAY_NO)
            ]
        if not paths:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _select(
        self, days: Set[int] | None, where: Column | None, matching: DataFrame | None
    ) -> DataFrame:
        df = self._scan(self._live_commits(), days)
        if where is not None:
            df = df.where(where)
        if matching is not None and self.exists():
            df = join_lookup(df, matching, matching.columns, "left_semi")
        return self._combine(df)


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df``, skipping the write if its batch ID is already committed."""
        self._add_batch(df, batch)

    def read(
        self,
        days: Set[int] | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read rows, optionally filtered by ``days``, ``where`` and a semi join on ``matching``."""
        return self._select(days, where, matching)


class UpsertTable(_BatchTable):
    """A merge-on-read table with one row per key. Batches write only changes; the last write wins.

    Files are sorted by ``keys``, and ``time`` must be derived from the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: Column | None = None,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, version bigint, sign bigint", keys, time
        )
        self.keys = list(keys)

    def upsert(
        self,
        df: DataFrame,
        batch: int,
        instead_of: DataFrame | None = None,
        amend: bool = False,
    ) -> None:
        """Upsert ``df`` once per batch ID; ``amend`` allows another write to the last batch.

        ``instead_of`` holds the existing rows that ``df`` replaces: those whose key is missing from
        ``df`` are deleted, and unchanged rows are not rewritten.
        """
        changes_df = df.withColumn("sign", F.lit(1).cast("long"))
        if instead_of is not None:
            changes_df = (
                changes_df.unionByName(instead_of.withColumn("sign", F.lit(-1)))
                .groupBy(*df.columns)
                .agg(F.sum("sign").alias("sign"))
                .where(F.col("sign") != 0)
            )
        version = F.lit(self._last_version() + 1).cast("long")
        self._add_batch(changes_df.withColumn("version", version), batch, amend)

    def read(
        self,
        days: Set[int] | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current row for each key that passes the optional filters.

        ``where`` is a predicate on the keys, and ``matching`` is a DataFrame with a subset of the
        key columns. Filters apply before deduplication to avoid shuffling the rest of the table.
        """
        latest_df = self._select(days, where, matching)
        return latest_df.where(F.col("sign") > 0).drop("version", "sign")

    def _combine(self, df: DataFrame) -> DataFrame:
        value_cols = df.drop(*self.keys, "version", "sign").columns
        latest = F.max(F.struct("version", "sign", *value_cols)).alias("latest")
        latest_df = df.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")
        return latest_df.select(*df.columns)


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the Spark optimizer can eliminate."""
    return spark.createDataFrame([], schema).limit(0)
