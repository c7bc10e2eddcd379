"""Partition documents into contiguous shards of near-equal byte size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.documents import document_key, text_or_empty
from playtrail.llm.tasks import materialize

# Size of the id stored with each text.
RECORD_OVERHEAD_BYTES = 8
_RESERVED_COLUMNS = ("doc_id", "size", "shard", "slot")


def assign_shards(
    docs: DataFrame, n_shards: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``shard``, ``slot`` and the ``keep`` columns.

    Documents are ordered by id, and their cumulative size is split into ``n_shards`` equal byte
    ranges. Each document is assigned to the shard containing its midpoint, so no shard deviates
    from the mean size by more than the largest document's size. ``slot`` is the zero-based position
    within a shard. Only ids, sizes and ``keep`` columns are shuffled, not the texts.

    Null text is treated as empty. Duplicate texts and rows are assigned independently, so they
    cannot skew the shards. Null ids sort first, and ties on id are broken by size and ``keep``.
    Few or very large documents may leave shards empty; empty input returns no rows. ``keep``
    columns whose names conflict with the four output columns are ignored.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keep = [name for name in keep if name.lower() not in _RESERVED_COLUMNS]
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    row = F.struct("doc_id", size.alias("size"), *keep)
    prefix_sums, total_bytes = _add_prefix_sums(
        docs.select(row.alias("row"), size.alias("size"))
    )

    twice_midpoint = (2 * F.col("bytes_before") + F.col("size")).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", twice_midpoint * n_shards, F.lit(max(2 * total_bytes, 1))
    )
    assigned = materialize(
        prefix_sums.select("row", "rows_before", shard.cast("int").alias("shard"))
    )
    shard_starts = assigned.groupBy("shard").agg(
        F.min("rows_before").alias("shard_start")
    )
    return assigned.join(F.broadcast(shard_starts), "shard").select(
        "row.doc_id",
        "row.size",
        "shard",
        (F.col("rows_before") - F.col("shard_start")).alias("slot"),
        *[F.col("row")[name].alias(name) for name in keep],
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new ``path`` as Parquet, partitioned by shard.

    A large shard is written by multiple tasks; reading its files in name order gives slot order.
    """
    keyed = docs.select("doc_id", "text", document_key().alias("key"))
    assignments = assign_shards(keyed, n_shards, keep=["key"])
    texts = keyed.groupBy("key").agg(F.max("text").alias("text"))
    sharded = assignments.join(texts, "key").select("shard", "slot", "doc_id", "text")
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def iter_bounded_blocks(
    df: DataFrame, size: Column, max_bytes: int
) -> Iterator[pa.Table]:
    """Collect ``df`` to the driver in Arrow blocks of at most ``max_bytes`` plus one row."""
    total_bytes = df.agg(F.sum(size)).first()[0]
    if total_bytes is None:
        return
    if total_bytes <= max_bytes:
        yield df.toArrow()
        return
    prefix_sums, _ = _add_prefix_sums(
        df.select(F.struct("*").alias("row"), size.alias("size"))
    )
    block = F.call_function("div", F.col("bytes_before"), F.lit(max_bytes))
    assigned = materialize(prefix_sums.select("row", block.alias("block")))
    for (block_id,) in sorted(assigned.select("block").distinct().collect()):
        yield assigned.where(F.col("block") == block_id).select("row.*").toArrow()


def _add_prefix_sums(df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``bytes_before`` and ``rows_before``, ordered by ``row``; also return the total size.

    Running totals are computed per range partition and offset by the totals of earlier partitions.
    Only those totals, one pair per partition, are collected and broadcast.
    """
    partitioned = materialize(df).repartitionByRange("row")
    partitioned = materialize(
        partitioned.withColumn("range_no", F.spark_partition_id())
    )
    totals = partitioned.groupBy("range_no").agg(F.sum("size"), F.count("*")).toArrow()
    partition_ids, n_bytes, n_rows = (
        column.to_numpy() for column in totals.sort_by("range_no")
    )
    offsets = pa.table(
        {
            "range_no": partition_ids,
            "byte_shift": np.cumsum(n_bytes) - n_bytes,
            "row_shift": np.cumsum(n_rows) - n_rows,
        }
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "range_no"
    )
    prefix_sums = joined.select(
        "row",
        "size",
        (F.col("byte_shift") + F.sum("size").over(window) - F.col("size")).alias(
            "bytes_before"
        ),
        (F.col("row_shift") + F.row_number().over(window) - 1).alias("rows_before"),
    )
    return prefix_sums, int(n_bytes.sum())
