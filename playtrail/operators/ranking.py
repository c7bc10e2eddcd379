"""Global row numbers, running totals and percentiles without a single-partition window.

Rows are range-partitioned by the sort key. Each partition is processed independently and offset by
the total of the preceding partitions, so only one value per partition is collected to the driver.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.times import floor_div
from playtrail.operators.joins import join_lookup
from playtrail.operators.sequences import Sequences, total, total_before
from playtrail.workspace import checkpoint, materialize_as_parquet

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_RANGE = 2**33


def with_position(
    df: DataFrame, order_by: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and each row's 1-based ``position``, sorted by ``order_by``."""
    local_index = F.monotonically_increasing_id() % _ROWS_PER_RANGE
    partitioned = checkpoint(
        df.orderBy(*order_by).select(
            *keep,
            F.spark_partition_id().alias("range_no"),
            local_index.alias("in_range"),
        )
    )
    position = _range_partition_offset(partitioned, F.lit(1)) + F.col("in_range") + 1
    return partitioned.select(*keep, position.alias("position"))


def with_total_before(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``total_before``, the sum of the integer ``weight_col`` over all preceding rows."""
    repartitioned = df.repartitionByRange(*order_by)
    with_partition_id = checkpoint(
        repartitioned.withColumn("range_no", F.spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_total = F.coalesce(F.sum(weight_col).over(preceding_window), F.lit(0))
    offset = _range_partition_offset(with_partition_id, F.col(weight_col))
    return with_partition_id.withColumn("total_before", offset + local_total).drop(
        "range_no"
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and requested percentiles (such as ``p90``) per key.

    A percentile is the smallest value with at least that share of rows at or below it. It is
    computed from a cumulative histogram, so a key's values are never all in memory at once.
    """
    count = F.col("count")
    histogram = checkpoint(df.groupBy(*keys, value_col).count())
    cumulative = Sequences.of(histogram, keys, [value_col], ["count"]).annotate(
        below=total_before(count), n=total(count)
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = (F.col("below") + count) * 100 >= F.col("n") * percent
        return F.min(F.when(reaches_percentile, F.col(value_col))).alias(f"p{percent}")

    mean = F.sum(F.col(value_col).cast("double") * count) / F.sum(count)
    return cumulative.rows.groupBy(*keys).agg(
        F.sum(count).alias("n"), mean.alias("mean"), *map(compute_percentile, percents)
    )


def sort_by_sequence(
    items: DataFrame, keys: Sequence[str], block_size: int = 16_384
) -> DataFrame:
    """Rank keys by the lexicographic order of their sequences.

    ``items`` contains ``keys``, a contiguous 0-based ``item_no`` and the ``item``. The result
    contains ``keys``, the sequence length ``n_items`` and the ``position``; ties are broken by key.

    To avoid materialising long sequences in full, each is split into blocks, and each block is
    replaced by its rank among all blocks. This yields much shorter sequences with the same sort
    order, and is repeated until every sequence fits in one block.
    """
    items = items.withColumn("n_items", F.lit(1))
    while True:
        block = F.sort_array(F.collect_list(F.struct("item_no", "item")))["item"]
        blocks = materialize_as_parquet(
            items.groupBy(
                *keys, floor_div(F.col("item_no"), block_size).alias("block_no")
            ).agg(block.alias("block"), F.sum("n_items").alias("n_items"))
        )
        if blocks.where(F.col("block_no") > 0).isEmpty():
            return with_position(blocks, ["block", *keys], keep=[*keys, "n_items"])
        ranks = with_position(
            blocks.select("block").distinct(), ["block"], keep=["block"]
        )
        items = join_lookup(blocks, ranks, ["block"], "inner").select(
            *keys,
            "n_items",
            F.col("block_no").alias("item_no"),
            F.col("position").alias("item"),
        )


def _range_partition_offset(partitioned: DataFrame, weight: Column) -> Column:
    totals = dict(partitioned.groupBy("range_no").agg(F.sum(weight)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets = json.dumps(list(itertools.accumulate(ordered_totals, initial=0)))
    return F.get(F.from_json(F.lit(offsets), "array<bigint>"), "range_no")
