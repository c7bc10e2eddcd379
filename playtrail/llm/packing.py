"""Pack document pieces into training sequences with little padding and no unnecessary splits.

Best-fit decreasing (Ding et al., 2024) treats equal-length pieces as interchangeable, so the plan
is computed from a length histogram (Krell et al., 2021), whose size is independent of the corpus.
"""

from __future__ import annotations

import bisect
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.tasks import materialize

_ADDED_COLUMNS = ("sequence_id", "offset")


class SlotRange(NamedTuple):
    """Slots in consecutive sequences, assigned to a range of equal-length pieces."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """Consecutive sequences with the same layout and remaining capacity."""

    room: int
    first: int
    count: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute a best-fit decreasing packing plan from a ``histogram`` of piece lengths.

    The best-fitting sequence for a length remains the best fit until no more such pieces fit, and
    identical sequences are filled in one step. Each length adds at most three groups of identical
    sequences, so the plan size is bounded by ``capacity`` alone.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    groups = [_OpenSequences(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        n_packed = 0
        while n_remaining := histogram[length] - n_packed:
            free, first_id, count = groups.pop(bisect.bisect_left(groups, (length,)))
            per_seq = min(free // length, n_remaining)
            n_used = min(count, n_remaining // per_seq)
            plan.append(
                SlotRange(
                    length,
                    n_packed,
                    n_used * per_seq,
                    first_id,
                    per_seq,
                    capacity - free,
                )
            )
            n_packed += n_used * per_seq
            filled = _OpenSequences(free - per_seq * length, first_id, n_used)
            for group in (
                filled,
                _OpenSequences(free, first_id + n_used, count - n_used),
            ):
                if group.room and group.count:
                    bisect.insort(groups, group)
    return plan


def pack_pieces(
    pieces: DataFrame, capacity: int, key_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Return ``pieces`` with each piece's ``sequence_id`` and ``offset`` in that sequence added.

    ``pieces`` must have a ``length`` from 1 to ``capacity``, as produced by
    :func:`playtrail.llm.tokenizing.tokenize_pieces`; any other length raises an error.
    Sequences are numbered from 0 and filled contiguously. Each piece is assigned a planned slot by
    its rank among pieces of the same length. ``key_columns`` determine that rank, so the result is
    independent of input row order.

    Duplicate rows and null ids each get their own slot, and empty input returns no rows.
    Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    # Rank each length within hash buckets to avoid skew from very common lengths.
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = materialize(
        pieces.drop(*_ADDED_COLUMNS).select(
            F.struct("*").alias("piece"),
            F.col("length").cast("long"),
            F.pmod(F.xxhash64(*key_columns), F.lit(n_buckets)).alias("bucket"),
        )
    )
    counts = materialize(bucketed.groupBy("length", "bucket").count())
    plan = plan_best_fit(
        dict(counts.groupBy("length").sum("count").collect()), capacity
    )
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots = spark.createDataFrame(pa.table(list(columns), SlotRange._fields))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    offsets = counts.select(
        "length", "bucket", (running_count - F.col("count")).alias("shift")
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        *[F.col("piece")[name] for name in key_columns], F.hash("piece")
    )
    rank = F.col("shift") + F.row_number().over(bucket_window) - 1
    ranked = bucketed.join(offsets, ["length", "bucket"]).withColumn("rank", rank)

    slot = F.col("rank") - F.col("first_rank")
    per_seq = F.col("per_sequence")
    return (
        ranked.join(F.broadcast(slots), "length")
        .where((slot >= 0) & (slot < F.col("n_pieces")))
        .select(
            "piece.*",
            (F.col("first_sequence") + F.call_function("div", slot, per_seq)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + slot % per_seq * F.col("length")).alias("offset"),
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, total ``length`` and piece start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        F.sum("length").alias("length"),
        pieces["offset"].alias("offsets"),
    )
