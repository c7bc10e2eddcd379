"""Frequent sequential pattern mining, allowing gaps between items.

Each sequence is encoded as a string with one character per frequent item, so matching is a string
search. Patterns grow by one item per pass, and a candidate is generated only if dropping either its
first or its last item leaves a frequent pattern in both cases (Srikant and Agrawal, 1996). Each
pass scans the strings and shuffles only counts. Spark's PrefixSpan is not used because it finishes
processing a common prefix in a single task.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.arrays import projection_barrier
from playtrail.operators.joins import join_lookup
from playtrail.operators.sequences import SEGMENT, Sequences
from playtrail.workspace import checkpoint

_FIRST_SYMBOL_CODE = ord("!")

# Compacting shorter sequences saves too little to justify the cost.
_COMPACTION_THRESHOLD = 128


def mine_frequent_patterns(
    sequences: Sequences, item_col: str, min_share: float, max_length: int
) -> DataFrame:
    """Find each ``pattern`` of integer ``item_col`` values in at least ``min_share`` of sequences.

    A pattern has two to ``max_length`` items, and ``support`` counts the sequences that contain it.
    """
    if max_length < 2:
        raise ValueError("a pattern has at least two items")
    segments = sequences.gather().transform(
        lambda df, group_cols: checkpoint(
            df.select(*group_cols, F.col("events")[item_col].alias("items"))
        )
    )
    min_support = min_share * segments.rows.select(*segments.keys).distinct().count()
    frequent_items = _find_frequent_items(segments, min_support)
    alphabet = F.lit(frequent_items).cast("array<bigint>")
    symbols = F.lit(
        [chr(_FIRST_SYMBOL_CODE + i) for i in range(len(frequent_items))]
    ).cast("array<string>")

    text = F.array_join(_remap_values(F.col("items"), alphabet, symbols), "")
    encoded = checkpoint(
        _assemble_sequences(segments, alphabet, max_length).select(text.alias("text"))
    )
    initial_matches = encoded.withColumns({"pattern": F.lit(""), "end": F.lit(0)})
    matches = _extend_matches(initial_matches.withColumn("letter", F.explode(symbols)))

    levels = [
        _filter_by_support(
            _extend_matches(matches.withColumn("letter", F.explode(symbols))),
            min_support,
        )
    ]
    for _ in range(2, max_length):
        # Matches are recomputed on each pass rather than persisted, so extend only frequent ones.
        matches = _join_and_extend_matches(matches, _split_last_item(levels[-1]))
        levels.append(
            _filter_by_support(
                _join_and_extend_matches(matches, _generate_candidates(levels[-1])),
                min_support,
            )
        )
    pattern = _remap_values(F.split("pattern", ""), symbols, alphabet)
    return functools.reduce(DataFrame.union, levels).select(
        pattern.alias("pattern"), "support"
    )


def _find_frequent_items(segments: Sequences, min_support: float) -> list[int]:
    """Return the items that meet ``min_support``. Only these can appear in a frequent pattern."""
    items = F.explode(F.array_distinct("items")).alias("item")
    support = (
        segments.rows.select(*segments.keys, items).distinct().groupBy("item").count()
    )
    return sorted(
        row.item for row in support.where(F.col("count") >= min_support).collect()
    )


def _remap_values(array: Column, sources: Column, targets: Column) -> Column:
    return F.transform(
        array, lambda x: F.try_element_at(F.map_from_arrays(sources, targets), x)
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match with the first occurrence of ``letter`` after its current ``end``."""
    end = F.position("letter", "text", F.col("end") + 1).alias("end")
    extended = matches.select(
        "text", "pattern", "letter", projection_barrier(end)
    ).where(F.col("end") > 0)
    return extended.select(
        "text", F.concat("pattern", "letter").alias("pattern"), "end"
    )


def _join_and_extend_matches(matches: DataFrame, extensions: DataFrame) -> DataFrame:
    return _extend_matches(join_lookup(matches, extensions, ["pattern"], "inner"))


def _filter_by_support(matches: DataFrame, min_support: float) -> DataFrame:
    counts = matches.groupBy("pattern").agg(F.count("*").alias("support"))
    return checkpoint(counts.where(F.col("support") >= min_support))


def _split_last_item(patterns: DataFrame) -> DataFrame:
    """Split each frequent pattern into its prefix (``pattern``) and last symbol (``letter``)."""
    prefix = F.left("pattern", F.length("pattern") - 1)
    return patterns.select(
        prefix.alias("pattern"), F.right("pattern", F.lit(1)).alias("letter")
    )


def _generate_candidates(patterns: DataFrame) -> DataFrame:
    """Pair each frequent ``pattern`` with every candidate ``letter`` that could extend it."""
    suffixes = patterns.withColumn("tail", F.right("pattern", F.length("pattern") - 1))
    extensions = _split_last_item(patterns).withColumnRenamed("pattern", "tail")
    return suffixes.join(extensions, "tail").select("pattern", "letter")


def _assemble_sequences(
    segments: Sequences, alphabet: Column, max_length: int
) -> DataFrame:
    """Return one bounded-length ``items`` array per sequence, preserving all its patterns."""
    compacted = _compact_sequence(F.col("items"), alphabet, max_length).alias("items")
    unsplit = segments.short.select(compacted)
    if not segments.is_split:
        return unsplit
    ordered_items = F.flatten(
        F.sort_array(F.collect_list(F.struct(SEGMENT, compacted)))["items"]
    )
    reassembled = segments.long.groupBy(*segments.keys).agg(
        ordered_items.alias("items")
    )
    return unsplit.union(reassembled.select(compacted))


def _compact_sequence(items: Column, alphabet: Column, max_length: int) -> Column:
    """Keep only the items that complete a new pattern of at most ``max_length`` items.

    For each item in the alphabet, ``needs`` stores the length of the shortest new pattern that
    appending it would create (Fleischer and Kufleitner, "Testing Simon's congruence", 2018).
    """

    def append_item(state: Column, item_index: Column) -> Column:
        min_length = F.get(state["needs"], item_index)

        def update_min_length(length: Column, index: Column) -> Column:
            return F.when(index == item_index, min_length + 1).otherwise(
                F.least(length, min_length + 1)
            )

        next_state = F.struct(
            F.transform(state["needs"], update_min_length).alias("needs"),
            F.array_append(state["kept"], F.get(alphabet, item_index)).alias("kept"),
        )
        return F.when(min_length <= max_length, next_state).otherwise(state)

    initial_state = F.struct(
        F.array_repeat(F.lit(1), F.size(alphabet)).cast("array<int>").alias("needs"),
        F.array().cast("array<bigint>").alias("kept"),
    )
    item_indices = F.transform(
        items, lambda item: (F.array_position(alphabet, item) - 1).cast("int")
    )
    compacted = F.aggregate(
        item_indices, initial_state, append_item, lambda state: state["kept"]
    )
    return F.when(F.size(items) > _COMPACTION_THRESHOLD, compacted).otherwise(items)
