"""Test the generic operators against brute-force references and check that hot keys are split."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from playtrail.functions.arrays import array_scan
from playtrail.operators import sequences as sequences_module
from playtrail.operators.components import connected_components
from playtrail.operators.joins import fits_broadcast, join_lookup
from playtrail.operators.ranking import (
    exact_percentiles,
    sort_by_sequence,
    with_position,
    with_total_before,
)
from playtrail.operators.reshape import replicate_rows, sum_vectors, transpose_pages
from playtrail.operators.sequences import (
    SEGMENT_ROWS_SETTING,
    Sequences,
    lead_value,
    last_non_null,
    lag_value,
    total,
    total_before,
)
from playtrail.operators.sessions import SPAN_SCHEMA, merge_spans
from tests.support import sort_rows, make_table, collect_sorted, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_window_measures_span_segment_boundaries(spark, either_way):
    rng = random.Random(0)
    values_by_key = {
        key: rng.choices([None, 1, 5], k=n) for key, n in [(None, 90), (1, 1), (2, 60)]
    }
    rows = [
        (key, pos, value)
        for key, values in values_by_key.items()
        for pos, value in enumerate(values)
    ]
    df = make_table(
        spark, "key bigint, at bigint, value bigint", rng.sample(rows, len(rows))
    )
    value = F.col("value")
    annotated = Sequences.of(df, ["key"], ["at"], ["value"]).annotate(
        before=lag_value(value),
        after=lead_value(value),
        so_far=total_before(value),
        n=total(F.lit(1)),
        known=last_non_null(value),
    )
    expected = [
        (key, pos, prev_value, next_value, sum(filter(None, values[:pos])), len(values))
        for key, values in values_by_key.items()
        for pos, (prev_value, next_value) in enumerate(
            zip([None, *values], [*values[1:], None])
        )
    ]
    columns = ["key", "at", "before", "after", "so_far", "n"]
    assert collect_sorted(annotated.rows, *columns) == sort_rows(expected)
    expected_last_non_null = [
        (key, pos, [None, *filter(None, values_by_key[key][:pos])][-1])
        for key, pos, _ in rows
    ]
    assert collect_sorted(annotated.rows, "key", "at", "known") == sort_rows(
        expected_last_non_null
    )


def test_rows_with_same_sort_key_share_a_segment(spark, either_way):
    rows = [
        (key, pos, value)
        for value in (2, 3, 1)
        for key in (None, 1)
        for pos in range(30)
    ]
    df = make_table(spark, "key bigint, at bigint, value bigint", rows)
    annotated = Sequences.of(df, ["key"], ["at"], ["value"]).annotate_within_segments(
        then_by=[F.desc("value")], before=lag_value(F.col("value"))
    )
    assert annotated.is_split == (either_way == "strained")
    expected = [(key, pos, value, value + 1) for key, pos, value in rows if value < 3]
    subsequent_df = annotated.rows.where("value < 3")
    assert collect_sorted(subsequent_df, "key", "at", "value", "before") == sort_rows(
        expected
    )


def get_skewed_segment_sizes(spark, hot_time, hot_number):
    """Return segment sizes for a hot key with a third of 90,000 rows and the given sort values."""
    is_hot = F.col("id") % 3 == 0
    df = spark.range(90_000).select(
        F.when(is_hot, -1).otherwise(F.col("id") % 5000).alias("key"),
        F.when(is_hot, hot_time).otherwise(F.col("id")).alias("time"),
        F.when(is_hot, hot_number).otherwise(F.col("id")).alias("number"),
    )
    with settings(spark, {SEGMENT_ROWS_SETTING: "300"}):
        sequences = Sequences.of(df, ["key"], ["time", "number"])
    assert sequences.rows.agg(F.sum("copies")).first()[0] == 90_000
    hot_key_df = sequences.rows.where("key = -1")
    return [
        segment["count"]
        for segment in hot_key_df.groupBy(*sequences.group).count().collect()
    ]


def test_hot_key_is_split_into_small_segments(spark):
    assert max(get_skewed_segment_sizes(spark, F.col("id"), F.col("id"))) < 3000


def test_hot_key_with_identical_timestamps_is_split(spark):
    assert max(get_skewed_segment_sizes(spark, F.lit(0), F.col("id"))) < 3000


def test_identical_hot_key_rows_are_deduplicated(spark):
    assert get_skewed_segment_sizes(spark, F.lit(0), F.lit(0)) == [1]


def test_segment_sizes_are_independent_of_tree_fanout(spark, monkeypatch):
    single_node_sizes = get_skewed_segment_sizes(spark, F.col("id"), F.col("id"))
    monkeypatch.setattr(sequences_module, "CUTS_PER_NODE", 6)
    assert len(single_node_sizes) > 6**2
    assert sorted(get_skewed_segment_sizes(spark, F.col("id"), F.col("id"))) == sorted(
        single_node_sizes
    )


@pytest.mark.parametrize("stop_at", [None, 0, 300])
def test_array_scan_matches_accumulate_across_lengths(spark, stop_at):
    arrays = [list(range(length)) for length in [*range(35), 255, 256, 257, 1000]]
    df = make_table(spark, "items array<bigint>", [(items,) for items in arrays])
    prefix_sums = array_scan(F.col("items"), F.lit(0), lambda acc, x: acc + x, stop_at)
    for items, actual in df.select("items", prefix_sums).collect():
        expected = list(itertools.accumulate(items, initial=0))
        if stop_at is not None and expected[-1] >= stop_at:
            expected = expected[: expected.index(stop_at) + 1]
        assert actual == expected


def test_lookup_join_distributes_hot_key_across_partitions(spark, strained):
    join_key = F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    skewed_df = spark.range(120_000).withColumn("key", join_key)
    lookup_rows = [(None, -1), *[(n, n) for n in range(500)]]
    lookup_df = make_table(spark, "key bigint, value bigint", lookup_rows)
    with settings(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"])
        partition_sizes = [
            part["count"]
            for part in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 30_000
    expected = F.when(F.isnull("key"), -1).when(F.col("key") < 500, F.col("key"))
    assert joined_df.where(~F.col("value").eqNullSafe(expected)).isEmpty()


def test_broadcast_depends_on_bytes_not_rows(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(10_000))
        assert not fits_broadcast(
            spark.range(2).select(F.repeat(F.lit("x"), 9000).alias("text"))
        )


def test_row_numbers_and_running_totals_span_range_partitions(spark):
    df = spark.range(500).select(((F.col("id") * 7) % 500).alias("at"))
    with settings(spark, NO_COALESCE_CONF):
        assert collect_sorted(with_position(df, ["at"], ["at"])) == [
            (n, n + 1) for n in range(500)
        ]
        expected_totals = [(n, n * (n - 1) // 2) for n in range(500)]
        assert collect_sorted(with_total_before(df, ["at"], "at")) == expected_totals


def test_exact_percentiles_use_nearest_rank(spark, either_way):
    rows = [("hundred", n) for n in range(1, 101)] + [("ties", n) for n in (5, 5, 9, 9)]
    df = make_table(spark, "k string, v bigint", rows)
    percentiles_df = exact_percentiles(df, ["k"], "v", [7, 50, 99])
    assert collect_sorted(percentiles_df) == [
        ("hundred", 100, 50.5, 7, 50, 99),
        ("ties", 4, 7.0, 5, 5, 9),
    ]


@pytest.mark.parametrize("block_size", [3, 1000])
def test_keys_are_sorted_lexicographically_by_full_sequence(spark, block_size):
    rng = random.Random(1)
    sequences = {
        key: [0] * rng.randrange(1, 20) + rng.choices([0, 1], k=key % 3)
        for key in range(40)
    }
    rows = [
        (key, pos, item)
        for key, sequence in sequences.items()
        for pos, item in enumerate(sequence)
    ]
    df = make_table(spark, "key bigint, item_no bigint, item bigint", rows)
    sorted_keys = sorted(sequences, key=lambda key: (sequences[key], key))
    expected = [
        (position, key, len(sequences[key]))
        for position, key in enumerate(sorted_keys, 1)
    ]
    positions_df = sort_by_sequence(df, ["key"], block_size)
    assert collect_sorted(positions_df, "position", "key", "n_items") == expected


def test_merge_spans_gap_threshold_is_inclusive(spark):
    spans = [
        (1, 0, 0, 1),
        (1, 10, 10, 1),
        (1, 21, 90, 4),
        (1, 40, 40, 1),
        (1, 100, 100, 1),
    ]
    merged_df = merge_spans(
        make_table(spark, SPAN_SCHEMA, [*spans, (2, -9, -9, 1), (2, 9, 9, 1)]), 10
    )
    assert collect_sorted(merged_df) == [
        (1, 0, 10, 2),
        (1, 21, 100, 6),
        (2, -9, -9, 1),
        (2, 9, 9, 1),
    ]


def test_vectors_are_summed_per_key(spark):
    rows = [(1, [1, 1, 0]), (1, [1, 0, 0]), (2, [0, 0, 0])]
    sums_df = sum_vectors(
        make_table(spark, "key int, v array<bigint>", rows), ["key"], "v"
    )
    assert collect_sorted(sums_df) == [(1, [2, 1, 0]), (2, [0, 0, 0])]


def test_table_is_transposed_per_page(spark):
    rows = [(3, "c", 30), (1, "a", None), (2, "b", 20)]
    df = make_table(spark, "at int, name string, n int", rows)
    assert collect_sorted(transpose_pages(df, "at", 2, "row")) == [
        (1, 1, "name", "a", "b"),
        (1, 2, "n", None, "20"),
        (2, 1, "name", "c", None),
        (2, 2, "n", "30", None),
    ]


def test_replicated_rows_are_numbered_consecutively_across_chunks(spark):
    df = make_table(
        spark, "key int, copies bigint", [(1, 1), (2, 65_536), (3, 200_000)]
    )
    grouped = replicate_rows(df).groupBy("key")
    counts_df = grouped.agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no") + 1
    )
    assert collect_sorted(counts_df) == [
        (1, 1, 1, 1),
        (2, *[65_536] * 3),
        (3, *[200_000] * 3),
    ]


@pytest.mark.parametrize("edges_per_chunk", [25, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, edges_per_chunk):
    chain = random.Random(2).sample(range(-200, 200), 400)
    expected_components = [
        set(chain),
        set(range(1000, 1100)),
        *[{n, n + 1} for n in range(2000, 2040, 2)],
    ]
    edges = [
        *itertools.pairwise(chain),
        *[(1099, n) for n in range(1000, 1099)],
        (5000, 5000),
    ]
    edges += [tuple(pair) for pair in expected_components[2:]] * 2
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_chunk)}
    ):
        labels_df = connected_components(
            make_table(spark, "a bigint, b bigint", edges), 1
        )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(component.nodes for component in components_df.collect()) == sorted(
        map(sorted, expected_components)
    )
