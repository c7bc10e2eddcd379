"""Test physical plans for scans, predicate pushdown, shuffles, and JVM-only execution."""

import re

import pytest
from pyspark.sql import functions as F

from playtrail.jobs import funnel_report, versions
from playtrail.operators.sequences import SEGMENT_ROWS_SETTING
from playtrail.plans import diagnostics, flow, funnel, timelines, traffic, windows
from playtrail.sources.parquet import read_log
from tests.support import (
    DAY,
    T0,
    make_table,
    get_physical_plan,
    recorded_work,
    collect_sorted,
    settings,
)


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, flags=re.MULTILINE))


def test_report_pushes_down_day_filter_prunes_columns_and_shuffles_once(
    spark, sample_dir
):
    plan = get_physical_plan(funnel_report.run_funnel_report(spark, sample_dir))
    assert (
        f"GreaterThanOrEqual(time_ms,{T0}), LessThanOrEqual(time_ms,{T0 + DAY - 1})"
        in plan
    )
    assert (
        "struct<time_ms:bigint,player_uid:bigint,logtype:bigint,event_id:bigint>"
        in plan
    )
    assert (count(plan, "Scan"), count(plan, "Exchange")) == (1, 1)


def test_new_user_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(logtype,2010)" in get_physical_plan(
        windows.run_new_users(spark, sample_dir)
    )


def test_rollup_does_not_multiply_shuffled_rows(spark):
    n_rows, n_players = 20_000, 2000
    log = spark.range(n_rows).select(
        F.lit(T0).alias("time_ms"),
        (F.col("id") % n_players).alias("player_uid"),
        F.floor(F.col("id") / n_players).alias("logtype"),
    )
    log_types_df = make_table(
        spark, "logtype bigint, category string", [(1, "match"), (2, "shop")]
    )
    with recorded_work(spark) as metrics:
        traffic.event_volume_rollup(log, log_types_df).collect()
    assert metrics.rows_shuffled < 2.1 * n_rows


def test_rollup_preaggregates_hot_key_before_shuffle(spark):
    log = spark.range(100_000, numPartitions=4).select(
        F.lit(T0).alias("time_ms"),
        F.lit(1).alias("player_uid"),
        (F.col("id") % 5).alias("logtype"),
    )
    log_types_df = make_table(spark, "logtype bigint, category string", [(1, "match")])
    with recorded_work(spark) as metrics:
        traffic.event_volume_rollup(log, log_types_df).collect()
    assert metrics.rows_shuffled < 100


parametrize_ordered_queries = pytest.mark.parametrize(
    "query",
    [
        funnel.run_funnel_totals,
        diagnostics.run_cancel_impact,
        diagnostics.run_cancel_recovery,
        diagnostics.run_drop_off_next_event,
        flow.run_event_transitions,
        flow.run_top_new_user_paths,
        timelines.run_player_event_sequences,
    ],
)


@parametrize_ordered_queries
def test_ordered_queries_shuffle_events_once_and_run_in_jvm(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert count(plan, "Scan") == 1
    assert plan.count("hashpartitioning(player_uid") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@parametrize_ordered_queries
def test_sequence_splitting_scans_log_twice_after_sampling(spark, sample_dir, query):
    with settings(spark, {SEGMENT_ROWS_SETTING: "50"}), recorded_work(spark) as metrics:
        final_plan = get_physical_plan(query(spark, sample_dir))
    assert "segment#" in final_plan
    scan_counts = [
        plan.count("common_log.parquet") for plan in [*metrics.plans, final_plan]
    ]
    assert list(filter(None, scan_counts)) == [1, 1, 1]


@pytest.mark.parametrize(("segment_rows", "passes"), [("1000000", 1), ("50", 2)])
def test_version_history_and_health_share_log_scans(
    spark, sample_dir, segment_rows, passes
):
    with settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}), recorded_work(
        spark
    ) as metrics:
        versions.run_client_version_health(spark, sample_dir).collect()
    sampling_plan, *other_plans = [
        plan for plan in metrics.plans if "common_log.parquet" in plan
    ]
    assert [plan.count("common_log.parquet") for plan in other_plans] == [1] * passes
    assert "extra" not in re.search("ReadSchema: .*", sampling_plan)[0]


def test_sequence_splitting_is_deterministic(spark, sample_dir):
    log = read_log(spark, sample_dir)
    with settings(spark, {SEGMENT_ROWS_SETTING: "50"}):
        first, second = (
            collect_sorted(flow.event_sequences(log).long) for _ in range(2)
        )
    assert first == second


def test_no_broadcast_when_no_table_fits_threshold(spark, awkward_dir, strained):
    with recorded_work(spark) as metrics:
        diagnostics.run_cancel_recovery(spark, awkward_dir).collect()
    assert metrics.plans and not any("Broadcast" in plan for plan in metrics.plans)


def test_split_points_are_dropped_before_shuffle(spark, sample_dir, strained):
    plan = get_physical_plan(funnel.run_funnel_with_cancel(spark, sample_dir))
    partial_agg_nodes = [
        node for node in plan.split("\n\n") if "partial_collect_list(CASE" in node
    ]
    assert any("segment#" in node for node in partial_agg_nodes)
    assert not any("cuts#" in node for node in partial_agg_nodes)
