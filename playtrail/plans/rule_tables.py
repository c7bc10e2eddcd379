"""Table-driven funnel definitions, so that adding a funnel requires no code change.

The table has one row per ``funnel`` and ``logtype``. ``step_index`` is the zero-based step that the
code completes. A row with ``cancel_to`` is a cancel rule: it rolls back depths up to ``step_index``
to that value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_ORDER, PLAYER_DAY_KEY, filter_dated_rows
from playtrail.funnel_spec import Cancel, FunnelSpec
from playtrail.operators.funnel import FunnelStateMachine, compute_final_progress
from playtrail.operators.sequences import Sequences
from playtrail.plans.funnel import explode_steps
from playtrail.sources.parquet import read_log, read_table
from playtrail.sources.tables import empty


def validate_funnels(rules: DataFrame) -> DataFrame:
    """Return each funnel's validation ``status`` and ``n_steps``.

    ``missing_step`` means that the step indexes are not contiguous from 0.
    ``bad_cancel`` means that a cancel rule violates ``0 <= cancel_to < step_index < n_steps``.
    """
    index = F.col("step_index")
    cancel_to = F.col("cancel_to")
    step = F.when(cancel_to.isNull(), index)
    n_steps = F.count_distinct(step)
    has_gap = (n_steps == 0) | (F.min(step) != 0) | (F.max(step) != n_steps - 1)
    has_bad_cancel = (F.max(index) >= n_steps) | F.bool_or(
        (cancel_to < 0) | (cancel_to >= index)
    )
    status = (
        F.when(has_gap, "missing_step")
        .when(has_bad_cancel, "bad_cancel")
        .otherwise("ok")
    )
    return rules.groupBy("funnel").agg(status.alias("status"), n_steps.alias("n_steps"))


def load_specs(rules: DataFrame) -> dict[str, FunnelSpec]:
    """Collect valid funnel specs by name; the driver needs them to build the query plans."""
    valid_funnels = validate_funnels(rules).where(F.col("status") == "ok")
    rule = F.struct("logtype", "step_index", "cancel_to")
    definitions = rules.groupBy("funnel").agg(
        F.sort_array(F.collect_set(rule)).alias("rules")
    )
    specs = {}
    for row in definitions.join(valid_funnels, "funnel").collect():
        steps = [[] for _ in range(row.n_steps)]
        cancels = []
        for code, step_index, cancel_to in row.rules:
            if cancel_to is None:
                steps[step_index].append(code)
            else:
                cancels.append(Cancel(code, to=cancel_to, upto=step_index))
        specs[row.funnel] = FunnelSpec(tuple(map(tuple, steps)), tuple(cancels))
    return specs


def funnel_rule_audit(rules: DataFrame, log: DataFrame) -> DataFrame:
    """Validate each funnel definition and check whether its event codes appear in the log."""
    event_counts = log.groupBy("logtype").agg(F.count("*").alias("n_rows"))
    usage = (
        rules.distinct()
        .join(event_counts, "logtype", "left")
        .groupBy("funnel")
        .agg(
            F.count("*").alias("n_codes"),
            F.count_if(F.col("n_rows").isNull()).alias("unlogged_codes"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        )
    )
    return validate_funnels(rules).join(usage, "funnel")


def configured_funnel_totals(
    specs: Mapping[str, FunnelSpec], log: DataFrame
) -> DataFrame:
    """Compute daily player counts per step for all funnels, shuffling the log only once."""
    if not specs:
        schema = "funnel string, log_day date, step_no bigint, players bigint"
        return empty(log.sparkSession, schema)
    state_machines, results = {}, []
    for index, (name, spec) in enumerate(specs.items()):
        state_machines[f"walk_{index}"] = FunnelStateMachine(spec)
        results.append(
            F.struct(
                F.lit(name).alias("funnel"),
                F.lit(spec.n_steps).alias("n_steps"),
                F.col(f"walk_{index}").alias("progress"),
            )
        )
    progress = compute_final_progress(
        Sequences.of(filter_dated_rows(log), PLAYER_DAY_KEY, EVENT_ORDER),
        **state_machines,
    )
    return (
        explode_steps(
            progress.select("log_day", F.inline(F.array(*results))), F.col("n_steps")
        )
        .groupBy("funnel", "log_day", "step_no")
        .agg(F.count_if(F.col("progress") >= F.col("step_no")).alias("players"))
    )


def run_funnel_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the rule table for invalid funnels and event codes missing from the log."""
    return funnel_rule_audit(
        read_table(spark, data_dir, "funnel_rules"), read_log(spark, data_dir)
    )


def run_configured_funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily step totals for every valid funnel in the rule table."""
    specs = load_specs(read_table(spark, data_dir, "funnel_rules"))
    return configured_funnel_totals(specs, read_log(spark, data_dir))
