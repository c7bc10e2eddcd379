"""Alerts on players who join the queue and then neither get a match nor cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_KEY, EVENT_ORDER, EVENT_SCHEMA, filter_player_rows
from playtrail.functions.times import MINUTE_MS, floor_to
from playtrail.funnel_spec import MATCH_FLOW, FunnelSpec
from playtrail.operators.joins import join_lookup
from playtrail.sources.daily import TouchedTimes
from playtrail.sources.files import join_path
from playtrail.sources.tables import AppendTable, UpsertTable
from playtrail.streaming.live_table import LiveTable
from playtrail.workspace import checkpoint


class StalledSteps(LiveTable):
    """Track step ``step_no`` events with no response (next step or cancel) within ``timeout_ms``.

    An alert is emitted as soon as an event is seen without a response, and retracted when the
    response arrives, however late. Responses are persisted too, because the event they respond to
    may itself arrive late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: FunnelSpec = MATCH_FLOW,
        step_no: int = 2,
        timeout_ms: int = 2 * MINUTE_MS,
    ) -> None:
        if not 1 <= step_no < spec.n_steps:
            raise ValueError(f"step {step_no} has no next step")
        super().__init__(spark, folder)
        self.waiting_codes = list(spec.steps[step_no - 1])
        self.answer_codes = [
            *spec.steps[step_no],
            *(cancel.code for cancel in spec.cancels),
        ]
        self.timeout_ms = timeout_ms
        table_args = (EVENT_SCHEMA, [*EVENT_ORDER, "player_uid"], F.col("time_ms"))
        self.answers = AppendTable(spark, join_path(folder, "answers"), *table_args)
        self.alerts = UpsertTable(spark, join_path(folder, "alerts"), *table_args)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_relevant = F.col("logtype").isin(self.waiting_codes + self.answer_codes)
        return filter_player_rows(stream_df).where(is_relevant).select(*EVENT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        is_response = F.col("logtype").isin(self.answer_codes)
        self.answers.append(batch_df.where(is_response), batch_id)

        event_time = F.col("time_ms")
        batch_times = TouchedTimes.of(batch_df, event_time)
        lookback = batch_times.widened(self.timeout_ms, 0)
        lookahead = batch_times.widened(0, self.timeout_ms)
        players_df = checkpoint(batch_df.select("player_uid").distinct())
        # Look back for alerts that new responses resolve, and ahead for responses to new events.
        existing_df = checkpoint(
            self.alerts.read(
                lookback.days, lookback.may_include(event_time, event_time), players_df
            )
        )
        responses_df = self.answers.read(
            lookahead.days, lookahead.may_include(event_time, event_time), players_df
        )
        pending_df = existing_df.unionByName(batch_df.where(~is_response))
        alerts_df = find_unanswered_events(pending_df, responses_df, self.timeout_ms)
        self.alerts.upsert(alerts_df, batch_id, instead_of=existing_df)

    def read(self) -> DataFrame:
        return self.alerts.read()


def find_unanswered_events(
    pending_df: DataFrame, responses_df: DataFrame, timeout_ms: int
) -> DataFrame:
    """Return distinct pending events with no later response for that player within ``timeout_ms``.

    Event time is divided into buckets of ``timeout_ms``. An event is answered if the last response
    in its bucket follows it, or the first response in the next bucket is within the timeout. Each
    event therefore joins to one aggregated row instead of every nearby response.
    """
    event_time = F.col("time_ms")
    sort_key = F.struct(*EVENT_ORDER)
    bucket = floor_to(event_time, timeout_ms)
    is_same_bucket = F.col("slot") == bucket
    summaries_df = checkpoint(
        responses_df.withColumn("slot", F.explode(F.array(bucket, bucket - timeout_ms)))
        .groupBy("player_uid", "slot")
        .agg(
            F.max(F.when(is_same_bucket, sort_key)).alias("last_answer"),
            F.min(F.when(~is_same_bucket, event_time)).alias("next_answer_ms"),
        )
    )
    joined_df = join_lookup(
        pending_df.withColumn("slot", bucket), summaries_df, ["player_uid", "slot"]
    )
    has_response = (F.col("last_answer") > sort_key) | (
        F.col("next_answer_ms") - event_time <= timeout_ms
    )
    return (
        joined_df.where(~F.coalesce(has_response, F.lit(False)))
        .select(*EVENT_KEY)
        .distinct()
    )


def run_stream_stalled_steps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log into the live table of unanswered queue events."""
    return StalledSteps.from_history(spark, data_dir, output)
