"""Predict a player's next event from the previous two."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import PLAYER_DAY_KEY
from playtrail.functions.counts import sum_if
from playtrail.models.holdout import HOLDOUT_START_DATE, is_before, report, store
from playtrail.operators.joins import join_lookup
from playtrail.operators.sequences import lead_value, lag_value, total_before
from playtrail.plans.flow import event_sequences
from playtrail.sources.parquet import read_log
from playtrail.workspace import checkpoint, new_scratch_path

# The sign test z-score that a trigram prediction must exceed to override the bigram baseline.
_MIN_LEAD = 1.5


@dataclass(frozen=True)
class NextEventModel:
    """An n-gram back-off model over event counts.

    ``usual`` is the bigram baseline: each event's most frequent successor. ``exceptions`` holds the
    event pairs for which a sign test finds another successor significantly more frequent, so sparse
    pairs do not degrade the model. Events with no observed successor fall back to ``default``, the
    most frequent event overall.
    """

    usual: DataFrame
    exceptions: DataFrame
    default: int | None

    @classmethod
    def learn(cls, log: DataFrame) -> NextEventModel:
        counts = checkpoint(
            _build_transitions(log)
            .groupBy("last_logtype", "logtype", "next_logtype")
            .count()
        )
        unigrams = counts.groupBy("logtype").agg(F.sum("count").alias("count"))
        default = unigrams.agg(_most_common("logtype")).first()[0]

        trigrams = counts.where(F.col("next_logtype").isNotNull())
        bigrams = trigrams.groupBy("logtype", "next_logtype").agg(
            F.sum("count").alias("count")
        )
        top_successor = _most_common("next_logtype")
        baseline = checkpoint(
            bigrams.groupBy("logtype").agg(top_successor.alias("usual"))
        )

        top_count = F.max("count")
        baseline_count = sum_if(F.col("next_logtype") == F.col("usual"), "count")
        z_score = (top_count - baseline_count) / F.sqrt(top_count + baseline_count)
        overrides = (
            trigrams.join(baseline, "logtype")
            .groupBy("last_logtype", "logtype")
            .agg(top_successor.alias("exception"), z_score.alias("lead"))
            .where(F.col("lead") > _MIN_LEAD)
            .drop("lead")
        )
        return cls(baseline, checkpoint(overrides), default)

    def predict(self, log: DataFrame) -> DataFrame:
        """Return the actual and predicted next event for all but each player-day's last event."""
        transitions = _build_transitions(log).where(F.col("next_logtype").isNotNull())
        transitions = join_lookup(transitions, self.usual, ["logtype"])
        transitions = join_lookup(
            transitions, self.exceptions, ["last_logtype", "logtype"]
        )
        predicted = F.coalesce("exception", "usual", F.lit(self.default).cast("long"))
        return transitions.select(
            *PLAYER_DAY_KEY,
            "seq_no",
            "next_logtype",
            predicted.alias("predicted_logtype"),
            "usual",
        )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the daily accuracy of the model and of the bigram baseline."""

    def compute_accuracy(prediction_col: str) -> Column:
        return F.count_if(F.col(prediction_col) == F.col("next_logtype")) / F.count("*")

    return predictions.groupBy("log_day").agg(
        F.count("*").alias("n_rows"),
        compute_accuracy("predicted_logtype").alias("accuracy"),
        compute_accuracy("usual").alias("baseline_accuracy"),
    )


def _build_transitions(log: DataFrame) -> DataFrame:
    event_type = F.col("logtype")
    sequences = event_sequences(log).annotate(
        last_logtype=lag_value(event_type),
        next_logtype=lead_value(event_type),
        events_before=total_before(F.lit(1)),
    )
    return sequences.rows.withColumn("seq_no", F.col("events_before") + 1)


def _most_common(column: str) -> Column:
    """Return the value with the highest ``count``, breaking ties by the smallest value."""
    return F.min_by(column, F.struct(-F.col("count"), column))


def run_next_event_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HOLDOUT_START_DATE,
    output: str | None = None,
) -> DataFrame:
    """Predict next events for the holdout period and store them with an accuracy report."""
    output_dir = output or new_scratch_path(spark, "next-event")
    log = read_log(spark, data_dir)
    model = NextEventModel.learn(log.where(is_before(first_day)))
    predictions = store(
        model.predict(log.where(~is_before(first_day))), output_dir, "predictions"
    )
    report(evaluate_predictions(predictions), output_dir, "quality")
    return predictions.drop("usual")
