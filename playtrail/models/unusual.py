"""Detect likely scripted or shared accounts so they can be excluded from funnel metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.events import EVENT_ORDER, PLAYER_DAY_KEY, filter_player_rows
from playtrail.functions.times import HOUR_MS, floor_to
from playtrail.operators.joins import join_lookup
from playtrail.operators.sequences import Sequences, lag_value
from playtrail.operators.sessions import SESSION_GAP_MS
from playtrail.sources.parquet import read_log
from playtrail.workspace import checkpoint

ANOMALY_THRESHOLD = 5.0

# Two inter-event gaps match if they fall in the same log-scale bin; bins are 10% wide. The match
# rate is smoothed with a prior at the human rate, so a few events cannot flag an account.
_BIN_WIDTH = math.log(1.1)
_PRIOR_PAIRS = 200
_HUMAN_SIMILARITY_RATE = 0.03

# Interquartile range of the standard normal, and a lower bound on the robust standard deviation.
_NORMAL_IQR = 1.349
_MIN_ROBUST_STDDEV = 0.4

_SIGNAL_COLUMNS = {
    "volume": "events_per_day",
    "hours": "hours_per_day",
    "rhythm": "regularity",
}


def compute_behaviour_signals(log: DataFrame) -> DataFrame:
    """Compute each known player's volume, active hours and ``regularity`` from deduplicated events.

    Regularity is the probability that two of a player's gaps preceding the same event type fall in
    the same bin. It is about 0.03 for a human and much higher for a script with a fixed delay
    before each action.
    """
    sequences = Sequences.of(
        filter_player_rows(log), PLAYER_DAY_KEY, EVENT_ORDER
    ).distinct()
    events = sequences.annotate(last_ms=lag_value(F.col("time_ms"))).rows
    time_ms = F.col("time_ms")
    prev_ms = F.col("last_ms")
    gap_ms = time_ms - prev_ms
    gap_bin = F.when(
        gap_ms.between(1, SESSION_GAP_MS), F.floor(F.log(gap_ms) / _BIN_WIDTH)
    )
    histogram = events.groupBy("player_uid", "logtype", gap_bin.alias("pause_bin")).agg(
        F.count("*").alias("events"),
        F.count_if(prev_ms.isNull()).alias("days"),
        F.count_if(prev_ms.isNull() | (prev_ms < floor_to(time_ms, HOUR_MS))).alias(
            "hours"
        ),
    )
    bin_count = F.when(
        F.col("pause_bin").isNotNull(), F.col("events").cast("double")
    ).otherwise(0)
    gaps_per_logtype = F.sum(bin_count).over(
        Window.partitionBy("player_uid", "logtype")
    )
    matching_pairs = (
        F.sum(bin_count * (bin_count - 1)) + _PRIOR_PAIRS * _HUMAN_SIMILARITY_RATE
    )
    total_pairs = F.sum(bin_count * (F.col("same_kind") - 1)) + _PRIOR_PAIRS
    return (
        histogram.withColumn("same_kind", gaps_per_logtype)
        .groupBy("player_uid")
        .agg(
            F.sum("events").alias("n_events"),
            (F.sum("events") / F.sum("days")).alias("events_per_day"),
            (F.sum("hours") / F.sum("days")).alias("hours_per_day"),
            (matching_pairs / total_pairs).alias("regularity"),
        )
    )


def unusual_player_scores(
    log: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each player's signals with an anomaly ``score``, ``main_signal`` and ``is_unusual``.

    Each signal is converted to a log-scale z-score, clipped at zero. It uses the median and IQR so
    that outliers do not shift the baseline. The score is the Euclidean norm of these z-scores.
    """
    signals = checkpoint(compute_behaviour_signals(log))
    quartiles_by_signal = signals.approxQuantile(
        list(_SIGNAL_COLUMNS.values()), [0.25, 0.5, 0.75], 1e-4
    )
    z_scores = {
        name: _clipped_robust_z_score(F.col(column), *(quartiles or [1.0] * 3))
        for (name, column), quartiles in zip(
            _SIGNAL_COLUMNS.items(), quartiles_by_signal
        )
    }
    score = F.sqrt(sum(z**2 for z in z_scores.values()))
    named_z_scores = [
        F.struct(z.alias("excess"), F.lit(name).alias("name"))
        for name, z in z_scores.items()
    ]
    return signals.withColumn("score", score).withColumns(
        {
            "main_signal": F.when(
                F.col("score") > 0, F.greatest(*named_z_scores)["name"]
            ),
            "is_unusual": F.col("score") >= threshold,
        }
    )


def exclude_unusual_players(log: DataFrame, scores: DataFrame) -> DataFrame:
    """Remove flagged accounts' rows from the log before funnel analysis."""
    flagged = scores.where("is_unusual").select("player_uid", "is_unusual")
    joined = join_lookup(log, flagged, ["player_uid"])
    return joined.where(F.isnull("is_unusual")).drop("is_unusual")


def _clipped_robust_z_score(
    value: Column, q1: float, median: float, q3: float
) -> Column:
    robust_stddev = max(math.log(q3 / q1) / _NORMAL_IQR, _MIN_ROBUST_STDDEV)
    return F.greatest(F.log(value / median) / robust_stddev, F.lit(0.0))


def run_unusual_player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account for signs of scripting or account sharing."""
    return unusual_player_scores(read_log(spark, data_dir))
