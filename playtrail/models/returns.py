"""Predict next-day player retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import (
    CANCEL,
    GAME_RESULT,
    NEW_USER,
    PLAYER_DAY_KEY,
    filter_player_rows,
)
from playtrail.functions.times import DAY_MS, HOUR_MS, floor_div
from playtrail.models.holdout import HOLDOUT_START_DATE, is_before, report, store
from playtrail.operators.ranking import with_total_before
from playtrail.plans.cohorts import player_history_window
from playtrail.sources.parquet import read_log, read_table
from playtrail.workspace import checkpoint, new_scratch_path

HOLDOUT_DAYS = 3

_CATEGORICAL_FEATURES = ["channel", "platform", "test_group"]
_NUM_HASH_FEATURES = 256
_REGULARISATION = 0.05
_ACTIVITY_FEATURES = [
    "rows",
    "results",
    "cancels",
    "hours",
    "is_new",
    "days_before",
    "came_yesterday",
    "attendance",
]


def build_return_examples(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build end-of-day features and the next-day ``returned`` label for each player-day."""
    logtype = F.col("logtype")
    hour = floor_div(F.pmod("time_ms", F.lit(DAY_MS)), HOUR_MS).cast("int")
    player_days = (
        filter_player_rows(log)
        .groupBy(*PLAYER_DAY_KEY)
        .agg(
            F.log1p(F.count("*")).alias("rows"),
            F.log1p(F.count_if(logtype == GAME_RESULT)).alias("results"),
            F.log1p(F.count_if(logtype == CANCEL)).alias("cancels"),
            F.log1p(
                F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour)))
            ).alias("hours"),
            (F.count_if(logtype == NEW_USER) > 0).alias("is_new"),
        )
    )
    window = player_history_window()
    prior_active_days = F.row_number().over(window) - 1
    days_since_first_seen = F.datediff("log_day", F.first("log_day").over(window))
    examples = player_days.withColumns(
        {
            "days_before": F.log1p(prior_active_days),
            "came_yesterday": F.datediff(
                "log_day", F.lag("log_day").over(window)
            ).eqNullSafe(1),
            "attendance": (prior_active_days + 1) / (days_since_first_seen + 2),
            "returned": F.datediff(
                F.lead("log_day").over(window), "log_day"
            ).eqNullSafe(1),
        }
    )
    profile_features = profiles.select(
        "player_uid",
        *[F.lower(F.trim(name)).alias(name) for name in _CATEGORICAL_FEATURES],
    )
    return examples.join(profile_features, "player_uid", "left")


def score_returns(
    log: DataFrame, profiles: DataFrame, first_day: date, n_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on player-days before ``first_day`` and score the ``n_days`` starting on that date.

    The model is a logistic regression on daily activity, prior attendance and profile features.
    If the training set is empty, every score is 0.5.
    """
    holdout_end = first_day + timedelta(days=n_days)
    observed_log = log.where(is_before(holdout_end + timedelta(days=1)))
    examples = checkpoint(
        build_return_examples(observed_log, profiles).where(
            F.col("log_day") < holdout_end
        )
    )
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES,
        outputCol="traits",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*_ACTIVITY_FEATURES, "traits"], outputCol="features"
    )
    examples = assembler.transform(hasher.transform(examples))

    train_df = examples.where(F.col("log_day") < first_day)
    holdout_df = examples.where(F.col("log_day") >= first_day)
    score = F.lit(0.5)
    if not train_df.isEmpty():
        estimator = LogisticRegression(
            family="binomial", regParam=_REGULARISATION, tol=1e-4
        )
        model = estimator.fit(
            train_df.withColumn("label", F.col("returned").cast("double"))
        )
        holdout_df = model.transform(holdout_df)
        score = vector_to_array("probability")[1]
    return holdout_df.select(*PLAYER_DAY_KEY, "returned", score.alias("score"))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute the row count, return rate, Brier score and exact ROC AUC."""
    returned = F.col("returned")
    counts_by_score = scores.groupBy("score").agg(
        F.count_if(returned).alias("came"), F.count_if(~returned).alias("stayed_away")
    )
    positives = F.col("came").cast("double")
    negatives = F.col("stayed_away")
    score = F.col("score")
    n_rows = F.sum(F.col("came") + negatives)
    u_statistic = F.sum(positives * (F.col("total_before") + negatives / 2))
    return with_total_before(counts_by_score, ["score"], "stayed_away").agg(
        F.coalesce(n_rows, F.lit(0)).alias("n_rows"),
        (F.sum(positives) / n_rows).alias("return_rate"),
        (F.sum(positives * (1 - score) ** 2 + negatives * score**2) / n_rows).alias(
            "brier"
        ),
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
    )


def run_next_day_return_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HOLDOUT_START_DATE,
    output: str | None = None,
) -> DataFrame:
    """Score the holdout player-days and write the scores and evaluation metrics."""
    output_dir = output or new_scratch_path(spark, "returns")
    profiles = read_table(spark, data_dir, "player_profiles")
    scores = store(
        score_returns(read_log(spark, data_dir), profiles, first_day),
        output_dir,
        "scores",
    )
    report(evaluate_scores(scores), output_dir, "quality")
    return scores
