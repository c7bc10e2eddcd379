"""Cluster players into segments by activity mix."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.models.holdout import report, store
from playtrail.operators.joins import join_lookup
from playtrail.sources.parquet import read_log, read_table
from playtrail.workspace import checkpoint, new_scratch_path

CATEGORIES = ["match", "combat", "account", "shop", "social", "reward"]


def compute_activity_mix(log: DataFrame, log_types: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and the share of rows in each event category per non-null player."""
    events = log.where(F.col("player_uid").isNotNull()).select("player_uid", "logtype")
    category = F.col("category")
    shares = [
        (F.count_if(category == name) / F.count("*")).alias(name) for name in CATEGORIES
    ]
    return (
        join_lookup(events, log_types.select("logtype", "category"), ["logtype"])
        .groupBy("player_uid")
        .agg(F.count("*").alias("n_rows"), *shares)
    )


def assign_segments(
    activity_mix: DataFrame, n_segments: int = 5, n_starts: int = 4
) -> DataFrame:
    """Assign each player a ``segment`` by running k-means on the category shares.

    K-means can converge to a poor local optimum, so it is fitted with several seeds and the model
    with the lowest training cost is used.
    """
    assembler = VectorAssembler(inputCols=CATEGORIES, outputCol="features")
    features = checkpoint(assembler.transform(activity_mix))
    if features.isEmpty():
        return activity_mix.withColumn("segment", F.lit(0).cast("long"))

    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        k_means = KMeans(k=n_segments, seed=seed, maxIter=100, tol=1e-3, solver="row")
        return k_means.setPredictionCol("segment").fit(features)

    with ThreadPoolExecutor(n_starts) as pool:
        models = list(
            pool.map(
                inheritable_thread_target(activity_mix.sparkSession)(fit),
                range(n_starts),
            )
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        *activity_mix.columns, F.col("segment").cast("long")
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Compute the player count and centroid of each segment."""
    means = [F.avg(name).alias(name) for name in CATEGORIES]
    return segmented.groupBy("segment").agg(F.count("*").alias("players"), *means)


def run_player_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster players into five segments and write the assignments and segment summaries."""
    output_dir = output or new_scratch_path(spark, "segments")
    activity_mix = compute_activity_mix(
        read_log(spark, data_dir), read_table(spark, data_dir, "log_types")
    )
    segmented = store(assign_segments(activity_mix), output_dir, "players")
    report(summarize_segments(segmented), output_dir, "segments")
    return segmented.select("player_uid", "n_rows", "segment")
