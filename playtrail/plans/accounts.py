"""Account linking based on shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators.components import connected_components
from playtrail.operators.joins import join_lookup
from playtrail.sources.parquet import read_log
from playtrail.workspace import checkpoint


def linked_accounts(log: DataFrame) -> DataFrame:
    """Group accounts transitively linked by devices, to separate re-registrations from new users.

    ``group_uid`` is the smallest account ID in a group. Each account is linked to the smallest
    account ID on its device rather than pairwise, so a public device adds one edge per account.
    """
    device = F.nullif(F.col("device_id"), F.lit("")).alias("device_id")
    player_rows = log.where(F.col("player_uid").isNotNull())
    player_devices = checkpoint(player_rows.select("player_uid", device).distinct())
    logins = player_devices.where(F.col("device_id").isNotNull())
    shared_devices = checkpoint(
        logins.groupBy("device_id")
        .agg(F.min("player_uid").alias("anchor"), F.count("*").alias("accounts"))
        .where(F.col("accounts") > 1)
        .drop("accounts")
    )
    links = join_lookup(logins, shared_devices, ["device_id"], "inner")
    edges = links.select("player_uid", "anchor").toDF("a", "b")

    members = connected_components(edges).withColumnRenamed("node", "player_uid")
    groups = members.groupBy("component").agg(
        F.min("player_uid").alias("group_uid"), F.count("*").alias("group_size")
    )
    linked = join_lookup(members, groups, ["component"], "inner")
    return (
        player_devices.select("player_uid")
        .distinct()
        .join(linked, "player_uid", "left")
        .select(
            "player_uid",
            F.coalesce("group_uid", "player_uid").alias("group_uid"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def run_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that share devices."""
    return linked_accounts(read_log(spark, data_dir))
