"""Null-safe joins and skew-resistant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Hot keys are detected by sampling. A key is hot if it accounts for at least ``_HOT_KEY_SHARE``
# of the sampled rows, so there can be at most 1 / _HOT_KEY_SHARE hot keys.
_SAMPLE_FRACTION = 0.001
_HOT_KEY_SHARE = 0.0005
_MIN_SAMPLE_COUNT = 3
_FIELD_BYTES = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left-sided joins."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size fits the session's broadcast threshold."""
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold_bytes < 0:
        return False
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(_FIELD_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    even_keys: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, handling key skew in ``df``.

    A small lookup is broadcast. Otherwise, hot keys are salted across all partitions and their
    lookup rows are replicated for each salt. The join is null-safe. Choosing a strategy requires an
    extra scan of the inputs, so checkpoint any that are expensive to compute. Set ``even_keys``
    when there are no hot keys to skip the scan of ``df``.
    """
    if fits_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    hot_key_hashes = [] if even_keys else _find_hot_key_hashes(df, keys)
    if not hot_key_hashes:
        return join_null_safe(df, lookup, keys, how)

    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = F.xxhash64(*keys).isin(hot_key_hashes)
    # Hashing the partition ID spreads duplicate rows too, and keeps salts stable on task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(n_salts))
    salted = df.withColumn("salt", F.when(is_hot_key, salt).otherwise(0))
    salts = F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    replicated_lookup = lookup.withColumn("salt", F.explode(salts))
    return join_null_safe(salted, replicated_lookup, [*keys, "salt"], how).drop("salt")


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    sampled_keys = df.select(F.xxhash64(*keys).alias("key")).sample(
        fraction=_SAMPLE_FRACTION, seed=0
    )
    counts = sampled_keys.groupBy("key").count()
    min_count = counts.agg(
        F.greatest(F.sum("count") * _HOT_KEY_SHARE, F.lit(_MIN_SAMPLE_COUNT))
    ).scalar()
    return [row.key for row in counts.where(F.col("count") >= min_count).collect()]


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType):
        return F.lit(_FIELD_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES
