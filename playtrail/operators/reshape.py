"""Reshaping operators: element-wise vector sums, paginated transpose and row replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.times import floor_div

_COPIES_PER_CHUNK = 65_536


def sum_slots(
    df: DataFrame, keys: Sequence[str], vector_col: str, weight: str | None = None
) -> DataFrame:
    """Sum vectors element-wise per key, returning one row per 0-based ``slot`` with its ``total``.

    If ``weight`` is given, each vector is multiplied by that column first.
    """
    multiplier = F.col(weight) if weight else F.lit(1)
    exploded = df.select(
        *keys,
        multiplier.alias("times"),
        F.posexplode(vector_col).alias("slot", "value"),
    )
    return exploded.groupBy(*keys, F.col("slot").cast("long").alias("slot")).agg(
        F.sum(F.col("value") * F.col("times")).alias("total")
    )


def sum_vectors(df: DataFrame, keys: Sequence[str], vector_col: str) -> DataFrame:
    """Collect the element-wise sums from :func:`sum_slots` into one vector per key."""
    totals = F.sort_array(F.collect_list(F.struct("slot", "total")))["total"]
    return sum_slots(df, keys, vector_col).groupBy(*keys).agg(totals.alias(vector_col))


def transpose_pages(
    df: DataFrame, position_col: str, page_size: int, prefix: str
) -> DataFrame:
    """Transpose ``df`` in pages of ``page_size`` rows, so the schema is independent of row count.

    ``position_col`` is a 1-based row number. Every other column becomes one row per page, with
    ``page_no``, ``field_no``, ``field_name`` and the values cast to strings in ``<prefix>_1`` to
    ``<prefix>_<page_size>``.
    """
    fields = [name for name in df.columns if name != position_col]
    values = F.array(*[F.col(name).cast("string") for name in fields])
    cells = df.select(
        (floor_div(F.col(position_col) - 1, page_size) + 1).alias("page_no"),
        ((F.col(position_col) - 1) % page_size + 1).cast("int").alias("slot"),
        F.posexplode(values).alias("field_index", "value"),
    )
    transposed = cells.groupBy("page_no", "field_index").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("line")
    )
    return transposed.select(
        "page_no",
        (F.col("field_index") + 1).cast("long").alias("field_no"),
        F.get(F.lit(fields), "field_index").alias("field_name"),
        *[
            F.col("line")[slot].alias(f"{prefix}_{slot}")
            for slot in range(1, page_size + 1)
        ],
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, adding a 0-based ``copy_no``.

    Copies are generated in repartitioned chunks, so a very large count does not skew one task.
    """
    last_copy_no = F.col("copies") - 1
    chunks = df.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(_COPIES_PER_CHUNK)))
    )
    copy_numbers = F.sequence(
        F.col("chunk"), F.least(F.col("chunk") + _COPIES_PER_CHUNK - 1, last_copy_no)
    )
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "copies", "chunk"
    )
