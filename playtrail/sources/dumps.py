"""Read and parse raw log dumps: unquoted, tab-separated lines with ``\\N`` as the null marker."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.arrays import projection_barrier
from playtrail.operators.sequences import Sequences, total_before
from playtrail.workspace import checkpoint

DUMP_FIELDS = ("time_ms", "player_uid", "extra", "logtype", "event_id")
_TEXT_FIELD = "extra"
_NULL_MARKER = "\\N"


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_id``, ``file_name`` and ``raw_line`` columns.

    ``line_id`` is the line number within the file, so it is stable regardless of how Spark splits
    the input.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("raw_line"),
    )
    sort_keys = ["split_start", "read_order"]
    lines_by_file = Sequences.of(
        checkpoint(lines), ["file_name"], sort_keys, payload=["raw_line"]
    )
    numbered = lines_by_file.annotate(lines_before=total_before(F.lit(1))).rows
    return numbered.select(
        (F.col("lines_before") + 1).alias("line_id"), "file_name", "raw_line"
    )


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and typed fields, which are null unless it is ``ok``.

    The first failed check sets the status: ``field_count``, ``bad_number`` or ``no_event_id``.
    Numbers must be ASCII digits with an optional minus sign and fit in 64 bits. Whitespace is not
    trimmed.
    """
    fields = F.col("fields")
    raw_cols = {
        name: F.nullif(F.get(fields, index), F.lit(_NULL_MARKER))
        for index, name in enumerate(DUMP_FIELDS)
    }
    numeric_cols = {
        name: _parse_integer(col)
        for name, col in raw_cols.items()
        if name != _TEXT_FIELD
    }
    parse_failures = [
        raw_cols[name].isNotNull() & F.col(name).isNull() for name in numeric_cols
    ]
    status = (
        F.when(~F.array_size(fields).eqNullSafe(len(DUMP_FIELDS)), "field_count")
        .when(functools.reduce(operator.or_, parse_failures), "bad_number")
        .when(F.col("event_id").isNull(), "no_event_id")
        .otherwise("ok")
    )
    valid_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in DUMP_FIELDS
    ]
    return (
        lines.withColumn("fields", F.split("raw_line", "\t"))
        .withColumns({**raw_cols, **numeric_cols})
        .withColumn("status", status)
        .select(*lines.columns, projection_barrier(F.col("status"), *valid_cols))
    )


def _parse_integer(col: Column) -> Column:
    return F.when(col.rlike(r"\A-?[0-9]+\z"), col.try_cast("long"))
