"""Load raw log dumps and use them to recover events missing from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_KEY, group_by_event
from playtrail.functions.times import utc_day
from playtrail.sources.daily import insert_missing, read_or_empty
from playtrail.sources.dumps import DUMP_FIELDS, parse_dump_lines
from playtrail.sources.files import join_path
from playtrail.sources.parquet import read_log, read_table
from playtrail.workspace import new_scratch_path

_LINE_KEY = ("line_id", "file_name")


def load_dump(lines: DataFrame, output_dir: str) -> DataFrame:
    """Idempotently load valid lines into the typed ``events`` table, the rest into ``quarantine``.

    Returns every line stored in either table, with its status and parsed fields.
    """
    parsed = parse_dump_lines(lines)
    is_valid = F.col("status") == "ok"
    log_day = utc_day(F.col("time_ms")).alias("log_day")
    outputs = {
        "events": parsed.where(is_valid).select(*_LINE_KEY, *DUMP_FIELDS, log_day),
        "quarantine": parsed.where(~is_valid).select(*_LINE_KEY, "raw_line", "status"),
    }
    tables = {}
    for name, df in outputs.items():
        insert_missing(df, join_path(output_dir, name), _LINE_KEY)
        tables[name] = read_or_empty(
            lines.sparkSession, join_path(output_dir, name), df.schema
        )
    return (
        tables["events"]
        .withColumn("status", F.lit("ok"))
        .unionByName(tables["quarantine"], allowMissingColumns=True)
        .select(*_LINE_KEY, "status", *DUMP_FIELDS)
    )


def merge_dump(log: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Merge the log's events into the table at ``path``, then add those found only in the dump.

    ``origin`` records each event's source. Both steps insert only missing rows, so the merge is
    idempotent and safe to rerun after an interruption.
    """
    valid_lines = parse_dump_lines(lines).where(F.col("status") == "ok")
    log_events = _deduplicate_events(log, first_by="stored_ms", origin="log")
    dump_events = _deduplicate_events(valid_lines, first_by="line_id", origin="dump")
    insert_missing(log_events, path, EVENT_KEY)
    insert_missing(dump_events, path, EVENT_KEY)
    return read_or_empty(log.sparkSession, path, log_events.schema)


def _deduplicate_events(df: DataFrame, first_by: str, origin: str) -> DataFrame:
    first_payload = F.min(F.struct(first_by, "extra"))["extra"]
    events = (
        group_by_event(df).agg(first_payload.alias("extra")).select(*EVENT_KEY, "extra")
    )
    return events.withColumns(
        {"origin": F.lit(origin), "log_day": utc_day(F.col("time_ms"))}
    )


def run_log_dump_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid dump lines and quarantine invalid ones."""
    lines = read_table(spark, data_dir, "log_dump_lines")
    return load_dump(lines, output or new_scratch_path(spark, "dump"))


def run_log_dump_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge events found only in the dump into a deduplicated copy of the log."""
    lines = read_table(spark, data_dir, "log_dump_lines")
    merged = merge_dump(
        read_log(spark, data_dir), lines, output or new_scratch_path(spark, "merged")
    )
    return merged.drop("log_day")
