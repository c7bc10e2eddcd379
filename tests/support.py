"""Helpers for building small logs and comparing results."""

import contextlib
import json
import tempfile
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail.operators.sequences import SEGMENT_ROWS_SETTING

T0 = 1510963200000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

# Force segmentation even on tiny inputs and disable automatic broadcast joins.
STRESS_CONF = {SEGMENT_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}

LOG_ARROW_SCHEMA = pa.schema(
    {
        "time_ms": pa.int64(),
        "player_uid": pa.int64(),
        "extra": pa.string(),
        "logtype": pa.int64(),
        "event_id": pa.int64(),
        "device_id": pa.string(),
        "stored_ms": pa.int64(),
    }
)


@contextlib.contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def row(player, time, code, event_id=0, **overrides):
    """Build a log row; ``stored_ms`` defaults to the event time (``T0`` if null or zero)."""
    fields = {
        "player_uid": player,
        "time_ms": time,
        "logtype": code,
        "event_id": event_id,
    }
    return {
        "extra": None,
        "device_id": None,
        "stored_ms": time or T0,
        **fields,
        **overrides,
    }


def make_player_events(player, codes, start=T0):
    """Build one log row per event code for a player, spaced one second apart."""
    return [row(player, start + 1000 * n, code, n) for n, code in enumerate(codes)]


def make_log(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, LOG_ARROW_SCHEMA))


def write_log(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, LOG_ARROW_SCHEMA), path)


def make_table(spark, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, values)) for values in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def read_records(data_dir, table="common_log"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def player_day_sequences(rows):
    """Return ordered event codes per player-day, skipping duplicate and incomplete events."""
    events = defaultdict(set)
    for r in rows:
        if None not in (r["player_uid"], r["time_ms"], r["logtype"]):
            sort_key = (r["time_ms"], r["event_id"], r["logtype"])
            events[r["player_uid"], r["time_ms"] // DAY].add(sort_key)
    return {
        key: [code for _, _, code in sorted(group)] for key, group in events.items()
    }


def as_exported(text):
    """Round-trip text through GB2312, replacing unsupported characters; return None if empty."""
    return (text or "").encode("gb2312", "replace").decode("gb2312") or None


def sort_rows(rows):
    """Sort rows with nulls first so that two results can be compared row by row."""

    def sort_key(values):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected = sort_rows(relation.fetchall())
        assert df.columns == relation.columns
    actual = collect_sorted(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def get_physical_plan(df):
    """Return the formatted physical plan without truncation."""
    utils = df.sparkSession._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@dataclass
class ExecutionMetrics:
    """Physical plans executed by Spark and the total number of shuffle records written."""

    plans: list = field(default_factory=list)
    rows_shuffled: int = 0


@contextlib.contextmanager
def recorded_work(spark):
    """Yield an :class:`ExecutionMetrics`, populated from the block's Spark event log on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp())
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield (metrics := ExecutionMetrics())
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "work").read_bytes().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
        elif task_metrics := event.get("Task Metrics"):
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
