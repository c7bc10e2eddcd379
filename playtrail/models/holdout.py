"""Helpers for date-based train/holdout splits and for saving model outputs and metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.times import utc_day_start
from playtrail.sources.files import join_path
from playtrail.sources.tables import SnapshotTable

# The ``run_`` functions train on data before this date and evaluate on data from this date onward.
HOLDOUT_START_DATE = date(2017, 11, 22)

_MAX_LOGGED_ROWS = 50
_logger = logging.getLogger(__name__)


def is_before(cutoff_date: date) -> Column:
    """Return a filter for log rows before a UTC date that supports predicate pushdown."""
    return F.col("time_ms") < utc_day_start(F.lit(cutoff_date))


def store(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Overwrite ``table_name`` in ``output_dir`` with ``df`` and return the stored table."""
    table = SnapshotTable(df.sparkSession, join_path(output_dir, table_name))
    table.replace(df)
    return table.read()


def report(summary: DataFrame, output_dir: str, table_name: str) -> None:
    """Store a small summary table and log its first rows."""
    for row in store(summary, output_dir, table_name).take(_MAX_LOGGED_ROWS):
        _logger.info("%s: %s", table_name, row.asDict())
