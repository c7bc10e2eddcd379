"""Temporary views for querying an analysis window with SQL."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import NEW_USER, EventColumns, get_column_type
from playtrail.sources.parquet import read_log, read_table
from playtrail.window import STANDARD_WINDOW, AnalysisWindow

# Daily counts of active players, active new users from the start-day cohort, and inactive players.
NEW_USER_ACTIVITY = {
    "daily_players": "SELECT DISTINCT dayid, player_uid FROM log3",
    "new_user_activity": """
        SELECT dayid, active, active_new, (SELECT count(*) FROM players) - active AS absent
        FROM (
            SELECT d.dayid, count(*) AS active, count(n.is_new) AS active_new
            FROM daily_players d
            LEFT JOIN (SELECT player_uid, true AS is_new FROM new_user) n
                ON d.player_uid <=> n.player_uid
            GROUP BY d.dayid
        )
    """,
}

# The web activity table ``events`` uses different column names, timestamps and string codes.
WEB_EVENTS = EventColumns(time="ts", player="user_id", code="event_type")
WEB_WINDOW = AnalysisWindow(date(2024, 1, 1))

# Row count, player count and share of all players, per day and web event type.
EVENT_REACH = {
    "event_reach": """
        SELECT *, n_players / (SELECT count(*) FROM players) AS reach
        FROM (
            SELECT dayid, event_type, sum(n_rows) AS n_rows, sum(n_props) AS n_props,
                count(*) AS n_players, count(n.is_new) AS n_new
            FROM (
                SELECT dayid, event_type, user_id, count(*) AS n_rows, count(props) AS n_props
                FROM log3 GROUP BY dayid, event_type, user_id
            ) p
            LEFT JOIN (SELECT user_id, true AS is_new FROM new_user) n ON p.user_id <=> n.user_id
            GROUP BY dayid, event_type
        )
    """,
}


def register_window_views(
    log: DataFrame,
    window: AnalysisWindow,
    new_user_code: int | str = NEW_USER,
    columns: EventColumns = EventColumns(),
) -> None:
    """Register the window's temporary views: ``log3`` (events), ``players`` and ``new_user``.

    The views preserve the source table's column names and types.
    """
    events = window.rows(log, columns.time)
    is_new = F.col(columns.code) == F.lit(new_user_code).cast(
        get_column_type(log, columns.code)
    )
    registrations = window.day_rows(log, clock=columns.time).where(is_new)
    events.createOrReplaceTempView("log3")
    events.select(columns.player).distinct().createOrReplaceTempView("players")
    registrations.select(columns.player).distinct().createOrReplaceTempView("new_user")


def sql_over_views(
    log: DataFrame,
    statements: Mapping[str, str],
    window: AnalysisWindow,
    new_user_code: int | str = NEW_USER,
    parameters: Mapping[str, object] | None = None,
    columns: EventColumns = EventColumns(),
) -> DataFrame:
    """Run SQL statements in order over the window's views, and return the last result.

    Each result is registered as a view under its key in ``statements``, replacing any existing one.
    A statement can use ``:start_ms``, ``:end_ms``, ``:new_user_code`` and the names in
    ``parameters``. Values are bound as parameters, never interpolated into the SQL.
    """
    if not statements:
        raise ValueError("there is no statement to run")
    register_window_views(log, window, new_user_code, columns)
    defaults = {
        "start_ms": window.start_ms,
        "end_ms": window.end_ms,
        "new_user_code": new_user_code,
    }
    for view_name, query in statements.items():
        result = log.sparkSession.sql(query, args={**defaults, **(parameters or {})})
        result.createOrReplaceTempView(view_name)
    return result


def run_sql_over_views(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Query the window's views for daily active counts of the start day's new users."""
    return sql_over_views(read_log(spark, data_dir), NEW_USER_ACTIVITY, window)


def run_mapped_table_views(
    spark: SparkSession,
    data_dir: str,
    window: AnalysisWindow = WEB_WINDOW,
    table: str = "events",
    columns: EventColumns = WEB_EVENTS,
    new_user_code: int | str = "signup",
    statements: Mapping[str, str] = EVENT_REACH,
) -> DataFrame:
    """Query views of a table with mapped columns. Defaults to daily reach per web event type."""
    source = read_table(spark, data_dir, table)
    return sql_over_views(source, statements, window, new_user_code, columns=columns)
