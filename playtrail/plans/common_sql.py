"""Shared SQL fragments for the DuckDB reference queries.

Each ``*_CTE`` is a list of common table expressions that goes after ``WITH RECURSIVE``.
"""

# The default analysis window, starting 2017-11-18 UTC.
START_MS = 1510963200000
DAY_ONE = f"time_ms >= {START_MS} AND time_ms < {START_MS} + 86400000"
IN_WINDOW = f"time_ms BETWEEN {START_MS} AND {START_MS} + 259200000"

EVENT_ORDER = "time_ms, event_id, logtype NULLS FIRST"
COUNT_PLAYERS = "count(DISTINCT [player_uid])"
STEP_OF_CODE = """CASE WHEN code = 1 THEN 1 WHEN code IN (2, 3) THEN 2 WHEN code IN (4, 5) THEN 3
    WHEN code = 8 THEN 4 WHEN code = 9 THEN 5 END"""

# State transitions for the standard funnel, the funnel without cancellation, and multi-game progress.
NEXT_DEPTH = f"""CASE WHEN code = 6 AND state BETWEEN 2 AND 4 THEN 1
    WHEN {STEP_OF_CODE} = state + 1 THEN state + 1 ELSE state END"""
NEXT_PLAIN_DEPTH = f"CASE WHEN {STEP_OF_CODE} = state + 1 THEN state + 1 ELSE state END"
NEXT_PROGRESS = f"""CASE WHEN code = 6 AND state % 5 >= 2 THEN state - state % 5 + 1
    WHEN {STEP_OF_CODE} = state % 5 + 1 THEN state + 1 ELSE state END"""


def utc_day(column: str) -> str:
    """Return SQL that converts an epoch-millisecond column to a UTC date."""
    return f"(DATE '1970-01-01' + floor({column} / 86400000)::INTEGER)"


def utc_hour(column: str) -> str:
    """Return SQL that truncates an epoch-millisecond column to the start of its UTC hour."""
    return f"(floor({column} / 3600000)::BIGINT * 3600000)"


def fold_events(transition: str, code_expr: str = "logtype") -> str:
    """Return a SQL aggregate that folds ``transition`` over a group's codes in event order."""
    codes = f"list({code_expr} ORDER BY {EVENT_ORDER})"
    return f"list_reduce({codes}, lambda state, code: {transition}, 0::BIGINT)"


def running_depth_cte(source: str, keys: str) -> str:
    """Build the ``traced`` CTE: ``source``'s funnel rows with ``depth_before`` and ``depth`` per key."""
    return f"""
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {keys}) AS sequence_id,
        row_number() OVER (PARTITION BY {keys} ORDER BY {EVENT_ORDER}) AS seq_no
    FROM {source} WHERE logtype IN (1, 2, 3, 4, 5, 6, 8, 9)
),
walk AS (
    SELECT DISTINCT sequence_id, 0::BIGINT AS seq_no, 0::BIGINT AS depth_before, 0::BIGINT AS state
    FROM numbered
    UNION ALL
    SELECT n.sequence_id, n.seq_no, state, {NEXT_DEPTH}
    FROM walk w JOIN (SELECT sequence_id, seq_no, logtype AS code FROM numbered) n
        ON n.sequence_id = w.sequence_id AND n.seq_no = w.seq_no + 1
),
traced AS (
    SELECT numbered.*, depth_before, state AS depth
    FROM numbered JOIN walk USING (sequence_id, seq_no)
)"""


DATED_CTE = f"""
dated AS (SELECT *, {utc_day("time_ms")} AS log_day FROM common_log WHERE time_ms IS NOT NULL)"""

WINDOW_CTE = f"""
windowed AS (
    SELECT (time_ms - {START_MS}) // 86400000 + 1 AS dayid, * FROM common_log WHERE {IN_WINDOW}
)"""

DEPTHS_CTE = f"""{DATED_CTE},
depths AS (SELECT player_uid, log_day, {fold_events(NEXT_DEPTH)} AS depth FROM dated GROUP BY 1, 2)"""

PROGRESS_CTE = f"""{DATED_CTE},
progress AS (
    SELECT player_uid, log_day, {fold_events(NEXT_PROGRESS)} AS held FROM dated GROUP BY 1, 2
)"""

RUNNING_DEPTH_CTE = (
    f"""{DATED_CTE}, {running_depth_cte("dated", "player_uid, log_day")}"""
)

PLAYER_DAYS_CTE = f"""{DATED_CTE},
player_days AS (
    SELECT player_uid, log_day, count(*) FILTER (logtype = 2010) > 0 AS is_new
    FROM dated WHERE player_uid IS NOT NULL GROUP BY 1, 2
)"""

EVENTS_CTE = f"""{DATED_CTE},
ordered_events AS (
    SELECT *, row_number() OVER day_order AS seq_no, lead(logtype) OVER day_order AS next_logtype,
        lead(time_ms) OVER day_order AS next_ms
    FROM (
        SELECT DISTINCT player_uid, log_day, time_ms, event_id, logtype
        FROM dated WHERE player_uid IS NOT NULL AND logtype IS NOT NULL
    )
    WINDOW day_order AS (PARTITION BY player_uid, log_day ORDER BY {EVENT_ORDER})
)"""

SESSIONS_CTE = """
instants AS (
    SELECT player_uid, time_ms, count(*) AS n_rows,
        time_ms - lag(time_ms) OVER (PARTITION BY player_uid ORDER BY time_ms) AS pause_ms
    FROM common_log WHERE player_uid IS NOT NULL AND time_ms IS NOT NULL GROUP BY 1, 2
),
sessions AS (
    SELECT player_uid, min(time_ms) AS start_ms, max(time_ms) AS end_ms,
        sum(n_rows)::BIGINT AS n_rows
    FROM (
        SELECT *, sum(if(pause_ms > 1800000, 1, 0))
            OVER (PARTITION BY player_uid ORDER BY time_ms) AS session_no
        FROM instants
    )
    GROUP BY player_uid, session_no
)"""

REQUESTS_CTE = """
parsed_requests AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(start_date, '[0-9]{8}') AND start_date >= '0001'
            THEN try_strptime(start_date, '%Y%m%d') END AS midnight,
        (SELECT name FROM pg_timezone_names()
            WHERE name = coalesce(time_zone, 'UTC') AND (name = 'UTC' OR name LIKE '%/%')) AS zone
    FROM run_requests
),
requests AS (
    SELECT request_id,
        CASE WHEN midnight IS NULL THEN 'bad_date' WHEN zone IS NULL THEN 'bad_zone' ELSE 'ok' END
            AS status,
        epoch_ms(timezone(zone, midnight)) AS t0,
        epoch_ms(timezone(zone, midnight + INTERVAL 1 DAY)) AS t1,
        epoch_ms(timezone(zone, midnight + INTERVAL 3 DAY)) AS t3
    FROM parsed_requests
)"""
