"""DuckDB SQL equivalents of the queries in :mod:`playtrail.plans.timelines`."""

from playtrail.plans.common_sql import DATED_CTE, EVENT_ORDER

PLAYER_EVENT_SEQUENCES = f"""
WITH {DATED_CTE}
SELECT player_uid, log_day, seq_no, time_ms, event_id, logtype,
    time_ms - lag(time_ms) OVER (PARTITION BY player_uid, log_day ORDER BY seq_no) AS gap_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_uid, log_day ORDER BY {EVENT_ORDER}) AS seq_no
    FROM dated
)
"""

USERS_BY_SEQUENCE = f"""
WITH {DATED_CTE},
timelines AS (
    SELECT player_uid, log_day, count(*) AS n_rows,
        list([time_ms, (logtype IS NOT NULL)::BIGINT, coalesce(logtype, 0)] ORDER BY {EVENT_ORDER})
            AS timeline
    FROM dated GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY timeline, player_uid NULLS FIRST) AS position,
    player_uid, log_day, n_rows
FROM timelines
"""
