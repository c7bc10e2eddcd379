"""DuckDB queries over the full log that give the expected final output of each streaming job."""

from playtrail.plans.common_sql import (
    COUNT_PLAYERS,
    DATED_CTE,
    DEPTHS_CTE,
    SESSIONS_CTE,
    utc_hour,
)

INGESTED_EVENTS = f"""
WITH {DATED_CTE}
SELECT DISTINCT player_uid, time_ms, event_id, logtype, log_day FROM dated
"""

FUNNEL_DEPTHS = f"WITH {DEPTHS_CTE} SELECT * FROM depths"

HOURLY_ACTIVITY = f"""
SELECT {utc_hour("time_ms")} AS hour_ms, count(*) AS n_rows, {COUNT_PLAYERS} AS n_players,
    {COUNT_PLAYERS} FILTER (logtype = 2010) AS new_users
FROM common_log WHERE time_ms IS NOT NULL GROUP BY 1
"""

PLAYER_SESSIONS = f"WITH {SESSIONS_CTE} SELECT * FROM sessions"

NEW_USER_ACTIVATION = f"""
WITH {DATED_CTE}
SELECT *, (
    SELECT min(time_ms) FROM common_log r
    WHERE r.player_uid = n.player_uid AND logtype = 9
        AND time_ms BETWEEN new_user_ms AND new_user_ms + 86400000
) AS activated_ms
FROM (
    SELECT player_uid, log_day AS cohort_day, min(time_ms) AS new_user_ms
    FROM dated WHERE logtype = 2010 AND player_uid IS NOT NULL GROUP BY 1, 2
) n
"""

STALLED_STEPS = """
SELECT DISTINCT player_uid, time_ms, event_id, logtype
FROM common_log s
WHERE logtype IN (2, 3) AND player_uid IS NOT NULL AND time_ms IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM common_log a
    WHERE a.player_uid = s.player_uid AND a.logtype IN (4, 5, 6)
        AND a.time_ms BETWEEN s.time_ms AND s.time_ms + 120000
        AND [a.time_ms, a.event_id, a.logtype] > [s.time_ms, s.event_id, s.logtype]
)
"""
