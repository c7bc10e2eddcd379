"""DuckDB SQL equivalents of the queries in :mod:`playtrail.plans.traffic`."""

from playtrail.plans.common_sql import (
    COUNT_PLAYERS,
    DATED_CTE,
    SESSIONS_CTE,
    utc_day,
    utc_hour,
)

EVENT_VOLUME_ROLLUP = f"""
WITH {DATED_CTE}
SELECT 3 - grouping(log_day) - grouping(category) - grouping(logtype) AS detail_level,
    log_day, category, logtype, count(*) AS n_rows, {COUNT_PLAYERS} AS n_players
FROM dated LEFT JOIN log_types USING (logtype)
GROUP BY ROLLUP (log_day, category, logtype) HAVING count(*) > 0
"""

PEAK_CONCURRENT_PLAYERS = f"""
WITH {SESSIONS_CTE},
candidates AS (
    SELECT start_ms AS at_ms FROM sessions
    UNION
    SELECT unnest(generate_series({utc_hour("start_ms")}, end_ms, 3600000)) FROM sessions
),
online AS (
    SELECT at_ms, count(*) AS players
    FROM candidates JOIN sessions ON at_ms BETWEEN start_ms AND end_ms GROUP BY 1
)
SELECT {utc_hour("at_ms")} AS hour_ms, max(players) AS peak_players,
    first(at_ms ORDER BY players DESC, at_ms) AS peak_ms
FROM online GROUP BY 1
"""

LOG_QUALITY_PROFILE = f"""
SELECT {utc_day("stored_ms")} AS load_day, count(*) AS n_rows,
    count(*) FILTER (time_ms IS NULL) AS null_time,
    count(*) FILTER (player_uid IS NULL) AS null_player,
    count(*) FILTER (logtype IS NULL) AS null_logtype,
    count(logtype) FILTER (logtype NOT IN (SELECT logtype FROM log_types)) AS unknown_logtype,
    count(player_uid) FILTER (player_uid NOT IN (SELECT player_uid FROM player_profiles))
        AS unknown_player,
    count(*) FILTER (stored_ms - time_ms > 3600000) AS late_rows,
    count(*) FILTER (time_ms > stored_ms) AS future_rows,
    count(*) FILTER (delivery_no > 1) AS repeat_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY player_uid, time_ms, event_id, logtype ORDER BY stored_ms
    ) AS delivery_no
    FROM common_log
)
GROUP BY 1
"""
