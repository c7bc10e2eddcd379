"""DuckDB SQL equivalents of the queries in :mod:`playtrail.plans.windows`."""

from playtrail.plans.common_sql import COUNT_PLAYERS, DAY_ONE, IN_WINDOW, WINDOW_CTE

WINDOWED_LOG = f"""
WITH {WINDOW_CTE}
SELECT *, rank() OVER (ORDER BY time_ms) AS time_rank FROM windowed
"""

DAY_SLICE = f"""
SELECT 1::BIGINT AS dayid, player_uid, time_ms, event_id, logtype FROM common_log WHERE {DAY_ONE}
"""

NEW_USERS = (
    f"SELECT DISTINCT player_uid FROM common_log WHERE {DAY_ONE} AND logtype = 2010"
)

ACTIVE_PLAYERS = f"SELECT DISTINCT player_uid FROM common_log WHERE {IN_WINDOW}"

WINDOW_COUNTS = f"""
WITH {WINDOW_CTE}
SELECT d.dayid, count(w.dayid) AS n_rows, {COUNT_PLAYERS} FILTER (w.dayid IS NOT NULL) AS n_players
FROM range(5) d(dayid) LEFT JOIN windowed w ON d.dayid IN (0, w.dayid)
GROUP BY 1
"""

TRANSPOSED_WINDOW_SUMMARY = f"""
WITH {WINDOW_CTE},
summary AS (
    SELECT dayid, [
        20171117 + dayid, count(time_ms), {COUNT_PLAYERS} FILTER (time_ms IS NOT NULL),
        {COUNT_PLAYERS} FILTER (logtype = 2010), count(*) FILTER (logtype = 6)
    ]::VARCHAR[] AS figures
    FROM range(1, 4) d(dayid) LEFT JOIN windowed USING (dayid)
    GROUP BY dayid
)
SELECT unnest(['log_day', 'n_rows', 'n_players', 'new_users', 'cancel_rows']) AS field_name,
    unnest(days[1]) AS day_1, unnest(days[2]) AS day_2, unnest(days[3]) AS day_3
FROM (SELECT list(figures ORDER BY dayid) AS days FROM summary)
"""
