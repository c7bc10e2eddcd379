"""DuckDB SQL equivalents of the queries in :mod:`playtrail.plans.views`."""

from playtrail.plans.common_sql import COUNT_PLAYERS, WINDOW_CTE

NEW_USER_ACTIVITY = f"""
WITH {WINDOW_CTE},
flagged AS (
    SELECT *, bool_or(dayid = 1 AND logtype = 2010) OVER (PARTITION BY player_uid) AS is_new
    FROM windowed
)
SELECT dayid, {COUNT_PLAYERS} AS active, {COUNT_PLAYERS} FILTER (is_new) AS active_new,
    (SELECT {COUNT_PLAYERS} FROM windowed) - {COUNT_PLAYERS} AS absent
FROM flagged GROUP BY dayid
"""

EVENT_REACH = """
WITH windowed AS (
    SELECT (epoch_us(ts) - 1704067200000000) // 86400000000 + 1 AS dayid, * FROM events
    WHERE epoch_us(ts) // 1000 BETWEEN 1704067200000 AND 1704067200000 + 259200000
),
flagged AS (
    SELECT *, bool_or(dayid = 1 AND event_type = 'signup') OVER (PARTITION BY user_id) AS is_new
    FROM windowed
)
SELECT dayid, event_type, count(*) AS n_rows, count(props) AS n_props,
    count(DISTINCT [user_id]) AS n_players, count(DISTINCT [user_id]) FILTER (is_new) AS n_new,
    n_players / (SELECT count(DISTINCT [user_id]) FROM windowed) AS reach
FROM flagged GROUP BY dayid, event_type
"""
