"""DuckDB SQL equivalents of the queries in :mod:`playtrail.plans.funnel`."""

from playtrail.plans.common_sql import (
    DATED_CTE,
    DEPTHS_CTE,
    NEXT_PLAIN_DEPTH,
    PROGRESS_CTE,
    STEP_OF_CODE,
    fold_events,
    running_depth_cte,
)

STEP_TOTALS_COLUMNS = """step_no, count(*) FILTER (depth >= step_no) AS players,
    count(*) FILTER (depth >= step_no) / nullif(count(*) FILTER (depth >= step_no - 1), 0)
        AS step_rate"""

FLAGS_OF_DEPTH = (
    "'[' || rtrim(repeat('1,', depth) || repeat('0,', 50 - depth), ',') || ']'"
)

CLASSIFIED_EVENTS = f"""
SELECT player_uid, time_ms, event_id, code AS logtype,
    CASE WHEN code = 6 THEN 4 ELSE {STEP_OF_CODE} - 1 END AS step_index,
    CASE WHEN code = 6 THEN 1 END AS cancel_to
FROM (SELECT *, logtype AS code FROM common_log)
"""

FUNNEL_WITH_CANCEL = f"WITH {DEPTHS_CTE} SELECT * FROM depths"

ORDERED_FUNNEL = f"""
WITH {DATED_CTE}
SELECT player_uid, log_day, {fold_events(NEXT_PLAIN_DEPTH)} AS depth FROM dated GROUP BY 1, 2
"""

FUNNEL_FLAGS = f"""
WITH {DEPTHS_CTE}
SELECT player_uid, log_day, {FLAGS_OF_DEPTH} AS flags FROM depths
"""

FUNNEL_TOTALS = f"""
WITH {DEPTHS_CTE}
SELECT log_day, {STEP_TOTALS_COLUMNS} FROM depths, range(1, 6) s(step_no) GROUP BY 1, 2
"""

FUNNEL_ROUNDS = f"""
WITH {PROGRESS_CTE}
SELECT player_uid, log_day, game_no, least(5, held - 5 * (game_no - 1)) AS depth
FROM progress, range(1, 6) g(game_no)
WHERE game_no = 1 OR held > 5 * (game_no - 1)
"""

FLAG_VECTOR_SUMS = f"""
WITH {PROGRESS_CTE}
SELECT log_day, slot, count(*) FILTER (slot % 10 < 5 AND held > slot // 10 * 5 + slot % 10) AS total
FROM progress, range(50) s(slot) GROUP BY 1, 2
"""

GAMES_PER_DAY_DISTRIBUTION = f"""
WITH {PROGRESS_CTE}
SELECT log_day, held // 5 AS games, count(*) AS players FROM progress GROUP BY 1, 2
"""

NEW_USER_TIME_TO_CONVERT = f"""
WITH RECURSIVE registered AS (
    SELECT player_uid, min(time_ms) AS new_user_ms FROM common_log
    WHERE logtype = 2010 AND player_uid IS NOT NULL AND time_ms IS NOT NULL GROUP BY 1
),
since AS (SELECT * FROM common_log JOIN registered USING (player_uid) WHERE time_ms >= new_user_ms),
{running_depth_cte("since", "player_uid")}
SELECT player_uid, r.new_user_ms, coalesce(arg_max(depth, seq_no), 0) AS depth,
    min(time_ms) FILTER (depth = 5) - r.new_user_ms AS convert_ms,
    count(*) FILTER (depth < depth_before) AS cancels
FROM registered r LEFT JOIN traced USING (player_uid) GROUP BY 1, 2
"""
