"""DuckDB reference queries for :mod:`playtrail.plans.cohorts`."""

from playtrail.plans.common_sql import COUNT_PLAYERS, DATED_CTE, PLAYER_DAYS_CTE

NEW_USER_RETENTION = f"""
WITH {PLAYER_DAYS_CTE},
cohorts AS (
    SELECT player_uid, log_day AS cohort_day, count(*) OVER (PARTITION BY log_day) AS cohort_players
    FROM player_days WHERE is_new
)
SELECT cohort_day, log_day - cohort_day AS day_offset, cohort_players, count(*) AS retained,
    count(*) / cohort_players AS rate
FROM cohorts JOIN player_days USING (player_uid)
WHERE log_day >= cohort_day GROUP BY 1, 2, 3
"""

NEW_USER_HISTORY_AUDIT = f"""
WITH {PLAYER_DAYS_CTE},
firsts AS (
    SELECT player_uid, min(log_day) AS first_day, min(log_day) FILTER (is_new) AS first_flag
    FROM player_days GROUP BY 1
)
SELECT log_day, count(*) FILTER (is_new) AS flagged,
    count(*) FILTER (log_day = first_day) AS first_seen,
    count(*) FILTER (is_new AND log_day > first_day) AS flagged_seen_before,
    count(*) FILTER (is_new AND log_day > first_flag) AS flagged_again,
    count(*) FILTER (NOT is_new AND log_day = first_day) AS first_seen_unflagged
FROM player_days JOIN firsts USING (player_uid) GROUP BY 1
"""

PLAYER_LIFECYCLE = f"""
WITH {PLAYER_DAYS_CTE},
histories AS (SELECT player_uid, list(log_day) AS days FROM player_days GROUP BY 1),
arrivals AS (
    SELECT log_day, count(*) AS active, count(*) FILTER (log_day = list_min(days)) AS first_seen,
        count(*) FILTER (list_contains(days, log_day - 1)) AS retained
    FROM player_days JOIN histories USING (player_uid) GROUP BY 1
)
SELECT a.log_day, a.first_seen, a.retained, a.active - a.first_seen - a.retained AS returned,
    coalesce(day_before.active, 0) - a.retained AS lapsed
FROM arrivals a LEFT JOIN arrivals day_before ON day_before.log_day = a.log_day - 1
"""

ROLLING_ACTIVE_PLAYERS = f"""
WITH {DATED_CTE},
active AS (SELECT DISTINCT player_uid, log_day AS active_day FROM dated)
SELECT log_day, {COUNT_PLAYERS} FILTER (active_day = log_day) AS active_1,
    {COUNT_PLAYERS} FILTER (active_day > log_day - 3) AS active_3,
    {COUNT_PLAYERS} AS active_7, active_1 / active_7 AS stickiness
FROM (SELECT DISTINCT log_day FROM dated) JOIN active ON active_day BETWEEN log_day - 6 AND log_day
GROUP BY 1
"""
