"""DuckDB reference queries for :mod:`playtrail.plans.breakdowns`."""

from playtrail.plans.common_sql import DATED_CTE, DEPTHS_CTE, NEXT_DEPTH, fold_events
from playtrail.plans.funnel_sql import STEP_TOTALS_COLUMNS

FUNNEL_BY_SEGMENT = f"""
WITH {DATED_CTE},
depths AS (
    SELECT player_uid, {fold_events(NEXT_DEPTH)} AS depth, bool_or(logtype = 2010) AS is_new
    FROM dated WHERE player_uid IS NOT NULL GROUP BY player_uid, log_day
),
labelled AS (
    SELECT depth, unnest(['channel', 'platform', 'tenure']) AS dimension,
        unnest([
            nullif(lower(trim(channel, ' ')), ''), nullif(platform, ''), if(is_new, 'new', 'known')
        ]) AS segment
    FROM depths LEFT JOIN player_profiles USING (player_uid)
)
SELECT * RENAME (players AS player_days) FROM (
    SELECT dimension, segment, {STEP_TOTALS_COLUMNS}
    FROM labelled, range(1, 6) s(step_no) GROUP BY 1, 2, 3
)
"""

FUNNEL_BY_ENTRY = f"""
WITH {DEPTHS_CTE},
entries AS (
    SELECT player_uid, log_day, if(json_valid(extra), extra, NULL) AS payload,
        try_cast(payload ->> 'ping' AS DOUBLE) AS ping
    FROM dated WHERE logtype = 1
    QUALIFY row_number() OVER (
        PARTITION BY player_uid, log_day ORDER BY time_ms, event_id, stored_ms, extra NULLS FIRST
    ) = 1
)
SELECT * RENAME (players AS player_days) FROM (
    SELECT nullif(lower(trim(payload ->> 'map', ' ')), '') AS map,
        CASE WHEN ping >= 200 THEN 200 WHEN ping >= 100 THEN 100 WHEN ping >= 50 THEN 50
            WHEN ping >= 0 THEN 0 END::BIGINT AS ping_from,
        {STEP_TOTALS_COLUMNS}
    FROM entries JOIN depths USING (player_uid, log_day), range(1, 6) s(step_no) GROUP BY 1, 2, 3
)
"""

FUNNEL_EXPERIMENT_LIFT = f"""
WITH {DEPTHS_CTE},
shares AS (
    SELECT player_uid, avg((depth = 5)::DOUBLE) AS share FROM depths WHERE depth > 0 GROUP BY 1
),
test_groups AS (
    SELECT test_group, count(*) AS players, avg(share) AS rate, var_samp(share) AS variance
    FROM shares JOIN player_profiles USING (player_uid) WHERE test_group IS NOT NULL GROUP BY 1
)
SELECT g.test_group, g.players, g.rate AS completion_rate, g.rate - c.rate AS lift,
    lift / nullif(sqrt(g.variance / g.players + c.variance / c.players), 0) AS z_score
FROM test_groups g LEFT JOIN test_groups c ON c.test_group = 'control'
"""
