"""DuckDB SQL equivalents of the queries in :mod:`playtrail.plans.diagnostics`."""

from playtrail.plans.common_sql import (
    COUNT_PLAYERS,
    DATED_CTE,
    DEPTHS_CTE,
    NEXT_DEPTH,
    NEXT_PLAIN_DEPTH,
    STEP_OF_CODE,
    RUNNING_DEPTH_CTE,
    fold_events,
)

CANCEL_IMPACT = f"""
WITH RECURSIVE {RUNNING_DEPTH_CTE},
ends AS (
    SELECT player_uid, log_day, {fold_events(NEXT_DEPTH)} AS final_depth,
        {fold_events(NEXT_PLAIN_DEPTH)} AS plain_depth
    FROM dated GROUP BY 1, 2
),
peaks AS (SELECT player_uid, log_day, max(depth) AS peak FROM traced GROUP BY 1, 2)
SELECT e.log_day, final_depth, coalesce(peak, 0) AS peak_depth, plain_depth, count(*) AS players
FROM ends e
LEFT JOIN peaks p ON p.player_uid IS NOT DISTINCT FROM e.player_uid AND p.log_day = e.log_day
GROUP BY ALL
"""

CANCEL_RECOVERY = f"""
WITH RECURSIVE {RUNNING_DEPTH_CTE},
rollbacks AS (
    SELECT log_day, depth_before AS from_depth, (
        SELECT min(later.time_ms) FROM traced later
        WHERE later.sequence_id = r.sequence_id AND later.seq_no > r.seq_no
            AND later.depth = r.depth_before
    ) - time_ms AS regain_ms
    FROM traced r WHERE depth < depth_before
)
SELECT log_day, from_depth, count(*) AS rollbacks, count(regain_ms) AS regained,
    avg(regain_ms) AS mean_regain_ms
FROM rollbacks GROUP BY 1, 2
"""

STEP_DURATION_PERCENTILES = f"""
WITH RECURSIVE {RUNNING_DEPTH_CTE},
changes AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY sequence_id ORDER BY seq_no) AS duration_ms
    FROM traced WHERE depth <> depth_before
),
durations AS (
    SELECT log_day, depth AS step_no, count(*) AS n, avg(duration_ms) AS mean_ms,
        list(duration_ms ORDER BY duration_ms) AS sorted
    FROM changes WHERE depth > depth_before AND depth >= 2 GROUP BY 1, 2
)
SELECT log_day, step_no, n AS n_durations, mean_ms, sorted[(50 * n + 99) // 100] AS p50_ms,
    sorted[(90 * n + 99) // 100] AS p90_ms, sorted[(99 * n + 99) // 100] AS p99_ms
FROM durations
"""

DROP_OFF_NEXT_EVENT = f"""
WITH RECURSIVE {RUNNING_DEPTH_CTE},
last_changes AS (
    SELECT * FROM traced WHERE depth <> depth_before
    QUALIFY seq_no = max(seq_no) OVER (PARTITION BY sequence_id)
),
drop_offs AS (
    SELECT depth, (
        SELECT min([d.time_ms, d.event_id, d.logtype])[3] FROM dated d
        WHERE d.player_uid IS NOT DISTINCT FROM c.player_uid AND d.log_day = c.log_day
            AND d.logtype IS NOT NULL
            AND [d.time_ms, d.event_id, d.logtype] > [c.time_ms, c.event_id, c.logtype]
    ) AS next_logtype
    FROM last_changes c WHERE depth BETWEEN 1 AND 4
)
SELECT depth, next_logtype, count(*) AS player_days FROM drop_offs GROUP BY 1, 2
"""

PREMATURE_STEP_AUDIT = f"""
WITH RECURSIVE {RUNNING_DEPTH_CTE}
SELECT log_day, logtype, depth_before, count(*) AS n_rows, {COUNT_PLAYERS} AS n_players
FROM (SELECT *, logtype AS code FROM traced)
WHERE depth_before < {STEP_OF_CODE} - 1
GROUP BY 1, 2, 3
"""

LATE_ROW_IMPACT = f"""
WITH {DATED_CTE},
both_depths AS (
    SELECT log_day, {fold_events(NEXT_DEPTH)} AS depth,
        {fold_events(NEXT_DEPTH, "if(stored_ms < epoch_ms(log_day) + 90000000, logtype, NULL)")} AS early
    FROM dated GROUP BY player_uid, log_day
)
SELECT log_day, step_no,
    count(*) FILTER (depth >= step_no) AS players,
    count(*) FILTER (early >= step_no) AS early_players,
    count(*) FILTER (depth >= step_no AND early < step_no) AS gained,
    count(*) FILTER (depth < step_no AND early >= step_no) AS lost
FROM both_depths, range(1, 6) s(step_no) GROUP BY 1, 2
"""

CONVERSION_CORRELATES = f"""
WITH {DEPTHS_CTE},
seen AS (
    SELECT DISTINCT d.player_uid, d.log_day, depth, logtype
    FROM depths d JOIN dated r ON r.player_uid IS NOT DISTINCT FROM d.player_uid
        AND r.log_day = d.log_day
    WHERE depth > 0 AND logtype NOT IN (1, 2, 3, 4, 5, 6, 8, 9)
),
counts AS (
    SELECT logtype,
        count(*) FILTER (depth = 5) AS done_with,
        (SELECT count(*) FROM depths WHERE depth = 5) - done_with AS done_without,
        count(*) FILTER (depth < 5) AS dropped_with,
        (SELECT count(*) FROM depths WHERE depth BETWEEN 1 AND 4) - dropped_with AS dropped_without
    FROM seen GROUP BY 1
)
SELECT *, done_with * dropped_without / nullif(done_without * dropped_with, 0) AS odds_ratio
FROM counts
"""
