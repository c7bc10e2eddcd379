"""DuckDB equivalents of the :mod:`playtrail.plans.flow` queries expressible in plain SQL."""

from playtrail.plans.common_sql import EVENTS_CTE

EVENT_TRANSITIONS = f"""
WITH {EVENTS_CTE}
SELECT logtype AS from_logtype, next_logtype AS to_logtype, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY logtype) AS probability,
    avg(next_ms - time_ms) AS mean_gap_ms
FROM ordered_events GROUP BY 1, 2
"""

TOP_NEW_USER_PATHS = f"""
WITH {EVENTS_CTE},
sequences AS (
    SELECT list(logtype ORDER BY seq_no) AS codes, min(seq_no) FILTER (logtype = 2010) AS registered
    FROM ordered_events GROUP BY player_uid, log_day
),
paths AS (
    SELECT coalesce(array_to_string(codes[registered + 1:registered + 6], '>'), '') AS event_path,
        count(*) AS player_days
    FROM sequences WHERE registered IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY player_days DESC, event_path) AS path_rank, *
FROM paths QUALIFY path_rank <= 100
"""
