"""DuckDB SQL equivalents of the queries in :mod:`playtrail.plans.rule_tables`."""

from playtrail.plans.common_sql import DATED_CTE, EVENT_ORDER

FUNNEL_VALIDATION_CTE = """
step_lists AS (
    SELECT funnel,
        coalesce(list_sort(list(DISTINCT step_index) FILTER (cancel_to IS NULL)), []) AS steps
    FROM funnel_rules GROUP BY 1
),
checked AS (
    SELECT funnel,
        CASE WHEN steps <> range(len(steps)) OR steps = [] THEN 'missing_step'
            WHEN EXISTS (
                SELECT 1 FROM funnel_rules r WHERE r.funnel = s.funnel AND cancel_to IS NOT NULL
                    AND NOT (0 <= cancel_to AND cancel_to < step_index AND step_index < len(steps))
            ) THEN 'bad_cancel'
            ELSE 'ok' END AS status,
        len(steps) AS n_steps
    FROM step_lists s
)"""

FUNNEL_RULE_AUDIT = f"""
WITH {FUNNEL_VALIDATION_CTE}
SELECT funnel, status, n_steps, count(DISTINCT logtype) AS n_codes,
    count(DISTINCT logtype) FILTER (event_id IS NULL) AS unlogged_codes, count(event_id) AS n_rows
FROM checked JOIN (SELECT DISTINCT * FROM funnel_rules) USING (funnel)
LEFT JOIN common_log USING (logtype)
GROUP BY 1, 2, 3
"""

CONFIGURED_FUNNEL_TOTALS = f"""
WITH {FUNNEL_VALIDATION_CTE}, {DATED_CTE},
depths AS (
    SELECT funnel, log_day, list_reduce(
        list([step_index, cancel_to] ORDER BY {EVENT_ORDER}),
        lambda state, code: CASE WHEN code[2] IS NULL AND code[1] = state[1] THEN [state[1] + 1]
            WHEN code[2] < state[1] AND state[1] <= code[1] THEN [code[2]] ELSE state END,
        [0]
    )[1] AS depth
    FROM dated JOIN funnel_rules USING (logtype) GROUP BY funnel, player_uid, log_day
)
SELECT funnel, log_day, step_no, count(*) FILTER (depth >= step_no) AS players
FROM (
    SELECT funnel, log_day, unnest(range(1, n_steps + 1)) AS step_no
    FROM checked, (SELECT DISTINCT log_day FROM dated) WHERE status = 'ok'
)
LEFT JOIN depths USING (funnel, log_day)
GROUP BY 1, 2, 3
"""
