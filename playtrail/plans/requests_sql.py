"""DuckDB SQL equivalent of the query in :mod:`playtrail.plans.requests`."""

from playtrail.plans.common_sql import REQUESTS_CTE

START_DATE_WINDOWS = f"""
WITH {REQUESTS_CTE}
SELECT *,
    CASE WHEN status = 'ok'
        THEN (SELECT count(*) FROM common_log WHERE time_ms BETWEEN t0 AND t3) END AS window_rows
FROM requests
"""
