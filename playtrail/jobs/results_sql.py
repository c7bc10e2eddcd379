"""DuckDB reference queries that compute the batch jobs' expected outputs from their inputs."""

from playtrail.plans.common_sql import (
    DATED_CTE,
    DAY_ONE,
    NEXT_DEPTH,
    REQUESTS_CTE,
    WINDOW_CTE,
    fold_events,
    utc_day,
)
from playtrail.plans.funnel_sql import FLAGS_OF_DEPTH
from playtrail.plans.timelines_sql import USERS_BY_SEQUENCE

FUNNEL_REPORT = f"""
SELECT *, {FLAGS_OF_DEPTH} AS flags
FROM (SELECT player_uid, {fold_events(NEXT_DEPTH)} AS depth FROM common_log WHERE {DAY_ONE} GROUP BY 1)
"""

TRANSPOSED_FUNNEL_REPORT = f"""
WITH placed AS (
    SELECT r.player_uid, flags, row_number() OVER (ORDER BY position) - 1 AS place
    FROM ({FUNNEL_REPORT}) r JOIN ({USERS_BY_SEQUENCE}) s
        ON s.player_uid IS NOT DISTINCT FROM r.player_uid AND log_day = DATE '2017-11-18'
),
lines AS (
    SELECT page_no, unnest([1, 2]::BIGINT[]) AS field_no,
        unnest(['player_uid', 'flags']) AS field_name, unnest([ids, vectors]) AS cells
    FROM (
        SELECT place // 50 + 1 AS page_no, list(player_uid::VARCHAR ORDER BY place) AS ids,
            list(flags ORDER BY place) AS vectors
        FROM placed GROUP BY 1
    )
)
SELECT page_no, field_no, field_name, {", ".join(f"cells[{n}] AS player_{n}" for n in range(1, 51))}
FROM lines
"""

REQUESTED_REPORTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, player_uid, {fold_events(NEXT_DEPTH)} AS depth
FROM requests JOIN common_log ON time_ms >= t0 AND time_ms < t0 + 86400000
GROUP BY 1, 2
"""

DROPOUT_AUDIENCE = f"""
WITH {WINDOW_CTE},
players AS (
    SELECT player_uid, {fold_events(NEXT_DEPTH)} AS depth, count(*) FILTER (logtype = 2010) > 0 AS is_new
    FROM windowed WHERE player_uid IS NOT NULL GROUP BY 1 HAVING max(dayid) = 1
)
SELECT player_uid, depth, is_new, channel
FROM players LEFT JOIN player_profiles USING (player_uid) WHERE depth BETWEEN 1 AND 4
"""

LOG_WITHOUT_CLOSED_ACCOUNTS = f"""
SELECT *, {utc_day("time_ms")} AS log_day
FROM common_log
WHERE player_uid IS NULL OR player_uid IN (SELECT player_uid FROM player_profiles)
"""

COMPACTED_LOG = f"""
SELECT player_uid, time_ms, event_id, logtype, {utc_day("time_ms")} AS log_day, stored_ms, extra,
    device_id, count(*) OVER same_event AS copies
FROM common_log
WINDOW same_event AS (PARTITION BY player_uid, time_ms, event_id, logtype)
QUALIFY row_number() OVER (
    same_event ORDER BY stored_ms, extra NULLS FIRST, device_id NULLS FIRST
) = 1
"""

PARSED_DUMP_LINES = r"""
WITH split AS (
    SELECT *, [nullif(f, '\N') FOR f IN string_split(raw_line, chr(9))] AS fields
    FROM log_dump_lines
),
judged AS (
    SELECT line_id, file_name,
        CASE WHEN raw_line IS NULL OR len(fields) <> 5 THEN 'field_count'
            WHEN list_bool_or([
                NOT regexp_full_match(f, '-?[0-9]+') OR try_cast(f AS BIGINT) IS NULL
                FOR f IN list_select(fields, [1, 2, 4, 5]) IF f IS NOT NULL
            ]) THEN 'bad_number'
            WHEN fields[5] IS NULL THEN 'no_event_id'
            ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN fields END AS good
    FROM split
)
SELECT line_id, file_name, status, good[1]::BIGINT AS time_ms, good[2]::BIGINT AS player_uid,
    good[3] AS extra, good[4]::BIGINT AS logtype, good[5]::BIGINT AS event_id
FROM judged
"""

MERGED_EVENTS = f"""
SELECT player_uid, time_ms, event_id, logtype, extra, origin
FROM (
    SELECT *, 'log' AS origin FROM common_log
    UNION ALL BY NAME
    SELECT *, 'dump' AS origin FROM ({PARSED_DUMP_LINES}) WHERE status = 'ok'
)
QUALIFY row_number() OVER (
    PARTITION BY player_uid, time_ms, event_id, logtype
    ORDER BY origin DESC, stored_ms, line_id, extra NULLS FIRST
) = 1
"""

PLAYER_SUMMARY = f"""
WITH {DATED_CTE}
SELECT player_uid, min(time_ms) AS first_ms, max(time_ms) AS last_ms,
    min(time_ms) FILTER (logtype = 2010) AS new_user_ms, count(DISTINCT log_day) AS active_days,
    count(*) AS n_rows
FROM dated WHERE player_uid IS NOT NULL GROUP BY 1
"""

COHORT_LIFETIME_VALUE = f"""
WITH {DATED_CTE},
parsed AS (
    SELECT *, if(json_valid(extra), extra, NULL) -> '$.gems' AS amount
    FROM dated WHERE logtype = 3003 AND player_uid IS NOT NULL
),
ledger AS (
    SELECT player_uid, log_day, min(try_cast(amount AS BIGINT)) AS gems FROM parsed
    WHERE json_type(amount) IN ('BIGINT', 'UBIGINT')
        AND try_cast(amount AS BIGINT) BETWEEN 1 AND 2147483647
    GROUP BY player_uid, log_day, time_ms, event_id
),
members AS (
    SELECT player_uid, min(log_day) AS cohort_day
    FROM dated WHERE logtype = 2010 AND player_uid IS NOT NULL GROUP BY 1
),
paid AS (
    SELECT *, log_day - cohort_day AS later FROM ledger JOIN members USING (player_uid)
    WHERE log_day >= cohort_day
)
SELECT cohort_day, day_offset, cohort_players, count(*) FILTER (later = day_offset) AS payments,
    coalesce(sum(paid.gems) FILTER (later = day_offset), 0)::BIGINT AS gems,
    count(DISTINCT player_uid) FILTER (later <= day_offset) AS payers_to_date,
    coalesce(sum(paid.gems) FILTER (later <= day_offset), 0) / cohort_players AS value_per_player
FROM (SELECT cohort_day, later AS day_offset FROM paid UNION SELECT cohort_day, 0 FROM members)
JOIN (SELECT cohort_day, count(*) AS cohort_players FROM members GROUP BY 1) USING (cohort_day)
LEFT JOIN paid USING (cohort_day)
GROUP BY 1, 2, 3
"""

CLIENT_VERSION_HEALTH = f"""
WITH {DATED_CTE},
parsed AS (
    SELECT *, if(logtype IN (2001, 2010) AND json_valid(extra), extra, NULL) -> '$.ver' AS ver
    FROM dated WHERE player_uid IS NOT NULL AND logtype IS NOT NULL
),
distinct_events AS (
    SELECT player_uid, log_day, time_ms, event_id, logtype,
        min(nullif(ver ->> '$', '')) FILTER (json_type(ver) = 'VARCHAR') AS reported
    FROM parsed GROUP BY ALL
),
versioned AS (
    SELECT *, last_value(reported IGNORE NULLS)
        OVER (PARTITION BY player_uid ORDER BY time_ms, event_id, logtype) AS client_version
    FROM distinct_events
)
SELECT log_day, client_version, count(*) AS n_events, count(DISTINCT player_uid) AS n_players,
    count(*) FILTER (logtype = 9001) AS crashes,
    count(DISTINCT player_uid) FILTER (logtype = 9001) AS crashed_players,
    (n_players - crashed_players) / n_players AS crash_free
FROM versioned GROUP BY 1, 2
"""
