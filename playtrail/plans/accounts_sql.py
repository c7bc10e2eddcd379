"""DuckDB reference query for :mod:`playtrail.plans.accounts`."""

LINKED_ACCOUNTS = """
WITH RECURSIVE logins AS (
    SELECT DISTINCT player_uid, device_id FROM common_log
    WHERE player_uid IS NOT NULL AND device_id <> ''
),
links AS (
    SELECT DISTINCT a.player_uid AS a, b.player_uid AS b
    FROM logins a JOIN logins b USING (device_id)
),
reach AS (
    SELECT player_uid, player_uid AS other FROM common_log WHERE player_uid IS NOT NULL
    UNION
    SELECT player_uid, b FROM reach JOIN links ON other = a
)
SELECT player_uid, min(other) AS group_uid, count(*) AS group_size FROM reach GROUP BY 1
"""
