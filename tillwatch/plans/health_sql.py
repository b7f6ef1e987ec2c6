"""DuckDB reference queries for the health jobs."""

from tillwatch.plans.shared_sql import period_start, seconds_between

_ARCHIVE_START = "TIMESTAMPTZ '2025-03-03 00:00:00+00'"
_ARCHIVE_END = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"

_PROBES = f"""readings AS (
    SELECT DISTINCT probe_id, partition_no, end_offset - coalesce(committed, 0) AS lag FROM topic_offsets
),
judged AS (
    SELECT *, {seconds_between("latest_txn", "check_ts")} AS gap_sec,
        coalesce(lag <= 40000 AND gap_sec BETWEEN 0 AND 300, false) AS healthy,
        NOT healthy AND restart_failed IS NOT DISTINCT FROM 1 AS failed
    FROM health_probes LEFT JOIN (SELECT probe_id, sum(lag)::BIGINT AS lag FROM readings GROUP BY 1) USING (probe_id)
),
spells AS (
    SELECT *, count(*) FILTER (healthy) OVER w AS spell, lead(check_ts) OVER w AS next_check
    FROM judged WINDOW w AS (PARTITION BY topic ORDER BY check_ts, probe_id)
)"""

PROBE_RESULTS = f"""
WITH {_PROBES}
SELECT probe_id, topic, check_ts, lag, gap_sec,
    CASE WHEN lag IS NULL THEN 'Topic not found' ELSE concat_ws(
        ' | ',
        CASE WHEN lag > 40000 THEN 'Kafka lag too high: ' || lag END,
        CASE WHEN (gap_sec BETWEEN 0 AND 300) IS NOT TRUE
            THEN 'DB freshness gap invalid: ' || coalesce(printf('%.6f', gap_sec), 'None') END
    ) END AS issues,
    issues = '' AS healthy
FROM judged
"""

BREAKER_STATES = f"""
WITH {_PROBES}
SELECT probe_id, topic, check_ts, healthy,
    count(*) FILTER (failed) OVER (PARTITION BY topic, spell ORDER BY check_ts, probe_id) AS failed_restarts,
    failed_restarts > 3 AS tripped, failed AND failed_restarts = 4 AS newly_tripped
FROM spells
"""

HEALTH_CHECKS = f"SELECT * FROM ({PROBE_RESULTS}) JOIN ({BREAKER_STATES}) USING (probe_id, topic, check_ts, healthy)"

INCIDENTS = f"""
WITH {_PROBES}
SELECT first(probe_id ORDER BY check_ts, probe_id) AS first_probe_id, topic, min(check_ts) AS started_at,
    last(next_check ORDER BY check_ts, probe_id) AS recovered_at, count(*) AS probes, max(lag) AS peak_lag,
    count(*) FILTER (failed) AS failed_restarts, failed_restarts > 3 AS tripped
FROM spells WHERE NOT healthy GROUP BY topic, spell
"""

CURRENT_PARTITION_LAG = f"""
WITH {_PROBES},
history AS (
    SELECT topic, partition_no, probe_id, r.lag, j.lag AS topic_lag,
        max(r.lag) OVER (PARTITION BY topic, partition_no) AS peak_lag
    FROM readings r JOIN judged j USING (probe_id)
    QUALIFY rank() OVER (PARTITION BY topic ORDER BY check_ts DESC, probe_id DESC) = 1
)
SELECT *, coalesce(topic_lag <= 40000, false) AS ok
FROM (SELECT DISTINCT topic FROM health_probes) LEFT JOIN history USING (topic)
"""

HOURLY_LAG = f"""
WITH {_PROBES}
SELECT topic, {period_start("check_ts", 3600)} AS hour_start, count(*) AS probes,
    count(*) FILTER (lag > 40000) AS over_limit, avg(lag) AS avg_lag, max(lag) AS max_lag,
    last(stored_rows ORDER BY check_ts, probe_id) FILTER (stored_rows IS NOT NULL)
        - first(stored_rows ORDER BY check_ts, probe_id) FILTER (stored_rows IS NOT NULL) AS rows_added
FROM judged GROUP BY 1, 2
"""

ARCHIVE_CHECKS = f"""
SELECT 'non_empty' AS check_name, count(*)::DOUBLE AS measured, count(*) > 0 AS ok FROM txn_events
UNION ALL
SELECT 'freshness', {seconds_between("max(timestamp)", _ARCHIVE_END)} AS gap, coalesce(gap BETWEEN 0 AND 300, false)
FROM txn_events
"""

FRESHNESS_BY_MINUTE = f"""
WITH seen AS (
    SELECT DISTINCT received_at, count(*) OVER w AS n, max(timestamp) OVER w AS latest_txn
    FROM txn_events WINDOW w AS (ORDER BY received_at)
)
SELECT check_ts, coalesce(n, 0) AS visible_rows, latest_txn, {seconds_between("latest_txn", "check_ts")} AS gap_sec,
    coalesce(gap_sec BETWEEN 0 AND 300, false) AS fresh
FROM generate_series({_ARCHIVE_START}, {_ARCHIVE_END}, INTERVAL 1 MINUTE) clock(check_ts)
ASOF LEFT JOIN seen ON check_ts >= received_at
"""
