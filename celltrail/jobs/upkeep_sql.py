"""DuckDB reference queries for table maintenance and catalog recovery."""

EVENTS_BY_TIER = r"""
WITH stored AS (
    SELECT date_hour, eci, msisdn FROM ebs UNION ALL SELECT date_hour, eci, msisdn FROM ebs_late),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(date_hour, '\d{4}-\d\d-\d\d-([01]?\d|2[0-3])')
                   THEN epoch(TRY_CAST(date_hour[:10] AS DATE))
                        + 3600 * TRY_CAST(date_hour[12:] AS HUGEINT) END AS hour_start
    FROM stored WHERE date_hour <> '')
SELECT date_hour, eci, CASE WHEN hour_start < 1696161600 THEN 'summary' ELSE 'raw' END AS tier,
       count(*) AS event_rows, count(DISTINCT nullif(msisdn, '')) AS subscribers
FROM dated GROUP BY ALL
"""

STORED_PARTITIONS = """
SELECT 'sip_invite' AS table_name, part_date || '/' || part_hour AS partition_path,
       count(*) AS stored_rows, min(start_ts) AS first_time, max(start_ts) AS last_time
FROM sip_invite WHERE call_id IS NOT NULL AND part_hour IS NOT NULL AND part_date <> ''
GROUP BY partition_path
UNION ALL
SELECT 'ebs', date_hour, count(*), min(event_time), max(event_time)
FROM ebs WHERE date_hour <> '' GROUP BY date_hour
"""
