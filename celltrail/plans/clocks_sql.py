"""DuckDB SQL equivalents of the clock offset reports and clock-corrected cell detection."""

from celltrail.plans.detection_sql import (
    DISTINCT_LEGS,
    NEAR_START,
    SAME_HOUR_JOIN_CONDITION,
    tightest_cells_sql,
)


def _offsets_sql(
    legs: str = DISTINCT_LEGS, radius: int = 15, site_filter: str = "true"
) -> str:
    return f"""(
    WITH nearest AS (
        SELECT eci >> 8 AS site_id, event_time::HUGEINT - start_ts AS seconds
        FROM {legs} l JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION}
        WHERE event_id = 'l_bearer_activate' AND eci IS NOT NULL AND abs(seconds) <= {radius}
          AND {site_filter}
        QUALIFY row_number() OVER (
            PARTITION BY call_id, start_ts, end_call_ts, subscriber, l.date_hour
            ORDER BY abs(seconds), event_time, eci) = 1),
    listed AS (SELECT site_id, list(seconds ORDER BY seconds) AS offsets FROM nearest GROUP BY ALL)
    SELECT site_id, len(offsets) AS legs, offsets[(legs + 1) // 2]::BIGINT AS median_offset,
           len([s FOR s IN offsets IF abs(s) > 3]) AS outside_tolerance,
           len([s FOR s IN offsets IF abs(s - median_offset) <= 3]) AS agreeing
    FROM listed)"""


_UNMATCHED_LEGS = f"(SELECT l.* FROM {DISTINCT_LEGS} l ANTI JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION} AND {NEAR_START})"
_OFFSET_IS_RELIABLE = "agreeing >= 5 AND 2 * agreeing >= legs"

CLOCK_OFFSETS = f"SELECT * EXCLUDE (agreeing) FROM {_offsets_sql()}"

CLOCK_CORRECTIONS = f"""
WITH near AS MATERIALIZED (SELECT * FROM {_offsets_sql()} WHERE {_OFFSET_IS_RELIABLE}),
far AS (
    SELECT * FROM {_offsets_sql(_UNMATCHED_LEGS, 3600, "eci >> 8 NOT IN (SELECT site_id FROM near)")}
    WHERE {_OFFSET_IS_RELIABLE})
SELECT site_id, median_offset,
       CASE WHEN median_offset IS NULL THEN 'unknown'
            WHEN abs(median_offset) >= 2 THEN 'corrected' ELSE 'on_time' END AS status
FROM (SELECT DISTINCT eci >> 8 AS site_id FROM ebs WHERE eci IS NOT NULL)
LEFT JOIN (FROM near UNION ALL FROM far) USING (site_id)
"""

CLOCK_CORRECTED_CELLS = f"""
WITH faulty AS (SELECT * FROM ({CLOCK_CORRECTIONS}) WHERE status = 'corrected'),
corrected AS MATERIALIZED (
    SELECT ebs.* REPLACE (
        TRY_CAST(event_time::HUGEINT - coalesce(median_offset, 0) AS BIGINT) AS event_time)
    FROM ebs LEFT JOIN faulty ON eci >> 8 = site_id)
{tightest_cells_sql(events="corrected")}
"""
