"""DuckDB reference queries for the streaming jobs' output once all input is consumed."""

from celltrail.jobs.loads_sql import LOADABLE
from celltrail.jobs.upserts_sql import qualify_greatest_per_key
from celltrail.plans.cells_sql import EVENTS_WITH_CELL_AND_TIME
from celltrail.plans.detection_sql import (
    LEG_ROWS,
    NEAR_START,
    SAME_HOUR_JOIN_CONDITION,
    tightest_cells_sql,
)
from celltrail.schemas import CALLS

LIVE_CALLS = f"SELECT * FROM sip_invite WHERE {LOADABLE}"

DISTINCT_EVENTS = "SELECT * FROM ebs UNION SELECT * EXCLUDE (batch_no) FROM ebs_late"

CURRENT_CALLS = f"""
SELECT * FROM (SELECT * FROM sip_invite UNION ALL BY NAME SELECT * FROM sip_invite_updates)
WHERE {LOADABLE}
{qualify_greatest_per_key("call_id", "ts", "batch_no", *CALLS.columns)}
"""

LIVE_CELLS = tightest_cells_sql()

START_CELLS = f"""
SELECT call_id, start_ts, subscriber, l.date_hour, event_time AS activate_time, eci
FROM {LEG_ROWS} l LEFT JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION} AND {NEAR_START}
"""

CELL_LOAD = f"""
SELECT eci, event_time // 900 * 900 AS window_start, count(*) AS event_rows,
       count(*) FILTER (event_id = 'l_bearer_activate') AS activations,
       count(DISTINCT nullif(msisdn, '')) AS subscribers
FROM {EVENTS_WITH_CELL_AND_TIME} GROUP BY eci, window_start
"""

LAST_CELLS = """
SELECT msisdn, max(event_time) AS last_seen, last(eci ORDER BY event_time, eci) AS eci,
       count(*) AS event_rows,
       coalesce(last(event_id = 'l_bearer_activate' ORDER BY event_time, event_id)
                    FILTER (event_id IN ('l_bearer_activate', 'l_bearer_deactivate')),
                false) AS bearer_open
FROM ebs WHERE msisdn <> '' AND eci IS NOT NULL AND event_time IS NOT NULL
GROUP BY msisdn
"""

ACTIVITY_SESSIONS = """
WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY msisdn ORDER BY event_time) > 300
                  AS begins
    FROM ebs WHERE msisdn <> '' AND event_time > 0)
SELECT msisdn, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_rows,
       count(DISTINCT eci) AS cells
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY msisdn ORDER BY event_time) AS burst
      FROM marked)
GROUP BY msisdn, burst
"""

DROP_WINDOWS = """
SELECT end_call_ts // 300 * 300 - back AS window_start, count(*) AS answered_legs,
       count(*) FILTER (stop_reason = 'DROP') AS dropped_legs,
       dropped_legs / answered_legs AS drop_rate,
       answered_legs >= 20 AND 5 * dropped_legs >= answered_legs AS alert
FROM sip_invite, unnest([0, 300, 600]) steps(back)
WHERE answer_ts IS NOT NULL AND end_call_ts > 0
GROUP BY window_start
"""
