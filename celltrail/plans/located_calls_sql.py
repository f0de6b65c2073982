"""DuckDB reference queries for the reports on located calls."""

from celltrail.plans.detection_sql import (
    DATE_HOUR,
    IN_WINDOW,
    SAME_HOUR_JOIN_CONDITION,
    SUBSCRIBER,
    TIGHTEST_WINDOWS,
    tightest_windows_sql,
)

_LEG_KEYS = "call_id, start_ts, end_call_ts, subscriber, date_hour"

_STEPS = f"""(
    SELECT *, lag(eci) OVER along AS previous_eci,
           coalesce(lead(event_time) OVER along, deactivate_time) - event_time AS held
    FROM (SELECT DISTINCT l.*, event_time, eci
          FROM ({TIGHTEST_WINDOWS}) l JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION}
          WHERE {IN_WINDOW} AND eci IS NOT NULL)
    WINDOW along AS (PARTITION BY {_LEG_KEYS} ORDER BY event_time, eci))"""

CELL_PATHS = f"""
SELECT {_LEG_KEYS}, list(eci ORDER BY event_time, eci) AS cell_path,
       first(eci ORDER BY event_time, eci) AS first_eci,
       last(eci ORDER BY event_time, eci) AS last_eci,
       count(*) - 1 AS handovers, count(DISTINCT eci) AS distinct_cells
FROM {_STEPS} WHERE eci IS DISTINCT FROM previous_eci
GROUP BY {_LEG_KEYS}
"""

CALL_TRAFFIC = f"""
SELECT eci, date_hour, count(DISTINCT ({_LEG_KEYS})) AS legs, sum(held)::BIGINT AS call_seconds,
       sum(held) / 3600 AS erlangs
FROM {_STEPS} GROUP BY eci, date_hour
"""

DROP_RATES = f"""
WITH legs AS (
    SELECT call_id, start_ts, end_call_ts, {SUBSCRIBER} AS subscriber, {DATE_HOUR} AS date_hour,
           bool_or(stop_reason = 'DROP') AS dropped
    FROM sip_invite WHERE answer_ts IS NOT NULL GROUP BY ALL),
endings AS (
    SELECT l.*, max(eci) AS eci
    FROM ({tightest_windows_sql("legs")}) l JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION}
    WHERE activate_time <= deactivate_time AND event_time = deactivate_time
      AND event_id = 'l_bearer_deactivate' AND e.eci IS NOT NULL
    GROUP BY ALL)
SELECT eci, count(*) AS answered_legs, count(*) FILTER (dropped) AS dropped_legs,
       dropped_legs / answered_legs AS drop_rate,
       rank() OVER (ORDER BY dropped_legs DESC) AS drop_rank
FROM endings GROUP BY eci
"""


def _cell_lookup_sql(phone_col: str) -> str:
    return f"""(
        SELECT eci FROM ebs
        WHERE msisdn = {phone_col} AND event_id = 'l_bearer_activate' AND eci IS NOT NULL
          AND abs(event_time::HUGEINT - start_ts) <= 3
        ORDER BY event_time DESC, eci DESC LIMIT 1)"""


CALL_FLOWS = f"""
SELECT from_eci, to_eci, count(*) AS calls, count(DISTINCT from_phone_enc) AS callers
FROM (SELECT from_phone_enc, {_cell_lookup_sql("from_phone_enc")} AS from_eci,
             {_cell_lookup_sql("to_phone_enc")} AS to_eci
      FROM (SELECT DISTINCT call_id, start_ts, from_phone_enc, to_phone_enc
            FROM sip_invite WHERE call_type = 'MO'))
WHERE from_eci IS NOT NULL AND to_eci IS NOT NULL
GROUP BY from_eci, to_eci
"""
