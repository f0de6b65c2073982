"""DuckDB reference queries for the detection diagnostics."""

from celltrail.plans.detection_sql import (
    DISTINCT_LEGS,
    IN_WINDOW,
    LEG_ROWS,
    NEAR_END,
    NEAR_START,
    SAME_HOUR_JOIN_CONDITION,
    SUBSCRIBER,
    pair_windows_sql,
    tightest_windows_sql,
)

VARIANT_DIFFERENCES = f"""
WITH legs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS leg
    FROM (SELECT *, count(*) AS copies FROM {LEG_ROWS} GROUP BY ALL)),
edges AS (
    SELECT leg, count(*) FILTER ({NEAR_START}) AS activations,
           count(*) FILTER ({NEAR_END}) AS deactivations
    FROM legs l JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION} GROUP BY leg),
tightest AS (
    SELECT leg, count(*) AS found
    FROM ({tightest_windows_sql("legs")}) l JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION} WHERE {IN_WINDOW} GROUP BY leg),
pairs AS (
    SELECT leg, count(*) AS found
    FROM ({pair_windows_sql("legs")}) l JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION} WHERE {IN_WINDOW} GROUP BY leg)
SELECT legs.* EXCLUDE (leg), activations, deactivations,
       coalesce(tightest.found, 0) AS tightest_rows, copies * pairs.found AS pair_rows
FROM legs JOIN edges USING (leg) JOIN pairs USING (leg) LEFT JOIN tightest USING (leg)
WHERE pair_rows <> tightest_rows
"""

UNLOCATED_LEGS = f"""
SELECT call_id, start_ts, end_call_ts, subscriber, date_hour,
       CASE WHEN subscriber IS NULL OR date_hour IS NULL OR start_ts IS NULL
                 OR end_call_ts IS NULL THEN 'incomplete_leg'
            WHEN events = 0 THEN 'no_events'
            WHEN opened IS NULL AND closed IS NULL THEN 'no_edges'
            WHEN opened IS NULL THEN 'no_activation'
            WHEN closed IS NULL THEN 'no_deactivation'
            WHEN opened > closed THEN 'reversed' END AS reason
FROM (SELECT l.*, count(e.msisdn) AS events,
             max(e.event_time) FILTER ({NEAR_START}) AS opened,
             min(e.event_time) FILTER ({NEAR_END}) AS closed
      FROM {DISTINCT_LEGS} l LEFT JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION} GROUP BY ALL)
WHERE reason IS NOT NULL
"""

OUTCOMES_BY_TOLERANCE = f"""
WITH matches AS (
    SELECT l.*, t,
           if(event_id = 'l_bearer_activate' AND abs(event_time::HUGEINT - start_ts) <= t,
              event_time, NULL) AS opened,
           if(event_id = 'l_bearer_deactivate' AND abs(event_time::HUGEINT - end_call_ts) <= t,
              event_time, NULL) AS closed
    FROM {DISTINCT_LEGS} l JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION}, range(11) tolerances(t)),
windows AS (
    SELECT t, max(opened) <= min(closed) AS in_order,
           count(DISTINCT opened) > 1 OR count(DISTINCT closed) > 1 AS ambiguous
    FROM matches GROUP BY t, call_id, start_ts, end_call_ts, subscriber, date_hour
    HAVING in_order IS NOT NULL)
SELECT t::INTEGER AS tolerance_seconds, (SELECT count(*) FROM {DISTINCT_LEGS}) AS legs,
       count(*) FILTER (in_order) AS located_legs, count(*) FILTER (NOT in_order) AS reversed_legs,
       count(*) FILTER (ambiguous) AS ambiguous_legs
FROM range(11) tolerances(t) LEFT JOIN windows USING (t)
GROUP BY t
"""

LAST_KNOWN_CELLS = f"""
SELECT l.*, eci, event_time, TRY_CAST(start_ts::HUGEINT - event_time AS BIGINT) AS age_seconds
FROM (SELECT DISTINCT call_id, start_ts, {SUBSCRIBER} AS subscriber FROM sip_invite) l
LEFT JOIN (SELECT * FROM ebs WHERE eci IS NOT NULL) e
       ON e.msisdn = l.subscriber AND e.event_time <= l.start_ts
QUALIFY row_number() OVER (PARTITION BY call_id, start_ts, subscriber
                           ORDER BY event_time DESC, eci DESC) = 1
"""

ORPHAN_EDGES = f"""
SELECT eci,
       count(*) FILTER (opens) AS activations,
       count(*) FILTER (opens AND NOT claimed) AS orphan_activations,
       count(*) FILTER (NOT opens) AS deactivations,
       count(*) FILTER (NOT opens AND NOT claimed) AS orphan_deactivations
FROM (SELECT eci, event_id = 'l_bearer_activate' AS opens,
             EXISTS (SELECT 1 FROM {LEG_ROWS} l
                     WHERE {SAME_HOUR_JOIN_CONDITION} AND (({NEAR_START}) OR ({NEAR_END}))) AS claimed
      FROM ebs e WHERE event_id IN ('l_bearer_activate', 'l_bearer_deactivate'))
GROUP BY eci
"""
