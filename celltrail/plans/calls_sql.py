"""DuckDB SQL equivalents of the call leg reports."""

from celltrail.plans.detection_sql import SUBSCRIBER


def elapsed_seconds_sql(start: str, end: str) -> str:
    """Build SQL for elapsed seconds, which is NULL unless both times are positive and in order."""
    return f"CASE WHEN {start} > 0 AND {end} >= {start} THEN {end} - {start} END"


QUALITY_ROLLUP = f"""
SELECT CASE grouping(part_date, part_hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END
           AS grain,
       part_date, part_hour, count(*) AS legs, count(answer_ts) AS answered,
       count(*) FILTER (call_state = 'SUCCESS') AS succeeded,
       count(answer_ts) FILTER (stop_reason = 'DROP') AS dropped,
       answered / nullif(legs, 0) AS answer_rate, dropped / nullif(answered, 0) AS drop_rate,
       avg({elapsed_seconds_sql("start_ts", "ringing_ts")}) AS mean_setup_seconds,
       avg({elapsed_seconds_sql("answer_ts", "end_call_ts")}) AS mean_talk_seconds
FROM (SELECT DISTINCT * FROM sip_invite)
GROUP BY ROLLUP (part_date, part_hour)
"""

PAIRED_LEGS = """
WITH legs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS leg
    FROM (SELECT DISTINCT call_id, start_ts, from_phone_enc, to_phone_enc, call_type
          FROM sip_invite WHERE call_type IN ('MO', 'MT'))
    WHERE COLUMNS(*) IS NOT NULL),
best AS (
    SELECT own.leg, other.leg AS partner, other.call_id AS partner_id,
           other.start_ts::HUGEINT - own.start_ts AS seconds
    FROM legs own JOIN legs other USING (from_phone_enc, to_phone_enc)
    WHERE own.call_type <> other.call_type AND abs(seconds) <= 3
    QUALIFY row_number() OVER (PARTITION BY own.leg
                               ORDER BY abs(seconds), other.start_ts, other.call_id) = 1),
mutual AS (
    SELECT own.* FROM best own JOIN best other ON other.leg = own.partner
    WHERE other.partner = own.leg)
SELECT call_id, start_ts, from_phone_enc, to_phone_enc, partner_id AS mt_call_id,
       seconds::BIGINT AS lag_seconds
FROM legs LEFT JOIN mutual USING (leg) WHERE call_type = 'MO'
"""

PEAK_CONCURRENCY = f"""
WITH seconds AS (
    SELECT moment, count(*) AS legs
    FROM (SELECT unnest(range(start_ts, end_call_ts)) AS moment
          FROM (SELECT DISTINCT call_id, start_ts, end_call_ts FROM sip_invite
                WHERE {elapsed_seconds_sql("start_ts", "end_call_ts")} BETWEEN 1 AND 86400))
    GROUP BY moment)
SELECT moment // 3600 * 3600 AS hour_start, max(legs) AS peak_legs,
       first(moment ORDER BY legs DESC, moment) AS peak_time, sum(legs)::BIGINT AS leg_seconds
FROM seconds GROUP BY hour_start
"""

OVERLAPPING_LEGS = f"""
WITH legs AS (
    SELECT DISTINCT call_id, {SUBSCRIBER} AS subscriber, answer_ts, end_call_ts
    FROM sip_invite WHERE answer_ts < end_call_ts)
SELECT own.*, count(*) AS overlapping_legs,
       count(*) FILTER (other.answer_ts <= own.answer_ts) AS active_at_answer
FROM legs own JOIN legs other ON other.subscriber = own.subscriber
WHERE other.call_id <> own.call_id
  AND other.answer_ts < own.end_call_ts AND own.answer_ts < other.end_call_ts
GROUP BY ALL
"""
