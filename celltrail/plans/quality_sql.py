"""DuckDB SQL equivalents of the data quality reports."""

from celltrail.plans.detection_sql import DATE_HOUR, SUBSCRIBER, normalise_phone_sql
from celltrail.schemas import CALL_LINES, CALLS, EVENT_LINES, EVENTS, LONG, Feed
from celltrail.sources.csv_exports_sql import build_classified_lines_query

PHONE_FORMATS = f"""
WITH mentions AS (
    SELECT msisdn AS spelling, true AS in_event FROM ebs
    UNION ALL SELECT to_phone_enc, false FROM sip_invite
    UNION ALL SELECT from_phone_enc, false FROM sip_invite)
SELECT *, if(normalised IS NULL, NULL, count(*) OVER (PARTITION BY normalised)) AS spellings
FROM (SELECT spelling, {normalise_phone_sql("spelling")} AS normalised,
             count(*) FILTER (in_event) AS event_rows,
             count(*) FILTER (NOT in_event) AS leg_mentions
      FROM mentions WHERE spelling IS NOT NULL GROUP BY spelling)
"""

INPUT_COUNTS = f"""
SELECT date_hour, count(*) FILTER (is_event) AS event_rows,
       count(*) FILTER (event_id IN ('l_bearer_activate', 'l_bearer_deactivate')) AS edge_rows,
       count(*) FILTER (NOT is_event) AS leg_rows,
       date_hour IS NOT NULL AND edge_rows > 0 AND leg_rows > 0 AS ready
FROM (SELECT date_hour, event_id, true AS is_event FROM ebs
      UNION ALL SELECT {DATE_HOUR}, NULL, false FROM sip_invite)
GROUP BY date_hour
"""


def _column_profile_sql(feed: Feed, position: int) -> str:
    field = feed.schema[position]
    value_or_length = field.name if field.dataType == LONG else f"length({field.name})"
    return f"""
    SELECT '{feed.name}' AS table_name, '{field.name}' AS column_name, {position + 1} AS column_no,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count,
           count(DISTINCT {field.name}) AS distinct_count,
           min({value_or_length}) AS min_value, max({value_or_length}) AS max_value
    FROM {feed.name}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(feed, position)
    for feed in (EVENTS, CALLS)
    for position in range(len(feed.schema))
)

REJECTED_LINES = " UNION ALL ".join(
    f"""SELECT '{csv_feed.name}' AS table_name, file_name, line_no, line, reason
        FROM {build_classified_lines_query(csv_feed, typed_feed)} WHERE reason IS NOT NULL"""
    for csv_feed, typed_feed in ((EVENT_LINES, EVENTS), (CALL_LINES, CALLS))
)

RULE_VIOLATIONS = f"""
WITH contested AS (
    SELECT call_id FROM (SELECT DISTINCT * FROM sip_invite) GROUP BY call_id HAVING count(*) > 1),
calls AS (
    SELECT *, [t FOR t IN [start_ts, response_ts, ringing_ts, answer_ts, end_call_ts]
               IF t IS NOT NULL] AS times
    FROM sip_invite)
SELECT * FROM (
    SELECT call_id, start_ts, part_date, part_hour, unnest([
        CASE WHEN call_id IS NULL THEN 'missing_key' END,
        CASE WHEN call_id IN (FROM contested) THEN 'conflicting_key' END,
        CASE WHEN coalesce(part_date, '') = '' OR coalesce(part_hour, -1) NOT BETWEEN 0 AND 23
             THEN 'bad_partition' END,
        CASE WHEN coalesce(start_ts, 0) <= 0 OR coalesce(end_call_ts, 0) <= 0
             THEN 'missing_time' END,
        CASE WHEN times <> list_sort(times) THEN 'time_order' END,
        CASE WHEN coalesce(call_type, '') NOT IN ('MO', 'MT') THEN 'unknown_type' END,
        CASE WHEN coalesce({SUBSCRIBER}, '') = '' THEN 'missing_subscriber' END]) AS rule_name
    FROM calls)
WHERE rule_name IS NOT NULL
"""

MISPARTITIONED_EVENTS = """
WITH hours AS (
    SELECT date_hour, if(event_time > 0, event_time // 3600, NULL) AS clock_hour,
           CASE WHEN regexp_full_match(date_hour, '[0-9]{4}(-[0-9]{2}){2}-([0-9]|1[0-9]|2[0-3])')
                THEN (TRY_CAST(date_hour[:10] AS DATE) - DATE '1970-01-01') * 24
                     + TRY_CAST(date_hour[12:] AS BIGINT) END AS label_hour
    FROM ebs)
SELECT date_hour,
       CASE WHEN label_hour IS NULL THEN 'bad_label' WHEN clock_hour IS NULL THEN 'no_time'
            WHEN clock_hour < label_hour THEN 'late' WHEN clock_hour > label_hour THEN 'early'
            ELSE 'on_time' END AS status,
       count(*) AS event_rows, max(abs(clock_hour - label_hour)) AS max_hours_off
FROM hours GROUP BY ALL
"""
