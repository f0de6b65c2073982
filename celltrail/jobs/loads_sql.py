"""DuckDB reference queries for the read checks, loads and CSV ingestion jobs."""

from celltrail.plans.detection_sql import SUBSCRIBER
from celltrail.schemas import CALL_LINES, CALLS, EVENT_LINES, EVENTS
from celltrail.sources.csv_exports_sql import build_valid_rows_query

LOADABLE = "call_id IS NOT NULL AND part_hour IS NOT NULL AND part_date <> ''"

CALLS_OF_HOUR = """
SELECT call_id, start_ts, end_call_ts, call_type, to_phone_enc, from_phone_enc
FROM sip_invite WHERE part_date = '2023-10-01' AND part_hour = 5
"""

EVENTS_OF_HOUR = """
SELECT * EXCLUDE (imsi, eci) FROM ebs WHERE date_hour = '2023-10-01-5'
"""

LOADED_CALLS = f"SELECT * FROM sip_invite WHERE {LOADABLE}"

REGISTERED_EVENTS = "SELECT * FROM ebs"

APPENDED_EVENTS = """
SELECT * FROM (SELECT * FROM ebs UNION ALL BY NAME SELECT * FROM ebs_late) WHERE date_hour <> ''
"""

#: Excludes `commit_seqno`, which may be any number that is unique within its commit.
CALL_HISTORY = f"""
SELECT coalesce('batch-' || batch_no, 'base') AS commit_id, call_id::VARCHAR AS record_key,
       part_date || '/' || part_hour AS partition_path, * EXCLUDE (ts, batch_no)
FROM (SELECT * FROM sip_invite UNION ALL BY NAME SELECT * FROM sip_invite_updates)
WHERE {LOADABLE}
"""

#: Excludes `group_no`, which depends on the bucketing hash function.
SUBSCRIBER_ROW_COUNTS = f"""
SELECT subscriber, count(*) FILTER (is_event) AS event_rows,
       count(*) FILTER (NOT is_event) AS leg_rows
FROM (SELECT msisdn AS subscriber, true AS is_event FROM ebs
      UNION ALL SELECT {SUBSCRIBER}, false FROM sip_invite)
GROUP BY subscriber
"""

INGESTED_CALLS = build_valid_rows_query(CALL_LINES, CALLS)

INGESTED_EVENTS = build_valid_rows_query(EVENT_LINES, EVENTS)
