"""DuckDB SQL equivalents of the subscriber reports."""

from celltrail.plans.calls_sql import elapsed_seconds_sql
from celltrail.plans.cells_sql import EVENTS_WITH_CELL_AND_TIME
from celltrail.plans.detection_sql import SUBSCRIBER, normalise_phone_sql

BEARER_SESSIONS = """
WITH edges AS (
    SELECT *, lag(opens) OVER along AS after_opening, NOT lead(opens) OVER along AS before_closing,
           lead(event_time) OVER along AS next_time
    FROM (SELECT DISTINCT imsi, event_time, event_id = 'l_bearer_activate' AS opens FROM ebs
          WHERE imsi IS NOT NULL AND event_time IS NOT NULL
            AND event_id IN ('l_bearer_activate', 'l_bearer_deactivate'))
    WINDOW along AS (PARTITION BY imsi ORDER BY event_time, opens DESC))
SELECT imsi, event_time AS activate_time, next_time AS deactivate_time, 'closed' AS status,
       TRY_CAST(next_time::HUGEINT - event_time AS BIGINT) AS duration_seconds
FROM edges WHERE opens AND before_closing
UNION ALL
SELECT imsi, event_time, NULL, 'unclosed', NULL FROM edges
WHERE opens AND before_closing IS NOT TRUE
UNION ALL
SELECT imsi, NULL, event_time, 'unopened', NULL FROM edges
WHERE NOT opens AND after_opening IS NOT TRUE
"""

DAILY_USAGE = f"""
WITH legs AS (
    SELECT *, {SUBSCRIBER} AS subscriber,
           CASE WHEN call_type = 'MT' THEN from_phone_enc ELSE to_phone_enc END AS contact,
           count(*) OVER (PARTITION BY subscriber, part_date, contact) AS contact_legs
    FROM (SELECT DISTINCT * FROM sip_invite))
SELECT subscriber, part_date, count(*) AS legs, count(*) FILTER (call_type = 'MT') AS incoming_legs,
       count(answer_ts) AS answered_legs,
       TRY_CAST(coalesce(sum({elapsed_seconds_sql("answer_ts", "end_call_ts")}), 0) AS BIGINT) AS talk_seconds,
       count(DISTINCT contact) AS contacts,
       first(contact ORDER BY contact_legs DESC, contact) FILTER (contact IS NOT NULL)
           AS top_contact
FROM legs WHERE subscriber IS NOT NULL AND part_date IS NOT NULL
GROUP BY subscriber, part_date
"""

HOME_AND_WORK_CELLS = f"""
WITH cells AS (
    SELECT msisdn, eci,
           count(DISTINCT clock_hour) FILTER ((clock_hour + 7) % 24 NOT BETWEEN 6 AND 21) AS night,
           count(DISTINCT clock_hour) FILTER ((clock_hour + 7) % 24 BETWEEN 9 AND 16) AS daytime
    FROM (SELECT *, event_time // 3600 AS clock_hour FROM {EVENTS_WITH_CELL_AND_TIME} WHERE msisdn <> '')
    GROUP BY msisdn, eci)
SELECT msisdn,
       first(eci ORDER BY night DESC, eci) FILTER (night > 0) AS home_eci,
       max(night) AS home_hours,
       first(eci ORDER BY daytime DESC, eci) FILTER (daytime > 0) AS work_eci,
       max(daytime) AS work_hours
FROM cells GROUP BY msisdn
"""

SIM_SEQUENCE = f"""
SELECT *, row_number() OVER along AS sim_no, lag(imsi) OVER along AS previous_imsi,
       CASE WHEN sim_no = 1 THEN 'first'
            WHEN first_seen > max(last_seen) OVER earlier THEN 'swap' ELSE 'overlap' END AS status
FROM (SELECT {normalise_phone_sql("msisdn")} AS phone, imsi, min(event_time) AS first_seen,
             max(event_time) AS last_seen, count(*) AS event_rows
      FROM ebs WHERE phone IS NOT NULL AND imsi IS NOT NULL AND event_time > 0 GROUP BY ALL)
WINDOW along AS (PARTITION BY phone ORDER BY first_seen, imsi),
       earlier AS (PARTITION BY phone ORDER BY first_seen, imsi
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

USER_VERSIONS = """(
    SELECT *, true AS delivered FROM user_updates
    UNION ALL SELECT *, NULL, false FROM user_profiles)"""

USER_CHANGES = f"""
WITH winners AS (
    SELECT * FROM {USER_VERSIONS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, batch_no
        ORDER BY ts DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST) = 1)
SELECT batch_no, user_id, if(row_number() OVER along = 1, 'insert', 'update') AS change_type,
       lag(name) OVER along AS old_name, lag(email) OVER along AS old_email,
       lag(ts) OVER along AS old_ts, name, email, ts
FROM winners
WINDOW along AS (PARTITION BY user_id ORDER BY batch_no NULLS FIRST)
QUALIFY delivered AND (change_type = 'insert' OR name IS DISTINCT FROM old_name
                       OR email IS DISTINCT FROM old_email OR ts IS DISTINCT FROM old_ts)
"""
