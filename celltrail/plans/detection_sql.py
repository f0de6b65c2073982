"""DuckDB reference queries for cell detection, and SQL fragments shared with other queries.

The queries follow the definitions literally and are not optimised for scale. Tests compare the
results of the Spark plans against them.
"""

SUBSCRIBER = "CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END"
DATE_HOUR = "part_date || '-' || CAST(part_hour AS VARCHAR)"

SAME_HOUR_JOIN_CONDITION = "e.msisdn = l.subscriber AND e.date_hour = l.date_hour"
ANY_HOUR_JOIN_CONDITION = "e.msisdn = l.subscriber"
NEAR_START = "e.event_id = 'l_bearer_activate' AND abs(CAST(e.event_time AS HUGEINT) - l.start_ts) <= 3"
NEAR_END = "e.event_id = 'l_bearer_deactivate' AND abs(CAST(e.event_time AS HUGEINT) - l.end_call_ts) <= 3"
IN_WINDOW = "e.event_time BETWEEN l.activate_time AND l.deactivate_time"


def normalise_phone_sql(phone_col: str) -> str:
    """Build a SQL expression that normalises a phone number column."""
    return rf"nullif(ltrim(regexp_replace(trim({phone_col}, ' '), '^\+', ''), '0'), '')"


def leg_rows_sql(calls: str = "sip_invite") -> str:
    """Build a subquery that returns one leg per call row, without deduplicating."""
    return f"""(
        SELECT call_id, start_ts, end_call_ts, {SUBSCRIBER} AS subscriber, {DATE_HOUR} AS date_hour
        FROM {calls})"""


def tightest_windows_sql(
    legs: str, events: str = "ebs", own: str = SAME_HOUR_JOIN_CONDITION
) -> str:
    """Build a query for the tightest window of each distinct leg with a matching bearer edge."""
    return f"""
    SELECT l.*,
           max(e.event_time) FILTER ({NEAR_START}) AS activate_time,
           min(e.event_time) FILTER ({NEAR_END}) AS deactivate_time
    FROM {legs} l JOIN {events} e ON {own}
    WHERE ({NEAR_START}) OR ({NEAR_END})
    GROUP BY ALL"""


def pair_windows_sql(legs: str, events: str = "ebs") -> str:
    """Build a query for every activation/deactivation pair matching each leg row."""
    return f"""
    SELECT l.*, e.event_time AS deactivate_time
    FROM (SELECT l.*, e.event_time AS activate_time
          FROM {legs} l JOIN {events} e ON {SAME_HOUR_JOIN_CONDITION} WHERE {NEAR_START}) l
    JOIN {events} e ON {SAME_HOUR_JOIN_CONDITION} WHERE {NEAR_END}"""


def cells_in_windows_sql(
    windows: str, events: str = "ebs", own: str = SAME_HOUR_JOIN_CONDITION
) -> str:
    """Build a query for the detection rows in `windows`, using `own` as the join condition."""
    return f"""
    SELECT l.call_id, l.start_ts, l.end_call_ts, l.activate_time, l.deactivate_time,
           e.event_id, e.eci, e.msisdn, e.event_time, e.date_hour
    FROM ({windows}) l JOIN {events} e ON {own} WHERE {IN_WINDOW}"""


def tightest_cells_sql(calls: str = "sip_invite", events: str = "ebs") -> str:
    """Build the tightest-window detection query."""
    return cells_in_windows_sql(
        tightest_windows_sql(leg_rows_sql(calls), events), events
    )


def pair_cells_sql(calls: str = "sip_invite", events: str = "ebs") -> str:
    """Build the all-pairs detection query."""
    return cells_in_windows_sql(pair_windows_sql(leg_rows_sql(calls), events), events)


def tightest_cells_by_number_sql(calls: str = "sip_invite", events: str = "ebs") -> str:
    """Build the tightest-window detection query, joining on normalised phone numbers."""
    return tightest_cells_sql(
        f"""(SELECT * REPLACE ({normalise_phone_sql("to_phone_enc")} AS to_phone_enc,
                               {normalise_phone_sql("from_phone_enc")} AS from_phone_enc) FROM {calls})""",
        f"(SELECT * REPLACE ({normalise_phone_sql('msisdn')} AS msisdn) FROM {events})",
    )


LEG_ROWS = leg_rows_sql()
DISTINCT_LEGS = f"(SELECT DISTINCT * FROM {LEG_ROWS})"

EDGE_MATCHES = f"""
SELECT l.call_id, l.start_ts, l.end_call_ts, e.msisdn, e.date_hour, e.event_id, e.event_time, e.eci,
       e.event_time - if(e.event_id = 'l_bearer_activate', l.start_ts, l.end_call_ts)
           AS offset_seconds
FROM {LEG_ROWS} l JOIN ebs e ON {SAME_HOUR_JOIN_CONDITION}
WHERE ({NEAR_START}) OR ({NEAR_END})
"""

TIGHTEST_WINDOWS = tightest_windows_sql(LEG_ROWS)

PAIR_WINDOWS = pair_windows_sql(LEG_ROWS)

CELLS_ACROSS_HOURS = cells_in_windows_sql(
    tightest_windows_sql(
        f"(SELECT * EXCLUDE (date_hour) FROM {LEG_ROWS})", own=ANY_HOUR_JOIN_CONDITION
    ),
    own=ANY_HOUR_JOIN_CONDITION,
)

CELLS_BY_NUMBER = tightest_cells_by_number_sql()

FIRST_DETECTIONS = f"""
SELECT date_hour,
       CAST(row_number() OVER (PARTITION BY date_hour ORDER BY event_time, call_id NULLS LAST,
                               eci NULLS LAST, msisdn) AS INTEGER) AS row_no,
       event_time, call_id, eci, msisdn
FROM ({tightest_cells_sql()})
QUALIFY row_no <= 5
"""
