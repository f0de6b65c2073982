"""DuckDB SQL equivalents of the cell load reports."""

EVENTS_WITH_CELL_AND_TIME = (
    "(SELECT * FROM ebs WHERE eci IS NOT NULL AND event_time > 0)"
)

SILENCE_GAPS = f"""
WITH gaps AS (
    SELECT eci, lag(event_time) OVER (PARTITION BY eci ORDER BY event_time) AS silent_from,
           event_time AS silent_until
    FROM {EVENTS_WITH_CELL_AND_TIME} QUALIFY silent_until - silent_from >= 10800)
SELECT g.*,
       count(*) FILTER (e.eci = g.eci AND event_time BETWEEN silent_from - 3599 AND silent_from)
           AS events_before,
       count(*) FILTER (e.eci <> g.eci AND event_time > silent_from AND event_time < silent_until)
           AS site_events
FROM gaps g JOIN {EVENTS_WITH_CELL_AND_TIME} e ON e.eci >> 8 = g.eci >> 8
GROUP BY ALL
"""

BUSY_HOURS = f"""
WITH periods AS (
    SELECT eci, event_time // 86400 * 86400 AS day_start, start,
           count(*) FILTER (event_time % 86400 BETWEEN start AND start + 3599) AS busy_events,
           count(*) AS day_events
    FROM {EVENTS_WITH_CELL_AND_TIME}, generate_series(0, 82800, 900) starts(start)
    GROUP BY eci, day_start, start)
SELECT eci, day_start, day_start + start AS busy_start, busy_events, day_events,
       busy_events / day_events AS busy_share
FROM periods
QUALIFY row_number() OVER (PARTITION BY eci, day_start ORDER BY busy_events DESC, start) = 1
"""
