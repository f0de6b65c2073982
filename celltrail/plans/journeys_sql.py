"""DuckDB reference queries for trips and co-travelling SIMs."""

_OBSERVATIONS = """(
    SELECT DISTINCT imsi, eci, eci >> 8 AS site, event_time FROM ebs
    WHERE imsi IS NOT NULL AND eci IS NOT NULL AND event_time > 0)"""

TRAVEL_COMPANIONS = f"""
SELECT a.imsi AS low_imsi, b.imsi AS high_imsi,
       count(DISTINCT a.site) AS sites, count(DISTINCT a.eci) AS cells,
       min(least(a.event_time, b.event_time)) AS first_met,
       max(least(a.event_time, b.event_time)) AS last_met
FROM {_OBSERVATIONS} a JOIN {_OBSERVATIONS} b
  ON a.eci = b.eci AND a.imsi < b.imsi AND abs(a.event_time - b.event_time) <= 300
GROUP BY a.imsi, b.imsi HAVING sites >= 3
"""

TRIP_MATRIX = f"""
WITH marked AS (
    SELECT *, site IS DISTINCT FROM lag(site) OVER (PARTITION BY imsi ORDER BY event_time, eci)
           AS arrives
    FROM {_OBSERVATIONS}),
numbered AS (
    SELECT *, count_if(arrives) OVER (PARTITION BY imsi ORDER BY event_time, eci) AS visit
    FROM marked),
stays AS (
    SELECT imsi, visit, site, min(event_time) AS since, max(event_time) AS until
    FROM numbered GROUP BY imsi, visit, site HAVING until - since >= 1800),
journeys AS (
    SELECT imsi, site AS from_site, lead(site) OVER along AS to_site,
           ((until // 3600 + 7) % 24)::INTEGER AS local_hour,
           lead(since) OVER along - until AS seconds
    FROM stays WINDOW along AS (PARTITION BY imsi ORDER BY visit))
SELECT from_site, to_site, local_hour, count(*) AS trips, count(DISTINCT imsi) AS sims,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_travel_seconds
FROM journeys WHERE from_site <> to_site GROUP BY from_site, to_site, local_hour
"""
