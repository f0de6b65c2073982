"""DuckDB SQL equivalents of the mobility reports."""

MOVES = """(
    SELECT imsi, event_time AS move_time, lag(eci) OVER along AS from_eci, eci AS to_eci
    FROM (SELECT DISTINCT imsi, event_time, eci FROM ebs
          WHERE imsi IS NOT NULL AND event_time IS NOT NULL AND eci IS NOT NULL)
    WINDOW along AS (PARTITION BY imsi ORDER BY event_time, eci)
    QUALIFY from_eci <> eci AND event_time::HUGEINT - lag(event_time) OVER along <= 60)"""

HANDOVER_MATRIX = f"""
SELECT *, moves / sum(moves) OVER (PARTITION BY from_eci) AS move_share,
       row_number() OVER (PARTITION BY from_eci ORDER BY moves DESC, to_eci) AS neighbour_rank
FROM (SELECT from_eci, to_eci, count(*) AS moves, count(DISTINCT imsi) AS sims
      FROM {MOVES} GROUP BY ALL)
"""

PING_PONGS = f"""
WITH marked AS (
    SELECT *, lead(from_eci) OVER along = to_eci AND lead(to_eci) OVER along = from_eci
              AND lead(move_time::HUGEINT) OVER along - move_time <= 30 AS bounces
    FROM {MOVES} WINDOW along AS (PARTITION BY imsi ORDER BY move_time, to_eci))
SELECT least(from_eci, to_eci) AS low_eci, greatest(from_eci, to_eci) AS high_eci,
       count(*) FILTER (bounces) AS ping_pongs, count(DISTINCT imsi) FILTER (bounces) AS sims,
       count(*) AS moves, ping_pongs / moves AS ping_pong_rate
FROM marked GROUP BY low_eci, high_eci HAVING ping_pongs > 0
"""
