"""DuckDB SQL reference queries for the output tables of the detection jobs."""

from celltrail.jobs.loads_sql import INGESTED_CALLS, INGESTED_EVENTS, LOADED_CALLS
from celltrail.jobs.upserts_sql import qualify_greatest_per_key
from celltrail.plans.detection_sql import (
    pair_cells_sql,
    tightest_cells_sql,
    tightest_cells_by_number_sql,
)
from celltrail.schemas import CALLS

_CALLS_OF_HOUR = (
    "(SELECT * FROM sip_invite WHERE part_date = '2023-10-01' AND part_hour = 5)"
)

TIGHTEST_CELLS_OF_HOUR = tightest_cells_sql(_CALLS_OF_HOUR)

PAIR_CELLS_OF_HOUR = pair_cells_sql(_CALLS_OF_HOUR)

TIGHTEST_CELLS = tightest_cells_sql()

PAIR_CELLS = pair_cells_sql()

_ALL_EVENTS = (
    "all_events AS (FROM ebs UNION ALL SELECT * EXCLUDE (batch_no) FROM ebs_late)"
)

_CORRECTED = f"""
corrections AS (
    SELECT * EXCLUDE (ts, batch_no) FROM sip_invite_updates WHERE call_id IS NOT NULL
    {qualify_greatest_per_key("call_id", "ts", "batch_no", *CALLS.columns)}),
corrected AS (
    SELECT * FROM corrections
    UNION ALL SELECT * FROM sip_invite ANTI JOIN corrections USING (call_id))"""

CELLS_WITH_LATE_EVENTS = f"""
WITH {_ALL_EVENTS}
SELECT *, EXISTS (SELECT 1 FROM ebs_late WHERE date_hour = cells.date_hour) AS rerun
FROM ({tightest_cells_sql(events="all_events")}) cells
"""

CELLS_OF_CORRECTED_CALLS = f"WITH {_CORRECTED} {tightest_cells_sql('corrected')}"

REFRESHED_CELLS = (
    f"WITH {_ALL_EVENTS}, {_CORRECTED} {tightest_cells_sql('corrected', 'all_events')}"
)

CELLS_FROM_EXPORTS = f"""
WITH calls AS MATERIALIZED ({INGESTED_CALLS}), radio_events AS MATERIALIZED ({INGESTED_EVENTS})
{tightest_cells_by_number_sql("calls", "radio_events")}
"""

HOURLY_SUMMARIES = f"""
WITH loaded AS ({LOADED_CALLS})
SELECT table_name, date_hour, count(*) AS stored_rows, count(DISTINCT call_id) AS calls,
       count(DISTINCT eci) AS cells
FROM (SELECT 'cell_detect_01' AS table_name, * FROM ({tightest_cells_sql("loaded")})
      UNION ALL SELECT 'cell_detect_02', * FROM ({pair_cells_sql("loaded")}))
GROUP BY table_name, date_hour
"""
