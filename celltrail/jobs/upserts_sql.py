"""Set-based DuckDB reference queries for the tables written by the upsert jobs."""

from celltrail.jobs.loads_sql import LOADABLE, LOADED_CALLS
from celltrail.plans.subscribers_sql import USER_VERSIONS
from celltrail.schemas import CALLS


def qualify_greatest_per_key(keys: str, *order_cols: str) -> str:
    """Build a QUALIFY clause that keeps each key's greatest row, with nulls ranking lowest."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order_cols)
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


USERS_BY_LAST_DELIVERY = f"""
SELECT user_id, name, email, ts FROM {USER_VERSIONS}
{qualify_greatest_per_key("user_id", "batch_no", "ts", "name", "email")}
"""

USERS_BY_NEWEST_VERSION = f"""
SELECT user_id, name, email, ts FROM {USER_VERSIONS}
{qualify_greatest_per_key("user_id", "ts", "batch_no", "name", "email")}
"""

MERGED_CALLS = f"""
WITH winners AS (
    SELECT * EXCLUDE (batch_no) FROM sip_invite_updates WHERE {LOADABLE}
    {qualify_greatest_per_key("call_id, part_date, part_hour", "batch_no", "ts", *CALLS.columns)})
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM ({LOADED_CALLS}) ANTI JOIN winners USING (call_id, part_date, part_hour)
"""

COMMIT_HISTORY = f"""
WITH versions AS (
    SELECT batch_no, part_date || '/' || part_hour AS partition_path, call_id
    FROM (SELECT * FROM sip_invite UNION ALL BY NAME SELECT * FROM sip_invite_updates)
    WHERE {LOADABLE}),
records AS (
    SELECT c.batch_no, partition_path,
           count(*) FILTER (v.batch_no IS NULL) AS initial,
           count(*) FILTER (v.batch_no < c.batch_no) AS earlier,
           count(*) FILTER (v.batch_no = c.batch_no) AS received,
           max(v.batch_no) FILTER (v.batch_no < c.batch_no) AS previous
    FROM (SELECT DISTINCT batch_no, partition_path FROM versions WHERE batch_no IS NOT NULL) c
    JOIN versions v USING (partition_path)
    GROUP BY c.batch_no, partition_path, call_id)
SELECT batch_no, partition_path, sum(received)::BIGINT AS rows_received,
       count(*) FILTER (received > 0 AND initial + earlier = 0) AS num_inserts,
       count(*) FILTER (received > 0 AND initial + earlier > 0) AS num_updates,
       sum(if(received + earlier > 0, 1, initial))::BIGINT AS rows_after,
       max(previous) AS previous_batch_no
FROM records GROUP BY batch_no, partition_path
"""
