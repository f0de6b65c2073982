"""DuckDB SQL reference queries for the network reports that have a unique correct result."""

from celltrail.plans.detection_sql import normalise_phone_sql
from celltrail.plans.mobility_sql import MOVES

ANSWERED_CALLS = f"""(
    SELECT DISTINCT call_id, {normalise_phone_sql("from_phone_enc")} AS caller,
                    {normalise_phone_sql("to_phone_enc")} AS callee
    FROM sip_invite
    WHERE answer_ts IS NOT NULL AND caller <> callee
      AND regexp_full_match(caller || callee, '[0-9]+'))"""

_PHONE_SIMS = f"""(
    SELECT DISTINCT {normalise_phone_sql("msisdn")} AS phone, imsi FROM ebs
    WHERE phone IS NOT NULL AND imsi IS NOT NULL)"""

CELL_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([from_eci, to_eci]) AS eci, unnest([to_eci, from_eci]) AS neighbour
    FROM {MOVES}),
strong AS MATERIALIZED (SELECT eci, neighbour FROM links GROUP BY ALL HAVING count(*) >= 5),
reach(origin, eci) AS (
    SELECT DISTINCT eci, eci FROM ebs WHERE eci IS NOT NULL
    UNION SELECT origin, neighbour FROM reach JOIN strong USING (eci))
SELECT origin AS eci, min(eci) AS cluster_id, count(*) AS cluster_cells FROM reach GROUP BY origin
"""

IDENTITIES = f"""
WITH RECURSIVE uses AS MATERIALIZED {_PHONE_SIMS},
reach(origin, imsi) AS (
    SELECT DISTINCT imsi, imsi FROM uses
    UNION SELECT origin, other.imsi
    FROM reach JOIN uses own USING (imsi) JOIN uses other ON other.phone = own.phone)
SELECT phone, imsi, group_id,
       count(DISTINCT phone) OVER (PARTITION BY group_id) AS group_phones,
       count(DISTINCT imsi) OVER (PARTITION BY group_id) AS group_sims
FROM uses JOIN (SELECT origin, min(imsi) AS group_id FROM reach GROUP BY origin) ON origin = imsi
"""


def _page_rank_step(step: int) -> str:
    return f"""
    scores_{step} AS MATERIALIZED (
        SELECT phone, calls_in, calls_out, n,
               0.15 / n + 0.85 * (coalesce(amount, 0)
                   + coalesce(sum(score) FILTER (calls_out = 0) OVER (), 0) / n) AS score
        FROM scores_{step - 1}
        LEFT JOIN (SELECT callee, sum(score / calls_out) AS amount
                   FROM calls JOIN scores_{step - 1} ON phone = caller GROUP BY callee)
               ON callee = phone)"""


CALLER_INFLUENCE = f"""
WITH calls AS MATERIALIZED {ANSWERED_CALLS},
scores_0 AS MATERIALIZED (
    SELECT phone, count(*) FILTER (phone = callee) AS calls_in,
           count(*) FILTER (phone = caller) AS calls_out, count(*) OVER () AS n, 1 / n AS score
    FROM (SELECT *, unnest([caller, callee]) AS phone FROM calls) GROUP BY phone),
{",".join(_page_rank_step(step) for step in range(1, 21))}
SELECT phone, calls_in, calls_out, score FROM scores_20
"""

SUSPECT_CONTACTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([caller, callee]) AS phone, unnest([callee, caller]) AS contact
    FROM {ANSWERED_CALLS}),
suspects AS MATERIALIZED (
    SELECT phone FROM {_PHONE_SIMS} WHERE regexp_full_match(phone, '[0-9]+')
    QUALIFY count(*) OVER (PARTITION BY imsi) > 1),
walks(phone, steps, suspect) AS (
    SELECT phone, 0, phone FROM suspects
    UNION SELECT contact, steps + 1, suspect FROM walks JOIN links USING (phone) WHERE steps < 3)
SELECT phone, min(steps) AS hops, first(suspect ORDER BY steps, suspect) AS nearest_suspect
FROM walks GROUP BY phone
"""
