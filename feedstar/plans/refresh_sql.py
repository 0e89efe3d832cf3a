"""DuckDB statements of what the jobs in ``refresh`` return, used to test them.

The replay is restated without a loop: an accepted run replaces its whole
fact, so the published fact is the load of the last accepted run; a plant's
name is the one of the latest accepted run carrying it, else the published one.
"""

from feedstar.plans.pages_sql import FIXED_SCHEMA_RECORDS, RUN_STATUS
from feedstar.plans.star_sql import outage, period

KEPT_RECORDS = f"""
SELECT f.*, r.dataset, {outage('f.outage')} AS outage_value
FROM ({FIXED_SCHEMA_RECORDS}) f JOIN ({RUN_STATUS}) r USING (run_id)
WHERE r.status <> 'aborted' AND f.page < r.pages_kept
"""

RUN_VERDICTS = f"""
WITH rs AS ({RUN_STATUS}),
     rr AS ({KEPT_RECORDS}),
     chk AS (SELECT run_id,
               count(*) FILTER (WHERE {period('period')} IS NULL
                                   OR (dataset <> 'us-nuclear-outages' AND facility IS NULL)
                                   OR (dataset = 'generator-nuclear-outages' AND generator IS NULL)) AS null_keys,
               count(*) FILTER (WHERE dataset <> 'us-nuclear-outages' AND (coalesce(length(facility) > 50, false)
                                   OR coalesce(length(facility_name) > 255, false)
                                   OR (dataset = 'generator-nuclear-outages'
                                       AND coalesce(length(generator) > 100, false)))) AS overlong
             FROM rr GROUP BY run_id),
     rep AS (SELECT run_id, count(*) AS repeated_keys FROM (
               SELECT run_id, {period('period')} AS p FROM rr WHERE dataset = 'us-nuclear-outages'
               GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY run_id),
     fst AS (SELECT run_id, min(fetched_at) AS first_fetched FROM feed_pages GROUP BY run_id)
SELECT rs.run_id, rs.dataset, rs.status, fst.first_fetched, rs.records_kept AS records,
       coalesce(chk.null_keys, 0) AS null_keys, coalesce(rep.repeated_keys, 0) AS repeated_keys,
       coalesce(chk.overlong, 0) AS overlong,
       CASE WHEN rs.dataset NOT IN ('facility-nuclear-outages', 'generator-nuclear-outages', 'us-nuclear-outages')
                 THEN 'unknown_dataset'
            WHEN rs.status <> 'ok' THEN rs.status
            WHEN rs.records_kept = 0 THEN 'empty'
            WHEN coalesce(chk.null_keys, 0) > 0 OR coalesce(rep.repeated_keys, 0) > 0
                 OR coalesce(chk.overlong, 0) > 0 THEN 'rejected'
            ELSE 'published' END AS outcome
FROM rs JOIN fst USING (run_id) LEFT JOIN chk USING (run_id) LEFT JOIN rep USING (run_id)
"""

RUN_LOG = f"""
SELECT run_id, dataset, status, outcome, records, CAST(null_keys AS BIGINT) AS null_keys,
       CAST(repeated_keys AS BIGINT) AS repeated_keys
FROM ({RUN_VERDICTS})
"""


def _last_accepted(dataset: str) -> str:
    return f"""(SELECT run_id FROM ({RUN_VERDICTS}) WHERE outcome = 'published' AND dataset = '{dataset}'
               ORDER BY first_fetched DESC, run_id DESC LIMIT 1)"""


PUBLISHED_FACILITY_FACT = f"""
SELECT {period('period')} AS period, facility AS facility_id, max(outage_value) AS outage
FROM ({KEPT_RECORDS}) WHERE run_id = {_last_accepted('facility-nuclear-outages')}
GROUP BY 1, 2
"""

PUBLISHED_GENERATOR_FACT = f"""
SELECT {period('period')} AS period, facility AS facility_id, generator, max(outage_value) AS outage
FROM ({KEPT_RECORDS}) WHERE run_id = {_last_accepted('generator-nuclear-outages')}
GROUP BY 1, 2, 3
"""

PUBLISHED_NATIONAL_FACT = f"""
SELECT {period('period')} AS period, outage_value AS outage
FROM ({KEPT_RECORDS}) WHERE run_id = {_last_accepted('us-nuclear-outages')}
"""

REFRESHED_PLANTS = f"""
WITH v AS (SELECT run_id, first_fetched FROM ({RUN_VERDICTS})
           WHERE outcome = 'published' AND dataset IN ('facility-nuclear-outages', 'generator-nuclear-outages')),
     names AS (SELECT r.run_id, v.first_fetched, r.facility AS facility_id, max(r.facility_name) AS plant_name
               FROM ({KEPT_RECORDS}) r JOIN v USING (run_id) WHERE r.facility IS NOT NULL
               GROUP BY 1, 2, 3),
     latest AS (SELECT facility_id, plant_name FROM (
                  SELECT *, row_number() OVER (PARTITION BY facility_id
                                               ORDER BY first_fetched DESC, run_id DESC) AS rn FROM names)
                WHERE rn = 1)
SELECT facility_id, plant_name FROM published_plants
WHERE facility_id NOT IN (SELECT facility_id FROM latest)
UNION ALL SELECT facility_id, plant_name FROM latest
"""

LATEST_GATED_SNAPSHOTS = f"""
WITH g AS (SELECT dataset, run_id FROM (
             SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY first_fetched DESC, run_id DESC) AS rn
             FROM ({RUN_VERDICTS}) WHERE status = 'ok' AND records > 0) WHERE rn = 1)
SELECT r.dataset, r.run_id, r.page, r.pos, r.period, r.facility, r.facility_name, r.generator,
       r.outage_value AS outage, r.outage_units
FROM ({KEPT_RECORDS}) r JOIN g USING (run_id)
"""

REFRESH_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, true AS known,
               (SELECT count(DISTINCT run_id) FROM feed_pages WHERE dataset = '{name}') AS runs,
               (SELECT count(*) FROM ({RUN_VERDICTS}) WHERE dataset = '{name}' AND outcome = 'published') AS published,
               (SELECT count(*) FROM ({fact})) AS fact_rows"""
    for name, fact in [("facility-nuclear-outages", PUBLISHED_FACILITY_FACT),
                       ("generator-nuclear-outages", PUBLISHED_GENERATOR_FACT),
                       ("us-nuclear-outages", PUBLISHED_NATIONAL_FACT)]
) + " UNION ALL SELECT 'invalid-set', false, 0, 0, 0"
