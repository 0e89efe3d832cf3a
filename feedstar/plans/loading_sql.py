"""DuckDB statements of what the jobs in ``loading`` return, used to test them."""

from feedstar.plans.star_sql import FACILITY_FACT, GENERATOR_FACT, NATIONAL_FACT, UPSERTED_PLANTS, outage

LOAD_REPORT = f"""
WITH d AS ({UPSERTED_PLANTS}),
     f AS ({FACILITY_FACT}), g AS ({GENERATOR_FACT}), n AS ({NATIONAL_FACT}),
     r AS (
  SELECT 'facility' AS dataset, (SELECT count(*) FROM f) AS fact_rows,
         (SELECT count(*) FROM f WHERE period IS NULL OR facility_id IS NULL) AS null_keys,
         (SELECT count(*) FROM (SELECT 1 FROM f GROUP BY period, facility_id HAVING count(*) > 1)) AS repeated_keys,
         (SELECT count(*) FROM f WHERE length(facility_id) > 50)
           + (SELECT count(*) FROM (SELECT facility, max(facility_name) AS n FROM facility_feed
                                    WHERE facility IS NOT NULL GROUP BY facility) WHERE length(n) > 255) AS overlong,
         (SELECT count(*) FROM f WHERE facility_id IS NOT NULL
                                  AND facility_id NOT IN (SELECT facility_id FROM d)) AS orphans
  UNION ALL
  SELECT 'generator', (SELECT count(*) FROM g),
         (SELECT count(*) FROM g WHERE period IS NULL OR facility_id IS NULL OR generator IS NULL),
         (SELECT count(*) FROM (SELECT 1 FROM g GROUP BY period, facility_id, generator HAVING count(*) > 1)),
         (SELECT count(*) FROM g WHERE length(facility_id) > 50 OR length(generator) > 100)
           + (SELECT count(*) FROM (SELECT facility, max(facility_name) AS n FROM generator_feed
                                    WHERE facility IS NOT NULL GROUP BY facility) WHERE length(n) > 255),
         (SELECT count(*) FROM g WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM d))
  UNION ALL
  SELECT 'national', (SELECT count(*) FROM n), (SELECT count(*) FROM n WHERE period IS NULL),
         (SELECT count(*) FROM (SELECT 1 FROM n GROUP BY period HAVING count(*) > 1)), 0, 0)
SELECT dataset, fact_rows, null_keys, repeated_keys, overlong, orphans,
       null_keys = 0 AND repeated_keys = 0 AND overlong = 0 AND orphans = 0 AS accepted
FROM r
"""

FEED_SNAPSHOTS = f"""
SELECT 'facility' AS dataset, period, facility, facility_name, CAST(NULL AS VARCHAR) AS generator,
       {outage('outage')} AS outage, outage_units, fetched_at FROM facility_feed
UNION ALL
SELECT 'generator', period, facility, facility_name, generator, {outage('outage')}, outage_units, fetched_at
FROM generator_feed
UNION ALL
SELECT 'national', period, NULL, NULL, NULL, {outage('outage')}, outage_units, fetched_at FROM national_feed
"""
