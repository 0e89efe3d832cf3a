"""DuckDB statements of what the jobs in ``star`` return, used to test them.

Each constant is a query over the landed tables registered as views under
their own names.  They restate the rules independently of the Spark code:
strict day parsing, strict number parsing, greatest value per key.
"""

# Day text to DATE: exactly yyyy-MM-dd and a real day, else NULL.
PERIOD = "(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE) END)"
# Megawatt text to DOUBLE: decimal or exponent number with optional whitespace around, or NaN.
OUTAGE = ("(CASE WHEN regexp_full_match({0}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
          "OR regexp_full_match({0}, '\\s*NaN\\s*') THEN TRY_CAST({0} AS DOUBLE) END)")


def period(col: str) -> str:
    return PERIOD.format(col)


def outage(col: str) -> str:
    return OUTAGE.format(col)


PLANT_NAMES_OF_FACILITY_FEED = """
SELECT facility AS facility_id, max(facility_name) AS plant_name
FROM facility_feed WHERE facility IS NOT NULL GROUP BY facility
"""

UPSERTED_PLANTS = """
WITH f AS (SELECT facility AS facility_id, max(facility_name) AS plant_name
           FROM facility_feed WHERE facility IS NOT NULL GROUP BY facility),
     g AS (SELECT facility AS facility_id, max(facility_name) AS plant_name
           FROM generator_feed WHERE facility IS NOT NULL GROUP BY facility),
     u AS (SELECT * FROM g
           UNION ALL SELECT * FROM f WHERE facility_id NOT IN (SELECT facility_id FROM g))
SELECT facility_id, plant_name FROM published_plants
WHERE facility_id NOT IN (SELECT facility_id FROM u)
UNION ALL SELECT facility_id, plant_name FROM u
"""

PLANT_UPSERT_CHANGES = f"""
WITH r AS ({UPSERTED_PLANTS}),
     fed AS (SELECT DISTINCT facility AS facility_id FROM facility_feed WHERE facility IS NOT NULL
             UNION SELECT DISTINCT facility FROM generator_feed WHERE facility IS NOT NULL)
SELECT r.facility_id,
       CASE WHEN p.facility_id IS NULL THEN 'inserted'
            WHEN r.facility_id IN (SELECT facility_id FROM fed) THEN 'updated'
            ELSE 'kept' END AS change,
       p.plant_name AS old_name, r.plant_name AS new_name
FROM r LEFT JOIN published_plants p ON p.facility_id = r.facility_id
"""

FACILITY_FACT = f"""
SELECT {period('period')} AS period, facility AS facility_id, max({outage('outage')}) AS outage
FROM facility_feed GROUP BY 1, 2
"""

GENERATOR_FACT = f"""
SELECT {period('period')} AS period, facility AS facility_id, generator, max({outage('outage')}) AS outage
FROM generator_feed GROUP BY 1, 2, 3
"""

GENERATOR_FACT_ONE_UNIT_PER_PLANT_DAY = f"""
SELECT period, facility_id, generator, outage FROM (
  SELECT *, row_number() OVER (PARTITION BY period, facility_id
                               ORDER BY outage DESC NULLS LAST, generator DESC NULLS LAST) AS rn
  FROM (SELECT {period('period')} AS period, facility AS facility_id, generator,
               {outage('outage')} AS outage FROM generator_feed))
WHERE rn = 1
"""

NATIONAL_FACT = f"""
SELECT {period('period')} AS period, {outage('outage')} AS outage FROM national_feed
"""

REPEATED_FACT_KEYS = f"""
SELECT 'facility' AS dataset, period, facility_id, CAST(NULL AS VARCHAR) AS generator, count(*) AS copies
FROM ({FACILITY_FACT}) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'generator', period, facility_id, generator, count(*)
FROM ({GENERATOR_FACT}) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'national', period, NULL, NULL, count(*)
FROM ({NATIONAL_FACT}) GROUP BY period HAVING count(*) > 1
"""

REPEATED_FEED_KEYS = f"""
SELECT 'facility' AS dataset, {period('period')} AS period, facility AS facility_id,
       CAST(NULL AS VARCHAR) AS generator, count(*) AS copies, count(DISTINCT outage) AS distinct_outages
FROM facility_feed GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'generator', {period('period')}, facility, generator, count(*), count(DISTINCT outage)
FROM generator_feed GROUP BY 2, 3, 4 HAVING count(*) > 1
"""

NULL_FACT_KEY_COUNTS = f"""
WITH f AS (SELECT {period('period')} AS p, facility FROM facility_feed),
     g AS (SELECT {period('period')} AS p, facility, generator FROM generator_feed),
     n AS (SELECT {period('period')} AS p FROM national_feed)
SELECT 'facility' AS dataset, 'period' AS key_column, count(*) FILTER (WHERE p IS NULL) AS rows FROM f
UNION ALL SELECT 'facility', 'facility', count(*) FILTER (WHERE facility IS NULL) FROM f
UNION ALL SELECT 'facility', 'any', count(*) FILTER (WHERE p IS NULL OR facility IS NULL) FROM f
UNION ALL SELECT 'generator', 'period', count(*) FILTER (WHERE p IS NULL) FROM g
UNION ALL SELECT 'generator', 'facility', count(*) FILTER (WHERE facility IS NULL) FROM g
UNION ALL SELECT 'generator', 'generator', count(*) FILTER (WHERE generator IS NULL) FROM g
UNION ALL SELECT 'generator', 'any', count(*) FILTER (WHERE p IS NULL OR facility IS NULL OR generator IS NULL) FROM g
UNION ALL SELECT 'national', 'period', count(*) FILTER (WHERE p IS NULL) FROM n
UNION ALL SELECT 'national', 'any', count(*) FILTER (WHERE p IS NULL) FROM n
"""

ORPHAN_FACT_ROWS = f"""
SELECT 'facility' AS dataset, period, facility_id, CAST(NULL AS VARCHAR) AS generator
FROM ({FACILITY_FACT}) WHERE facility_id IS NOT NULL
  AND facility_id NOT IN (SELECT facility_id FROM published_plants)
UNION ALL
SELECT 'generator', period, facility_id, generator
FROM ({GENERATOR_FACT}) WHERE facility_id IS NOT NULL
  AND facility_id NOT IN (SELECT facility_id FROM published_plants)
"""

OVERLONG_VALUES = """
WITH v AS (
  SELECT 'facility_feed' AS source, 'facility' AS column_name, facility AS value FROM facility_feed WHERE length(facility) > 50
  UNION ALL SELECT 'facility_feed', 'facility_name', facility_name FROM facility_feed WHERE length(facility_name) > 255
  UNION ALL SELECT 'generator_feed', 'facility', facility FROM generator_feed WHERE length(facility) > 50
  UNION ALL SELECT 'generator_feed', 'facility_name', facility_name FROM generator_feed WHERE length(facility_name) > 255
  UNION ALL SELECT 'generator_feed', 'generator', generator FROM generator_feed WHERE length(generator) > 100
  UNION ALL SELECT 'published_plants', 'facility_id', facility_id FROM published_plants WHERE length(facility_id) > 50
  UNION ALL SELECT 'published_plants', 'plant_name', plant_name FROM published_plants WHERE length(plant_name) > 255)
SELECT source, column_name, value, CAST(length(value) AS INTEGER) AS chars, count(*) AS rows
FROM v GROUP BY ALL
"""

UNPARSABLE_VALUES = " UNION ALL ".join(
    f"""SELECT '{ds}' AS dataset, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t}
        WHERE {c} IS NOT NULL AND {fn(c)} IS NULL GROUP BY {c}"""
    for ds, t in [("facility", "facility_feed"), ("generator", "generator_feed"), ("national", "national_feed")]
    for c, fn in [("period", period), ("outage", outage)])

_OVERLONG_FLAG = {
    "facility_feed": "(length(facility) > 50 OR length(facility_name) > 255)",
    "generator_feed": "(length(facility) > 50 OR length(facility_name) > 255 OR length(generator) > 100)",
    "national_feed": "false",
}

_NULL_KEY = {
    "facility_feed": f"({period('period')} IS NULL OR facility IS NULL)",
    "generator_feed": f"({period('period')} IS NULL OR facility IS NULL OR generator IS NULL)",
    "national_feed": f"({period('period')} IS NULL)",
}

_REPEATED_KEYS = {
    "facility_feed": f"(SELECT count(*) FROM ({REPEATED_FEED_KEYS}) WHERE dataset = 'facility')",
    "generator_feed": f"(SELECT count(*) FROM ({REPEATED_FEED_KEYS}) WHERE dataset = 'generator')",
    "national_feed": f"(SELECT count(*) FROM (SELECT {period('period')} FROM national_feed GROUP BY 1 HAVING count(*) > 1))",
}

_ORPHANS = {
    "facility_feed": f"(SELECT count(*) FROM ({ORPHAN_FACT_ROWS}) WHERE dataset = 'facility')",
    "generator_feed": f"(SELECT count(*) FROM ({ORPHAN_FACT_ROWS}) WHERE dataset = 'generator')",
    "national_feed": "0",
}

DATA_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{ds}' AS dataset, count(*) AS rows,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
               count(*) FILTER (WHERE period IS NOT NULL AND {period('period')} IS NULL) AS bad_period,
               count(*) FILTER (WHERE {_NULL_KEY[t]}) AS null_key_rows,
               count(*) FILTER (WHERE outage IS NOT NULL AND {outage('outage')} IS NULL) AS bad_outage,
               {_REPEATED_KEYS[t]} AS repeated_keys,
               CAST({_ORPHANS[t]} AS BIGINT) AS orphans,
               count(*) FILTER (WHERE coalesce({_OVERLONG_FLAG[t]}, false)) AS overlong
        FROM {t}"""
    for ds, t in [("facility", "facility_feed"), ("generator", "generator_feed"), ("national", "national_feed")])
