"""DuckDB statements of what the queries in ``service`` return, used to test them."""

from feedstar.plans.star_sql import FACILITY_FACT, GENERATOR_FACT, NATIONAL_FACT, UPSERTED_PLANTS, period

REQUEST_VERDICTS = f"""
SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT request_id, CASE
    WHEN dataset IS NULL OR dataset NOT IN ('facility-nuclear-outages', 'generator-nuclear-outages',
                                            'us-nuclear-outages', 'dim_facilities') THEN 'bad_dataset'
    WHEN coalesce(page_limit, 100) NOT BETWEEN 1 AND 1000 THEN 'bad_limit'
    WHEN coalesce(page_offset, 0) < 0 THEN 'bad_offset'
    WHEN period IS NOT NULL AND period <> '' AND {period('period')} IS NULL THEN 'bad_period'
    WHEN (dataset = 'dim_facilities' AND period IS NOT NULL AND period <> '')
      OR (dataset = 'us-nuclear-outages' AND facility_id IS NOT NULL AND facility_id <> ''
          AND facility_id <> 'facility-nuclear-outages') THEN 'unsupported_filter'
  END AS reason
  FROM data_requests)
"""

FACILITY_ROWS = f"""
SELECT f.period, f.facility_id, d.plant_name, f.outage
FROM ({FACILITY_FACT}) f JOIN ({UPSERTED_PLANTS}) d ON f.facility_id = d.facility_id
WHERE f.period IS NOT NULL
"""

GENERATOR_ROWS = f"""
SELECT f.period, f.facility_id, f.generator, d.plant_name, f.outage
FROM ({GENERATOR_FACT}) f JOIN ({UPSERTED_PLANTS}) d ON f.facility_id = d.facility_id
WHERE f.period IS NOT NULL AND f.generator IS NOT NULL
"""

NATIONAL_ROWS = f"""
SELECT period, max(outage) AS outage FROM ({NATIONAL_FACT}) WHERE period IS NOT NULL GROUP BY period
"""

LATEST_FACILITY_PAGE = f"""
SELECT CAST(row_number() OVER (ORDER BY period DESC, facility_id) AS INTEGER) AS row_no,
       period, plant_name, outage
FROM ({FACILITY_ROWS}) ORDER BY period DESC, facility_id LIMIT 100
"""

LATEST_GENERATOR_PAGE = f"""
SELECT CAST(row_number() OVER (ORDER BY period DESC, facility_id, generator) AS INTEGER) AS row_no,
       period, plant_name, generator, outage
FROM ({GENERATOR_ROWS}) ORDER BY period DESC, facility_id, generator LIMIT 100
"""

LATEST_NATIONAL_PAGE = f"""
SELECT CAST(row_number() OVER (ORDER BY period DESC) AS INTEGER) AS row_no, period, outage
FROM ({NATIONAL_ROWS}) ORDER BY period DESC LIMIT 100
"""

FIRST_PLANTS_BY_ID = f"""
SELECT CAST(row_number() OVER (ORDER BY facility_id) AS INTEGER) AS row_no, facility_id, plant_name
FROM ({UPSERTED_PLANTS}) ORDER BY facility_id LIMIT 100
"""

PLANTS_BY_NAME = f"""
SELECT CAST(row_number() OVER (ORDER BY plant_name ASC NULLS LAST, facility_id) AS INTEGER) AS row_no,
       facility_id, plant_name
FROM ({UPSERTED_PLANTS})
"""

LATEST_DAY_OUTAGES = f"""
SELECT facility_id, period, plant_name, outage FROM ({FACILITY_ROWS})
WHERE period = (SELECT max(period) FROM ({FACILITY_ROWS}))
"""

PLANT_46_HISTORY = f"""
SELECT CAST(row_number() OVER (ORDER BY period DESC) AS INTEGER) AS row_no, period, plant_name, outage
FROM ({FACILITY_ROWS}) WHERE facility_id = '46'
"""

_REQUESTS = f"""
SELECT q.request_id, q.dataset,
       CASE WHEN q.period IS NOT NULL AND q.period <> '' THEN {period('q.period')} END AS day,
       CASE WHEN q.facility_id IS NOT NULL AND q.facility_id <> '' AND q.facility_id <> 'facility-nuclear-outages'
            THEN q.facility_id END AS fac,
       coalesce(q.page_offset, 0) AS off, coalesce(q.page_limit, 100) AS lim
FROM data_requests q JOIN ({REQUEST_VERDICTS}) v USING (request_id) WHERE v.valid
"""


def _answers(dataset: str, rows: str, order: str, cols: dict, day_col: str | None, fac_col: str | None) -> str:
    day = f"(r.day IS NULL OR f.{day_col} = r.day)" if day_col else "true"
    fac = f"(r.fac IS NULL OR f.{fac_col} = r.fac)" if fac_col else "true"
    sel = ", ".join(f"{cols.get(c, 'NULL')}::{t} AS {c}" for c, t in
                    [("period", "DATE"), ("plant_name", "VARCHAR"), ("generator", "VARCHAR"),
                     ("outage", "DOUBLE"), ("facility_id", "VARCHAR")])
    return f"""
SELECT request_id, CAST(rn - off AS INTEGER) AS row_no, {sel} FROM (
  SELECT r.request_id, r.off, r.lim, f.*, row_number() OVER (PARTITION BY r.request_id ORDER BY {order}) AS rn
  FROM ({_REQUESTS}) r JOIN ({rows}) f ON r.dataset = '{dataset}' AND {day} AND {fac})
WHERE rn > off AND rn <= off + lim
"""


ANSWERED_REQUESTS = " UNION ALL ".join([
    _answers("facility-nuclear-outages", FACILITY_ROWS, "f.period DESC, f.facility_id",
             {"period": "period", "plant_name": "plant_name", "outage": "outage"}, "period", "facility_id"),
    _answers("generator-nuclear-outages", GENERATOR_ROWS, "f.period DESC, f.facility_id, f.generator",
             {"period": "period", "plant_name": "plant_name", "generator": "generator", "outage": "outage"},
             "period", "facility_id"),
    _answers("us-nuclear-outages", NATIONAL_ROWS, "f.period DESC", {"period": "period", "outage": "outage"},
             "period", None),
    _answers("dim_facilities", UPSERTED_PLANTS, "f.facility_id",
             {"plant_name": "plant_name", "facility_id": "facility_id"}, None, "facility_id"),
])

# Megawatts rounded to 3 decimals, thousands commas, no trailing zeros; NaN as 'NaN'.
_GROUPED = """(CASE WHEN isnan(outage) THEN 'NaN'
      WHEN round(outage, 3) = 0 THEN '0'
      ELSE regexp_replace(regexp_replace(format('{:,.3f}', round(outage, 3)), '0+$', ''), '\\.$', '') END)"""

GENERATOR_REPORT = f"""
SELECT period, facility_id, generator,
       coalesce(nullif(plant_name, ''), 'N/A') AS plant_label,
       coalesce(nullif(generator, ''), 'N/A') AS generator_label,
       {_GROUPED} AS outage_text
FROM ({GENERATOR_ROWS})
"""

OPENING_PAGE_JSON = f"""
SELECT row_no, CAST(to_json(struct_pack(period := strftime(period, '%Y-%m-%d'), plant_name := plant_name,
                                        outage := outage)) AS VARCHAR) AS json
FROM ({LATEST_FACILITY_PAGE})
"""
