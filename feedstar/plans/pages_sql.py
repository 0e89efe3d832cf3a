"""DuckDB statements of what the jobs in ``pages`` return, used to test them.

They walk each run's pages with window functions, the way a sequential fetch
would, as an independent statement of the cutoff rules.
"""

from feedstar.plans.star_sql import outage

# Latest fetch of each (run_id, page); ties go to the greatest row.
LATEST_PAGES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, page
      ORDER BY fetched_at DESC, dataset DESC NULLS LAST, page_offset DESC NULLS LAST,
               page_length DESC NULLS LAST, status DESC NULLS LAST, attempts DESC NULLS LAST,
               body DESC NULLS LAST) AS rn
  FROM feed_pages) WHERE rn = 1
"""

ENVELOPES = f"""
SELECT run_id, page, dataset, status, attempts, page_length, body,
       coalesce(json_valid(body), false) AS valid,
       CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.response.data')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract(body, '$.response.data')) AS INTEGER) ELSE 0 END AS records,
       coalesce(TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.response.total') END AS BIGINT), 0) AS total,
       coalesce(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error.message') END,
                CASE WHEN status = 403 THEN 'Invalid API Key' END) AS error_message
FROM ({LATEST_PAGES})
"""

PAGE_ENVELOPES = f"""
SELECT run_id, page, status, valid AS parsed, records, total, error_message FROM ({ENVELOPES})
"""

REQUEST_PLAN = f"""
WITH first AS (SELECT run_id, total, page_length FROM ({ENVELOPES})
               WHERE page = 0 AND status = 200 AND valid),
     planned AS (SELECT run_id, page_length,
                        unnest(range(CAST(greatest(1, CASE WHEN page_length > 0
                               THEN ceil(total / page_length) ELSE 1 END) AS BIGINT))) AS page
                 FROM first)
SELECT p.run_id, CAST(p.page AS INTEGER) AS page, p.page * p.page_length AS page_offset, p.page_length,
       EXISTS (SELECT 1 FROM feed_pages f WHERE f.run_id = p.run_id AND f.page = p.page) AS fetched
FROM planned p
"""

RECORDS = f"""
SELECT e.run_id, e.page, e.dataset, CAST(r.pos AS INTEGER) AS pos,
       json_extract(e.body, '$.response.data[' || r.pos || ']') AS rec
FROM ({ENVELOPES}) e, LATERAL (SELECT unnest(range(e.records)) AS pos) r
WHERE e.status = 200 AND e.valid
"""

_HAS = "coalesce(json_type(rec) = 'OBJECT' AND list_contains(json_keys(rec), '{0}'), false)"

SAMPLED = f"""
SELECT run_id, page, pos, dataset, rec FROM (
  SELECT r.*, e.records,
         row_number() OVER (PARTITION BY r.run_id, r.page
                            ORDER BY md5('42:' || r.run_id || ':' || r.page || ':' || r.pos)) AS rk
  FROM ({RECORDS}) r JOIN ({ENVELOPES}) e USING (run_id, page))
WHERE rk <= greatest(1, CAST(floor(records * 0.1) AS INTEGER))
"""

SAMPLE_POSITIONS = f"SELECT run_id, page, pos FROM ({SAMPLED})"

PAGE_KEY_CHECKS = f"""
SELECT run_id, page, CAST(count(*) AS INTEGER) AS sampled,
       CAST(count(*) FILTER (WHERE NOT ({_HAS.format('period')} AND {_HAS.format('outage')}
            AND ({_HAS.format('facility')} OR dataset = 'us-nuclear-outages'))) AS INTEGER) AS missing,
       count(*) FILTER (WHERE NOT ({_HAS.format('period')} AND {_HAS.format('outage')}
            AND ({_HAS.format('facility')} OR dataset = 'us-nuclear-outages'))) = 0 AS passed
FROM ({SAMPLED}) GROUP BY run_id, page
"""

OUTCOMES = f"""
SELECT e.*, CASE
    WHEN e.status = 403 THEN 'forbidden'
    WHEN e.status <> 200 OR NOT e.valid THEN 'request_error'
    WHEN coalesce(k.missing, 0) > 0 THEN 'invalid'
    WHEN e.records = 0 THEN 'empty'
    ELSE 'data' END AS outcome
FROM ({ENVELOPES}) e LEFT JOIN ({PAGE_KEY_CHECKS}) k USING (run_id, page)
"""

PAGE_OUTCOME_COUNTS = f"""
SELECT dataset, outcome, count(*) AS pages, count(*) FILTER (WHERE attempts > 1) AS retried,
       CAST(sum(records) AS BIGINT) AS records
FROM ({OUTCOMES}) GROUP BY ALL
"""


def _walk(cap: str = "false") -> str:
    """Per page: running records, contiguity and whether the page ends the run."""
    return f"""
SELECT *, (row_number() OVER w) = page + 1 AS contiguous,
       (outcome <> 'data' OR records_through >= total OR records < page_length OR {cap}) AS ends
FROM (SELECT *, sum(records) OVER w AS records_through FROM ({OUTCOMES})
      WINDOW w AS (PARTITION BY run_id ORDER BY page ROWS UNBOUNDED PRECEDING))
WINDOW w AS (PARTITION BY run_id ORDER BY page ROWS UNBOUNDED PRECEDING)
"""


def _runs(cap: str = "false") -> str:
    return f"""
WITH w AS ({_walk(cap)}),
     s AS (SELECT run_id, max(dataset) AS dataset,
                  max(page) FILTER (WHERE contiguous) AS last_page,
                  min(page) FILTER (WHERE contiguous AND ends) AS stop_at
           FROM w GROUP BY run_id),
     t AS (SELECT s.run_id, s.dataset, s.last_page, coalesce(s.stop_at, s.last_page) AS stop_page,
                  CASE WHEN s.stop_at IS NULL THEN 'data' ELSE w.outcome END AS outcome,
                  w.records_through, w.records
           FROM s LEFT JOIN w ON w.run_id = s.run_id AND w.page = coalesce(s.stop_at, s.last_page))
SELECT run_id, dataset,
       CASE WHEN last_page IS NULL THEN 'ok' WHEN outcome IN ('forbidden', 'invalid') THEN 'aborted'
            WHEN outcome = 'request_error' THEN 'partial' ELSE 'ok' END AS status,
       CAST(stop_page AS INTEGER) AS stop_page,
       CAST(CASE WHEN last_page IS NULL OR outcome IN ('forbidden', 'invalid') THEN 0
                 WHEN outcome = 'data' THEN stop_page + 1 ELSE stop_page END AS INTEGER) AS pages_kept,
       CAST(CASE WHEN last_page IS NULL OR outcome IN ('forbidden', 'invalid') THEN 0
                 WHEN outcome = 'data' THEN records_through ELSE records_through - records END AS BIGINT)
           AS records_kept
FROM t
"""


RUN_STATUS = _runs()

CAPPED_RUNS = f"SELECT run_id, status, pages_kept, records_kept FROM ({_runs('(page + 1) * page_length >= 5000')})"

KEPT_PAGE_PROGRESS = f"""
SELECT w.run_id, w.page, w.records, CAST(w.records_through AS BIGINT) AS collected, w.total
FROM ({_walk()}) w JOIN ({RUN_STATUS}) r USING (run_id)
WHERE r.status <> 'aborted' AND w.page < r.pages_kept
"""

EXPLODED_RECORDS = f"""
SELECT run_id, page, pos, {_HAS.format('period')} AS has_period, {_HAS.format('facility')} AS has_facility,
       {_HAS.format('outage')} AS has_outage
FROM ({RECORDS})
"""

# A JSON value as text: strings unquoted, numbers as written, null or absent NULL.
_TEXT = "(CASE WHEN json_type(rec) = 'OBJECT' THEN json_extract_string(rec, '$.\"{0}\"') END)"

FIXED_SCHEMA_RECORDS = f"""
SELECT run_id, page, pos, {_TEXT.format('period')} AS period, {_TEXT.format('facility')} AS facility,
       {_TEXT.format('facilityName')} AS facility_name, {_TEXT.format('generator')} AS generator,
       {_TEXT.format('outage')} AS outage, {_TEXT.format('outage-units')} AS outage_units
FROM ({RECORDS})
"""

RUN_RECORDS = f"""
SELECT f.run_id, f.page, f.pos, f.period, f.facility, f.facility_name, f.generator,
       {outage('f.outage')} AS outage, f.outage_units
FROM ({FIXED_SCHEMA_RECORDS}) f JOIN ({RUN_STATUS}) r USING (run_id)
WHERE r.status <> 'aborted' AND f.page < r.pages_kept
"""
