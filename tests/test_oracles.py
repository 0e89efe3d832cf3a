"""Each job against an independent DuckDB statement of what it returns.

Runs on the smallest scale and on the odd copy (NULLs, repeats, repeated keys).
"""

import pytest

from feedstar.oracles import duckdb_rows
from feedstar.plans import (
    loading,
    loading_sql,
    pages,
    pages_sql,
    refresh,
    refresh_sql,
    service,
    service_sql,
    star,
    star_sql,
)
from helpers import diff, same_rows

CASES = [
    (star.build_plant_dimension, star_sql.PLANT_NAMES_OF_FACILITY_FEED),
    (star.upsert_plant_dimension, star_sql.UPSERTED_PLANTS),
    (star.plant_upsert_changes, star_sql.PLANT_UPSERT_CHANGES),
    (star.build_facility_fact, star_sql.FACILITY_FACT),
    (star.build_generator_fact, star_sql.GENERATOR_FACT),
    (star.build_generator_fact_on_plant_day, star_sql.GENERATOR_FACT_ONE_UNIT_PER_PLANT_DAY),
    (star.build_national_fact, star_sql.NATIONAL_FACT),
    (star.find_repeated_fact_keys, star_sql.REPEATED_FACT_KEYS),
    (star.find_repeated_feed_keys, star_sql.REPEATED_FEED_KEYS),
    (star.find_null_fact_keys, star_sql.NULL_FACT_KEY_COUNTS),
    (star.find_orphan_fact_rows, star_sql.ORPHAN_FACT_ROWS),
    (star.find_overlong_values, star_sql.OVERLONG_VALUES),
    (star.unparsable_value_counts, star_sql.UNPARSABLE_VALUES),
    (star.data_quality_report, star_sql.DATA_QUALITY_REPORT),
    (service.validate_data_requests, service_sql.REQUEST_VERDICTS),
    (service.query_facility_outages, service_sql.LATEST_FACILITY_PAGE),
    (service.query_generator_outages, service_sql.LATEST_GENERATOR_PAGE),
    (service.query_national_outages, service_sql.LATEST_NATIONAL_PAGE),
    (service.query_dimension_page, service_sql.FIRST_PLANTS_BY_ID),
    (service.facility_list, service_sql.PLANTS_BY_NAME),
    (service.latest_day_outages, service_sql.LATEST_DAY_OUTAGES),
    (service.hot_plant_outage_history, service_sql.PLANT_46_HISTORY),
    (service.answer_data_requests, service_sql.ANSWERED_REQUESTS),
    (service.format_outage_report, service_sql.GENERATOR_REPORT),
    (service.encode_query_rows_json, service_sql.OPENING_PAGE_JSON),
    (pages.unwrap_page_envelopes, pages_sql.PAGE_ENVELOPES),
    (pages.plan_page_requests, pages_sql.REQUEST_PLAN),
    (pages.sample_page_records, pages_sql.SAMPLE_POSITIONS),
    (pages.validate_page_keys, pages_sql.PAGE_KEY_CHECKS),
    (pages.run_status, pages_sql.RUN_STATUS),
    (pages.page_progress_summary, pages_sql.KEPT_PAGE_PROGRESS),
    (pages.extract_with_record_cap, pages_sql.CAPPED_RUNS),
    (pages.explode_page_records, pages_sql.EXPLODED_RECORDS),
    (pages.parse_records_fixed_schema, pages_sql.FIXED_SCHEMA_RECORDS),
    (pages.classify_page_failures, pages_sql.PAGE_OUTCOME_COUNTS),
    (pages.extract_run_records, pages_sql.RUN_RECORDS),
    (refresh.refresh_facility_outages, refresh_sql.PUBLISHED_FACILITY_FACT),
    (refresh.refresh_generator_outages, refresh_sql.PUBLISHED_GENERATOR_FACT),
    (refresh.refresh_national_outages, refresh_sql.PUBLISHED_NATIONAL_FACT),
    (refresh.refresh_plant_dimension, refresh_sql.REFRESHED_PLANTS),
    (refresh.refresh_run_log, refresh_sql.RUN_LOG),
    (refresh.resume_interrupted_refresh, refresh_sql.REFRESHED_PLANTS),
    (refresh.write_silver_snapshots, refresh_sql.LATEST_GATED_SNAPSHOTS),
    (refresh.refresh_every_dataset, refresh_sql.REFRESH_OUTCOMES),
    (loading.load_star_schema, loading_sql.LOAD_REPORT),
    (loading.write_feed_snapshot, loading_sql.FEED_SNAPSHOTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder).collect()
    want = duckdb_rows(sql, folder)
    assert same_rows(got, want), diff(got, want)
