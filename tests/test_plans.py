"""Every job's plan stays in the JVM: no Python UDF runs per row."""

import pytest

from feedstar.plans import pages, service, star

JOBS = [star.build_generator_fact, star.data_quality_report, star.find_repeated_feed_keys,
        service.query_generator_outages, service.format_outage_report, service.encode_query_rows_json,
        pages.sample_page_records, pages.validate_page_keys, pages.run_status, pages.extract_run_records]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_in_plan(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in plan, marker


def test_feed_aggregation_is_combined_before_the_shuffle(spark, small):
    plan = star.build_generator_fact(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2 and "partial_max" in plan


def _cutoff_runs(spark, folder):
    from feedstar.operators.runs import judge_pages, run_cutoffs
    from feedstar.sources.landed import feed_pages
    from feedstar.sources.pages import parsed_pages

    return run_cutoffs(judge_pages(parsed_pages(feed_pages(spark, folder))))[0]


@pytest.mark.parametrize("job", [_cutoff_runs, star.build_facility_fact, star.upsert_plant_dimension],
                         ids=["run_cutoffs", "build_facility_fact", "upsert"])
def test_no_row_level_single_partition_exchange(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    if job is _cutoff_runs:
        assert "Window" in plan
