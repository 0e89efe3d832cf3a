"""Job names on the command line resolve to plan functions."""

import pytest

from feedstar.__main__ import resolve
from feedstar.plans import service


def test_resolves_a_plan_function():
    assert resolve("service.query_facility_outages") is service.query_facility_outages


@pytest.mark.parametrize("name", ["query_facility_outages", "service.no_such_job"])
def test_rejects_unknown_jobs(name):
    with pytest.raises(SystemExit):
        resolve(name)
