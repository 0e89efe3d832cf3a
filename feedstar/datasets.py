"""The three outage datasets and the gold tables they load.

The remote service names its datasets by these strings; a run refreshes one of
them.  Gold column limits are the widths of the relational star schema the
loads target (ids 50, plant names 255, generator labels 100 characters).
"""

from __future__ import annotations

from dataclasses import dataclass

FACILITY = "facility-nuclear-outages"
GENERATOR = "generator-nuclear-outages"
NATIONAL = "us-nuclear-outages"
DIMENSION = "dim_facilities"

#: Gold column widths, in characters (Unicode code points).
FACILITY_ID_MAX = 50
PLANT_NAME_MAX = 255
GENERATOR_MAX = 100

#: The "All Facilities" choice of the plant picker; as a filter it means none.
ALL_FACILITIES = FACILITY

#: Default and largest page size of the query service.
DEFAULT_LIMIT = 100
MAX_LIMIT = 1000


@dataclass(frozen=True)
class DatasetSpec:
    """What a dataset's feed must carry and how its fact is keyed."""

    name: str
    short: str
    fact_table: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    has_dimension: bool
    deduplicate: bool


SPECS = {
    FACILITY: DatasetSpec(
        FACILITY, "facility", "fact_facility_outages",
        ("period", "facility_id"), ("period", "outage", "facility"), True, True),
    GENERATOR: DatasetSpec(
        GENERATOR, "generator", "fact_generator_outages",
        ("period", "facility_id", "generator"), ("period", "outage", "facility"), True, True),
    NATIONAL: DatasetSpec(
        NATIONAL, "national", "fact_us_outages",
        ("period",), ("period", "outage"), False, False),
}


def spec(name: str) -> DatasetSpec:
    """Return the spec of a dataset name, rejecting unknown names."""
    try:
        return SPECS[name]
    except KeyError:
        raise ValueError(f"unknown dataset: {name!r}") from None
