"""Column expressions shared by every job; all run inside the JVM."""

from feedstar.functions.parse import (
    display_label,
    grouped_megawatts,
    parse_outage,
    parse_period,
    row_json,
)

__all__ = ["display_label", "grouped_megawatts", "parse_outage", "parse_period", "row_json"]
