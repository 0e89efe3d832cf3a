"""Strict text parsing and display formatting as built-in Spark expressions.

Feeds deliver every value as text.  A day is accepted only when it is spelled
exactly ``yyyy-MM-dd`` and names a real date, and a megawatt figure only when
it is a plain decimal or exponent number (surrounding whitespace allowed) or
``NaN``.  Anything else becomes NULL rather than failing the job, so bad rows
surface in the quality checks instead of aborting a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with ASCII digits only; the date itself is checked by try_to_date.
_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Decimal or exponent notation, optional sign, optional surrounding whitespace.
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NAN_PATTERN = r"^\s*NaN\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(c) -> Column:
    """Text to DATE when it is exactly yyyy-MM-dd and a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd")).cast("date")


def parse_outage(c) -> Column:
    """Text to DOUBLE for plain decimal/exponent numbers and NaN, else NULL."""
    c = _col(c)
    ok = c.rlike(_NUMBER_PATTERN) | c.rlike(_NAN_PATTERN)
    # The cast itself ignores surrounding whitespace.
    return F.when(ok, c.try_cast("double")).cast("double")


def display_label(c) -> Column:
    """The text shown for a name: 'N/A' when it is NULL or empty."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("N/A"))


def grouped_megawatts(c) -> Column:
    """A megawatt figure rounded half up to 3 decimals with thousands commas.

    '1,234.5', '0', '-5'; NaN gives 'NaN' and NULL stays NULL.
    """
    c = _col(c)
    rounded = F.round(c, 3)
    text = F.call_function("format_number", rounded, F.lit("#,##0.###"))
    # A value that rounds to zero from below would print as '-0'.
    text = F.when(rounded == 0, F.lit("0")).otherwise(text)
    return F.when(F.isnan(c), F.lit("NaN")).otherwise(text)


def row_json(*cols: str) -> Column:
    """A JSON object of the named columns, writing NULL fields explicitly; NaN, which JSON lacks, is null too."""
    values = [F.when(~F.col(c).cast("string").eqNullSafe("NaN") | ~F.typeof(F.col(c)).isin("double", "float"),
                     F.col(c)).alias(c) for c in cols]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
