"""Saved page responses of refresh runs: one row per fetched page.

A refresh run asks the remote service for consecutive pages of one dataset.
Every response lands as a row (run, page, request, HTTP status, attempts,
fetch time, body).  This module turns that table into parsed pages:

* a page fetched twice counts once, the latest fetch winning;
* the body is parsed once, and its records stay VARIANT values (``data``), so
  absent and null keys, numbers and strings remain distinguishable;
* ``valid`` tells whether the body is JSON at all, ``records`` and ``total``
  give the page's record count and the advertised total.

Everything is a projection of the page row, so these columns cost no shuffle
beyond the one that removes repeated fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.operators.joins import join_small
from feedstar.session import materialize

#: A number in one of the record fields.  Inside a JSON string the quotes would be escaped, so it matches none.
NUMBER_FIELD = r'("(?:period|facility|facilityName|generator|outage|outage-units)"\s*:\s*)(-?[0-9][-+.0-9eE]*)'

#: Stands before a number that was turned into a string to keep its text.  Unicode never uses this code point.
NUMBER_MARK = "\uFFFF"

#: Message the service implies for a refused key when the body names none.
FORBIDDEN_MESSAGE = "Invalid API Key"

PAGE_COLUMNS = ["run_id", "dataset", "page", "page_offset", "page_length", "status", "attempts",
                "fetched_at", "body"]


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page): the fetch with the latest fetched_at.

    Ties between identical fetch times resolve to the greatest row, so the
    choice never depends on partitioning.  Only pages fetched more than once are
    shuffled and compared whole; all others pass as they are.
    """
    keys = ["run_id", "page"]
    repeated = materialize(pages.groupBy(*keys).count().where("count > 1").select(*keys), "repeated-pages")
    unnamed = F.col("run_id").isNull() | F.col("page").isNull()          # NULL keys match nothing in a join
    named = pages.where(~unnamed)
    again = join_small(named, repeated, keys, "left_semi").unionByName(pages.where(unnamed))
    rest = [c for c in pages.columns if c not in (*keys, "fetched_at")]
    best = again.groupBy(*keys).agg(F.max(F.struct("fetched_at", *rest)).alias("b")).select(*keys, "b.*")
    return join_small(named, repeated, keys, "left_anti").select(*pages.columns).unionByName(best)


def _total_as_long(text) -> F.Column:
    as_long = text.try_cast("long")
    via_double = text.try_cast("double").try_cast("long")
    return F.coalesce(as_long, via_double, F.lit(0)).cast("long")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read.  The optimizer would copy a plain projection into each of them."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Add valid, data (the records, as VARIANT), records, total and error_message.

    ``valid`` is true when the body is exactly one JSON value: text after it or
    single-quoted names make it invalid, and then it has no records.  Where a key
    is repeated, its last value counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JSON reader would turn 450.50 into 450.5; as a marked string, a number keeps its text.
    text = F.regexp_replace("body", NUMBER_FIELD, f'$1"{NUMBER_MARK}$2"')
    # Between brackets, text after the first value is an error or a second element.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    valid = F.coalesce(F.size("_values") == 1, F.lit(False))
    found = lambda path, kind: F.when(valid, F.try_variant_get(F.get("_values", F.lit(0)), path, kind))
    envelope = F.struct(
        valid.alias("valid"), found("$.response.data", "array<variant>").alias("data"),
        found("$.response.total", "string").alias("total"), found("$.error.message", "string").alias("message"))
    parsed = computed_once(computed_once(pages, "_values", values), "_envelope", envelope)
    return parsed.select(
        *[c for c in pages.columns if c != "body"], "_envelope.valid", "_envelope.data",
        F.when(F.col("_envelope.data").isNull(), 0).otherwise(F.size("_envelope.data")).cast("int").alias("records"),
        _total_as_long(F.col("_envelope.total")).alias("total"),
        F.coalesce("_envelope.message", F.when(F.col("status") == 403, F.lit(FORBIDDEN_MESSAGE))).alias("error_message"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Deduplicated, parsed pages (no body column)."""
    return parse_envelopes(latest_fetches(pages.select(*PAGE_COLUMNS)))
