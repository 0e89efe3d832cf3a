"""Jobs over the landed feeds: candidate facts, the dimension and their checks.

Each public function takes a SparkSession and the folder holding the landed
tables (``facility_feed``, ``generator_feed``, ``national_feed``,
``published_plants``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions.parse import parse_outage, parse_period
from feedstar.operators import checks, dimension, facts
from feedstar.operators.dealing import deal
from feedstar.plans.gold import Gold



# --- dimension -------------------------------------------------------------

def build_plant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Plant rows the facility feed carries: the greatest name per plant id."""
    return dimension.plant_names(Gold(spark, folder).facility_feed)


def upsert_plant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """published_plants upserted with the facility feed's names, then the generator feed's.

    The new dimension is written to a new folder and read back from there.
    """
    return Gold(spark, folder).dimension


def plant_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every plant of the upserted dimension marked kept, updated or inserted."""
    g = Gold(spark, folder)
    return dimension.upsert_plants(
        g.published_plants,
        [dimension.plant_names(g.facility_feed), dimension.plant_names(g.generator_feed)],
        with_change=True)


# --- candidate facts ---------------------------------------------------------

def build_facility_fact(spark: SparkSession, folder: str) -> DataFrame:
    return facts.facility_fact(Gold(spark, folder).facility_feed)


def build_generator_fact(spark: SparkSession, folder: str) -> DataFrame:
    return facts.generator_fact(Gold(spark, folder).generator_feed)


def build_generator_fact_on_plant_day(spark: SparkSession, folder: str) -> DataFrame:
    """The generator fact on a (period, facility_id) key: one unit per plant and day."""
    return facts.generator_fact_one_unit(Gold(spark, folder).generator_feed)


def build_national_fact(spark: SparkSession, folder: str) -> DataFrame:
    return facts.national_fact(Gold(spark, folder).national_feed)


def _unified(df: DataFrame, dataset: str, extra: list = ()) -> DataFrame:
    cols = {c: F.col(c) for c in df.columns}
    null_text = F.lit(None).cast("string")
    return df.select(
        F.lit(dataset).alias("dataset"),
        F.col("period"),
        cols.get("facility_id", null_text).alias("facility_id"),
        cols.get("generator", null_text).alias("generator"),
        *extra)


# --- checks ----------------------------------------------------------------

def find_repeated_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary keys occurring more than once in each candidate fact.

    Each fact is checked on its own key; after deduplication only the
    national fact, which is loaded as it comes, can repeat a key.
    """
    g = Gold(spark, folder)
    fac = checks.repeated_keys(facts.facility_fact(g.facility_feed), ["period", "facility_id"])
    gen = checks.repeated_keys(facts.generator_fact(g.generator_feed),
                               ["period", "facility_id", "generator"])
    nat = checks.repeated_keys(facts.national_fact(g.national_feed), ["period"])
    return (_unified(fac, "facility", [F.col("copies")])
            .unionByName(_unified(gen, "generator", [F.col("copies")]))
            .unionByName(_unified(nat, "national", [F.col("copies")])))


def _feed_repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    return (deal(df, keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("outage").alias("distinct_outages"))
            .where(F.col("copies") > 1))


def _keyed_feed(feed: DataFrame, with_generator: bool) -> DataFrame:
    cols = [parse_period("period").alias("period"), F.col("facility").alias("facility_id")]
    if with_generator:
        cols.append(F.col("generator"))
    return feed.select(*cols, "outage")


def find_repeated_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys repeated in the landed feeds, with how many outage texts they carry."""
    g = Gold(spark, folder)
    fac = _feed_repeats(_keyed_feed(g.facility_feed, False), ["period", "facility_id"])
    gen = _feed_repeats(_keyed_feed(g.generator_feed, True), ["period", "facility_id", "generator"])
    extra = [F.col("copies"), F.col("distinct_outages")]
    return _unified(fac, "facility", extra).unionByName(_unified(gen, "generator", extra))


def find_null_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows per key column whose fact key part would be NULL, and 'any'."""
    g = Gold(spark, folder)
    out = []
    for name, feed, keys, gen in [("facility", g.facility_feed, ["period", "facility"], False),
                                  ("generator", g.generator_feed, ["period", "facility", "generator"], True),
                                  ("national", g.national_feed, ["period"], False)]:
        typed = feed.select(parse_period("period").alias("period"),
                            *[F.col(k) for k in keys if k != "period"])
        out.append(checks.null_key_counts(typed, keys).select(F.lit(name).alias("dataset"), "*"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def find_orphan_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate fact rows whose plant id is missing from published_plants."""
    g = Gold(spark, folder)
    fac = checks.orphan_rows(facts.facility_fact(g.facility_feed), g.published_plants)
    gen = checks.orphan_rows(facts.generator_fact(g.generator_feed), g.published_plants)
    return _unified(fac, "facility").unionByName(_unified(gen, "generator"))


def find_overlong_values(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their gold column allows, with their row counts."""
    g = Gold(spark, folder)
    return (checks.overlong_values(g.facility_feed, "facility_feed", checks.WIDTHS["facility_feed"])
            .unionByName(checks.overlong_values(g.generator_feed, "generator_feed",
                                                checks.WIDTHS["generator_feed"]))
            .unionByName(checks.overlong_values(g.published_plants, "published_plants",
                                                checks.WIDTHS["published_plants"])))


def unparsable_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct period/outage texts that fail to parse, with their frequency."""
    g = Gold(spark, folder)
    return (checks.unparsable_values(g.facility_feed, "facility")
            .unionByName(checks.unparsable_values(g.generator_feed, "generator"))
            .unionByName(checks.unparsable_values(g.national_feed, "national")))


def _feed_profile(feed: DataFrame, dataset: str, keys: list[str], widths) -> DataFrame:
    """One row of counts for a feed; every figure is a map-side-combined aggregate."""
    period = parse_period("period")
    any_null = period.isNull()
    for k in keys:
        if k != "period":
            any_null = any_null | F.col(k).isNull()
    flags = feed.select(
        (F.col("period").isNotNull() & period.isNull()).alias("bad_period"),
        any_null.alias("null_key"),
        (F.col("outage").isNotNull() & parse_outage("outage").isNull()).alias("bad_outage"),
        (checks.overlong_row_flag(widths) if widths else F.lit(False)).alias("overlong"))
    return flags.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("bad_period"), 1)).alias("bad_period"),
        F.count(F.when(F.col("null_key"), 1)).alias("null_key_rows"),
        F.count(F.when(F.col("bad_outage"), 1)).alias("bad_outage"),
        F.count(F.when(F.col("overlong"), 1)).alias("overlong"),
    ).select(F.lit(dataset).alias("dataset"), "*")


def _metric(df: DataFrame, dataset: str, metric: str) -> DataFrame:
    """(dataset, metric, value) holding the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(dataset).alias("dataset"), F.lit(metric).alias("metric"), "value")


_REPORT_COLUMNS = ["rows", "exact_repeats", "bad_period", "null_key_rows", "bad_outage",
                   "repeated_keys", "orphans", "overlong"]


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed feed: rows, exact repeats, bad dates, NULL keys, bad figures,
    repeated keys, orphans and over-long rows.

    Every figure is a global aggregate emitted as a (dataset, metric, value)
    row; one small pivot lays them out per dataset.
    """
    g = Gold(spark, folder)
    specs = [
        ("facility", g.facility_feed, ["period", "facility"], checks.WIDTHS["facility_feed"],
         ["period", "facility_id"], False),
        ("generator", g.generator_feed, ["period", "facility", "generator"], checks.WIDTHS["generator_feed"],
         ["period", "facility_id", "generator"], True),
        ("national", g.national_feed, ["period"], [], ["period"], None),
    ]
    parts = []
    for name, feed, keys, widths, fact_keys, gen in specs:
        prof = _feed_profile(feed, name, keys, widths)
        parts.append(prof.selectExpr(
            "dataset",
            "stack(5, 'rows', rows, 'bad_period', bad_period, 'null_key_rows', null_key_rows, "
            "'bad_outage', bad_outage, 'overlong', overlong) as (metric, value)"))
        parts.append(_metric(deal(feed, feed.columns).distinct(), name, "distinct_rows"))
        if gen is None:
            keyed = feed.select(parse_period("period").alias("period"))
            parts.append(_metric(checks.repeated_keys(keyed, ["period"]), name, "repeated_keys"))
        else:
            parts.append(_metric(_feed_repeats(_keyed_feed(feed, gen), fact_keys), name, "repeated_keys"))
            fact = facts.generator_fact(feed) if gen else facts.facility_fact(feed)
            parts.append(_metric(checks.orphan_rows(fact, g.published_plants), name, "orphans"))
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)

    def pick(m):
        return F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("long")

    wide = metrics.groupBy("dataset").agg(
        *[pick(m).alias(m) for m in ["rows", "distinct_rows", "bad_period", "null_key_rows",
                                     "bad_outage", "repeated_keys", "orphans", "overlong"]])
    return wide.select("dataset", "rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                       *_REPORT_COLUMNS[2:])
