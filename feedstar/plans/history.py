"""Reports over whole series of outages: episodes, gaps, summaries, past versions.

All jobs start from facts with one row per key, so a series (a plant, a unit or
the nation) holds at most one row per calendar day.  Windows run within one
series, which bounds them by the calendar however many records a plant sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedstar import datasets as ds
from feedstar.functions.parse import parse_outage, parse_period
from feedstar.operators import facts
from feedstar.operators.dealing import deal
from feedstar.operators.joins import join_small
from feedstar.plans.gold import Gold
from feedstar.session import materialize, new_work_dir
from feedstar.sinks.monthly import month_of, read_by_month, write_by_month

SERIES = ["dataset", "facility_id", "generator"]
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: Values that a level of a quantile sketch holds.  This size keeps ranks within a fifth of a percent.
SKETCH_SIZE = 2_000


def _number(outage: str = "outage"):
    """The outage, with NaN as NULL."""
    return F.when(~F.isnan(outage), F.col(outage))


def _series(df: DataFrame, dataset: str, *columns: str) -> DataFrame:
    """``columns`` of one dataset's rows behind its name and keys (NULL where it has none)."""
    keys = [F.col(k) if k in df.columns else F.lit(None).cast("string").alias(k) for k in SERIES[1:]]
    return df.select(F.lit(dataset).alias("dataset"), *keys, *columns)


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's outages: longest stretches of consecutive days with a figure above 0."""
    gold = Gold(spark, folder)
    unit = ["facility_id", "generator"]
    out = deal(gold.generator_fact().where(_number() > 0), unit, gold.feed_rows)
    # Consecutive days keep the same distance to their row number.
    stretch = F.date_sub("period", F.row_number().over(Window.partitionBy(*unit).orderBy("period")))
    episodes = out.withColumn("_stretch", stretch).groupBy(*unit, "_stretch").agg(
        F.min("period").alias("first_day"), F.max("period").alias("last_day"),
        F.count("*").cast("int").alias("days"), F.max("outage").alias("peak_outage"),
        F.sum("outage").alias("total_outage"))
    return gold.with_names(episodes).select(*unit, "first_day", "last_day", "days", "peak_outage", "total_outage",
                                            "plant_name")


def find_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days without a row, from a series' first day to the last day of its fact."""
    gold = Gold(spark, folder)
    days = (_series(gold.facility_fact(), "facility", "period")
            .unionByName(_series(gold.generator_fact(), "generator", "period"))
            .unionByName(_series(gold.national_fact(), "national", "period")))
    last = days.groupBy("dataset").agg(F.max("period").alias("_last"))   # three rows
    following = F.lead("period").over(Window.partitionBy(*SERIES).orderBy("period"))
    gaps = (deal(days, SERIES, gold.feed_rows).withColumn("_next", following)
            .where(F.col("_next").isNull() | (F.datediff("_next", "period") > 1))
            .join(F.broadcast(last), "dataset")
            .select(*SERIES, F.date_add("period", 1).alias("first_missing"),
                    F.coalesce(F.date_sub("_next", 1), "_last").alias("last_missing")))
    length = F.datediff("last_missing", "first_missing") + 1
    return gaps.withColumn("days", length).where("days > 0")


def plant_outage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Days out, total, average and peak outage per plant and month, and per plant and year (month NULL)."""
    gold = Gold(spark, folder)
    outage = F.col("outage")
    # The greatest outage, then the earliest day.
    peak = F.max(F.when(outage.isNotNull(), F.struct(outage, (-F.unix_date("period")).alias("day"))))
    months = (gold.facility_fact().withColumn("outage", _number())
              .groupBy("facility_id", F.year("period").alias("year"), F.month("period").alias("month"))
              .agg(F.count("*").alias("days"), F.count("outage").alias("known_days"),
                   F.count(F.when(outage > 0, 1)).alias("outage_days"), F.sum("outage").alias("total_outage"),
                   peak.alias("peak")))
    both = (months.withColumn("month", F.explode(F.array("month", F.lit(None).cast("int"))))
            .groupBy("facility_id", "year", "month")
            .agg(*[F.sum(c).alias(c) for c in ("days", "known_days", "outage_days", "total_outage")],
                 F.max("peak").alias("peak")))
    return gold.with_names(both).select(
        "facility_id", "year", "month", "plant_name", "days", "known_days", "outage_days", "total_outage",
        F.try_divide("total_outage", "known_days").alias("mean_outage"), F.col("peak.outage").alias("peak_outage"),
        F.date_from_unix_date(-F.col("peak.day")).alias("peak_day"))


def plant_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which name each plant carried from which day to which; a change of case alone is no new name."""
    gold = Gold(spark, folder)
    name = F.trim("facility_name")
    feeds = [f.select(F.col("facility").alias("facility_id"), parse_period("period").alias("period"),
                      name.alias("plant_name")) for f in (gold.facility_feed, gold.generator_feed)]
    named = (feeds[0].unionByName(feeds[1])
             .where(F.col("period").isNotNull() & F.col("facility_id").isNotNull()
                    & F.char_length("plant_name").between(1, ds.PLANT_NAME_MAX)))
    days = (deal(named, ["facility_id", "period"], gold.feed_rows)
            .groupBy("facility_id", "period").agg(F.max("plant_name").alias("plant_name")))
    days = deal(days, ["facility_id"], gold.feed_rows)
    in_order = Window.partitionBy("facility_id").orderBy("period")
    changed = ~F.lower("plant_name").eqNullSafe(F.lag(F.lower("plant_name")).over(in_order))
    versions = (days.withColumn("_changed", changed.cast("int"))
                .withColumn("version", F.sum("_changed").over(in_order).cast("int"))
                .groupBy("facility_id", "version")
                .agg(F.min("period").alias("valid_from"), F.max("plant_name").alias("plant_name")))
    following = F.lead("valid_from").over(Window.partitionBy("facility_id").orderBy("version"))
    return versions.select("facility_id", "version", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                           "plant_name")


def outages_with_names_of_their_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every plant and unit outage with the name the plant carried on that day, and its current one.

    Names and outages meet in one table in the order of their days, where the last
    name before an outage is the one of its time; no range join is needed.
    """
    gold = Gold(spark, folder)
    outages = (_series(gold.facility_fact(), "facility", "period", "outage")
               .unionByName(_series(gold.generator_fact(), "generator", "period", "outage")))
    names = plant_name_history(spark, folder).select("facility_id", F.col("valid_from").alias("period"),
                                                     F.col("plant_name").alias("_name"))
    # A name holds from the day it begins, so it sorts before that day's outages.
    so_far = (Window.partitionBy("facility_id").orderBy("period", F.col("dataset").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, 0))
    dated = (deal(outages.unionByName(names, allowMissingColumns=True), ["facility_id"], gold.feed_rows)
             .withColumn("name_then", F.last("_name", ignorenulls=True).over(so_far)).where("dataset is not null"))
    return join_small(dated, gold.dimension, "facility_id", "left").select(
        "dataset", "period", "facility_id", "generator", "outage", "name_then", F.col("plant_name").alias("name_now"))


def monthly_sketches(fact: DataFrame) -> DataFrame:
    """One mergeable summary of the known outages per plant and month: their number and a quantile sketch."""
    return (fact.withColumn("outage", _number()).where("outage is not null")
            .groupBy("facility_id", F.year("period").alias("year"), F.month("period").alias("month"))
            .agg(F.count("*").alias("days"), F.kll_sketch_agg_double("outage", SKETCH_SIZE).alias("sketch")))


def yearly_percentiles(months: DataFrame) -> DataFrame:
    """Percentiles per plant and year, and over all plants (facility_id NULL), from monthly summaries alone."""
    merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    every = (months.withColumn("facility_id", F.explode(F.array("facility_id", F.lit(None).cast("string"))))
             .groupBy("facility_id", "year").agg(F.sum("days").alias("days"), merged))
    return every.select("facility_id", "year", "days", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()])


def outage_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """The spread of daily outages per plant and year, and over all plants, from saved monthly sketches."""
    return yearly_percentiles(materialize(monthly_sketches(Gold(spark, folder).facility_fact()), "monthly-sketches"))


def reconcile_outage_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Each plant's reported figure beside the sum of its units, and the nation's beside the sum of all plants.

    Reported and summed figures of a level meet in one aggregate, so days or plants
    that only one side knows stay.
    """
    gold = Gold(spark, folder)
    plants, units, nation = (f.withColumn("outage", _number()) for f in
                             (gold.facility_fact(), gold.generator_fact(), gold.national_fact()))

    def side(df: DataFrame, level: str, reported: bool) -> DataFrame:
        plant = F.col("facility_id") if level == "plant" else F.lit(None).cast("string")
        outage, none = F.col("outage"), F.lit(None).cast("double")
        return df.select(F.lit(level).alias("level"), "period", plant.alias("facility_id"),
                         (outage if reported else none).alias("reported"), (none if reported else outage).alias("part"))

    def compared(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("level", "period", "facility_id")
                .agg(F.max("reported").alias("reported"), F.sum("part").alias("summed"), F.count("part").alias("parts"))
                .withColumn("difference", F.round(F.col("reported") - F.col("summed"), 3)))

    by_plant = side(plants, "plant", True).unionByName(side(units, "plant", False))
    by_day = side(nation, "national", True).unionByName(side(plants, "national", False))
    return compared(deal(by_plant, ["period", "facility_id"], gold.feed_rows)).unionByName(compared(by_day))


def national_peak_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Which plants were out on each year's worst day for the nation, and their shares of what was out."""
    gold = Gold(spark, folder)
    year = F.year("period").alias("year")
    # The greatest outage, then the earliest day; one row per year.
    worst = F.max(F.struct("outage", (-F.unix_date("period")).alias("day")))
    peaks = (gold.national_fact().withColumn("outage", _number()).where("outage is not null").groupBy(year)
             .agg(worst.alias("peak")).select("year", F.date_from_unix_date(-F.col("peak.day")).alias("peak_day"),
                                              F.col("peak.outage").alias("national_outage")))
    out = (gold.facility_fact().where(_number() > 0)
           .join(F.broadcast(peaks), F.col("period") == F.col("peak_day")))
    of_year = Window.partitionBy("year")
    ranked = (out.withColumn("share", F.col("outage") / F.sum("outage").over(of_year))
              .withColumn("rank_no", F.row_number().over(of_year.orderBy(F.desc("outage"), "facility_id"))))
    return join_small(ranked, gold.dimension, "facility_id", "left").select(
        "year", "facility_id", "peak_day", "national_outage", "plant_name", "outage", "share", "rank_no")


def worst_month_outages(generator_fact: DataFrame, national_fact: DataFrame) -> DataFrame:
    """The units that were out in each year's worst month for the nation; ``generator_fact`` is stored by month."""
    months = (national_fact.withColumn("outage", _number()).where("outage is not null")
              .groupBy(month_of().alias("month")).agg(F.avg("outage").alias("national_mean")))
    year = F.floor(F.col("month") / 100).cast("int")
    # The greatest average, then the earliest month; one row per year.
    ranked = months.withColumn("_rank", F.row_number().over(
        Window.partitionBy(year).orderBy(F.desc("national_mean"), "month")))
    worst = F.broadcast(ranked.where("_rank = 1").drop("_rank"))
    return (generator_fact.where(_number() > 0).join(worst, "month")
            .groupBy("month", "facility_id", "generator")
            .agg(F.first("national_mean").alias("national_mean"), F.count("*").cast("int").alias("days_out"),
                 F.avg("outage").alias("mean_outage"), F.max("outage").alias("peak_outage")))


def worst_month_units(spark: SparkSession, folder: str) -> DataFrame:
    """Which units were out in each year's worst month for the nation, from a fact that is stored by month."""
    gold = Gold(spark, folder)
    fact, path = gold.generator_fact(), new_work_dir(spark, "generator-fact-by-month")
    write_by_month(fact, path)
    units = worst_month_outages(read_by_month(spark, path, fact.schema), gold.national_fact())
    return join_small(units, gold.dimension, "facility_id", "left").select(
        "month", "facility_id", "generator", "plant_name", "national_mean", "days_out", "mean_outage", "peak_outage")


def national_seasonal_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's national outage beside the range of the same day in the five years before."""
    fact = materialize(Gold(spark, folder).national_fact().withColumn("outage", _number()), "national-days")
    # A 29 February is compared with the 28th where a year has no 29th.
    earlier = F.explode(F.array(*[F.add_months("period", -12 * n) for n in range(1, 6)]))
    past = fact.select(F.col("period").alias("_day"), F.col("outage").alias("_outage"))
    ranges = (fact.withColumn("_day", earlier).join(past, "_day", "left").groupBy("period")
              .agg(F.max("outage").alias("outage"), F.count("_outage").cast("int").alias("years"),
                   F.min("_outage").alias("low"), F.max("_outage").alias("high"), F.avg("_outage").alias("mean")))
    position = (F.when(F.col("outage").isNull() | (F.col("years") == 0), None)
                .when(F.col("outage") > F.col("high"), "above").when(F.col("outage") < F.col("low"), "below")
                .otherwise("within"))
    return ranges.withColumn("position", position)


def outage_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every figure, with the fetch that brought it and the one that replaced it."""
    gold = Gold(spark, folder)
    key = [*SERIES, "period"]
    fetched = None
    for name, feed, columns in [("facility", gold.facility_feed, ["facility"]),
                                ("generator", gold.generator_feed, ["facility", "generator"]),
                                ("national", gold.national_feed, [])]:
        typed = feed.select(parse_period("period").alias("period"), "fetched_at", parse_outage("outage").alias("outage"),
                            *[F.col(c).alias("facility_id" if c == "facility" else c) for c in columns])
        known = facts.without_null_keys(typed, [c for c in typed.columns if c not in ("fetched_at", "outage")])
        one = _series(known, name, "period", "fetched_at", "outage")
        fetched = one if fetched is None else fetched.unionByName(one)
    figures = deal(fetched, key, gold.feed_rows).groupBy(*key, "fetched_at").agg(F.max("outage").alias("outage"))
    in_time = Window.partitionBy(*key).orderBy("fetched_at")
    changes = (figures.withColumn("_first", F.row_number().over(in_time) == 1)
               .withColumn("_before", F.lag("outage").over(in_time))
               .where(F.col("_first") | ~F.col("outage").eqNullSafe(F.col("_before"))))
    return changes.select(
        "dataset", "period", "facility_id", "generator", F.row_number().over(in_time).alias("version"),
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "outage")
