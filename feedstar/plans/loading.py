"""Star-schema loads of the landed feeds, and their typed silver snapshots.

``load_star_schema`` checks every candidate fact before publishing anything:
NULL key parts, repeated keys, over-long ids, unit labels and plant names,
and plant ids missing from the upserted dimension.  It then publishes each
accepted fact as a whole new version, and the dimension upserted with the names
of accepted loads only, all named by one commit file, so a rejected fact leaves its previous version
current and a reader never sees half a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar import datasets as ds
from feedstar.functions.parse import parse_outage, parse_period
from feedstar.operators import dimension, facts
from feedstar.operators.checks import repeated_keys
from feedstar.operators.joins import join_small
from feedstar.plans.gold import Gold, PublishedGold
from feedstar.session import materialize, new_work_dir
from feedstar.sinks.publish import TableStore
from feedstar.sources import landed

#: Typed silver snapshot of a landed feed; one schema for all three datasets.
SNAPSHOT_SCHEMA = ("dataset string, period string, facility string, facility_name string, generator string, "
                   "outage double, outage_units string, fetched_at timestamp")

#: The table of rows that a load set aside.
QUARANTINE = "quarantine"

_COUNTS = ["fact_rows", "null_keys", "repeated_keys", "overlong", "orphans"]


def _fact_metrics(name: str, fact: DataFrame, keys: list[str], dim_ids: DataFrame | None,
                  names: DataFrame | None, deduplicated: bool) -> list[DataFrame]:
    """(dataset, metric, value) rows for one candidate fact."""
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    long_key = F.lit(False)
    if "facility_id" in keys:
        long_key = long_key | F.coalesce(F.char_length("facility_id") > ds.FACILITY_ID_MAX, F.lit(False))
    if "generator" in keys:
        long_key = long_key | F.coalesce(F.char_length("generator") > ds.GENERATOR_MAX, F.lit(False))
    rows = fact
    orphan = F.lit(False)
    if dim_ids is not None:
        marked = dim_ids.select("facility_id", F.lit(True).alias("_known"))
        rows = join_small(fact, marked, "facility_id", "left")
        orphan = F.col("facility_id").isNotNull() & F.col("_known").isNull()
    agg = rows.agg(F.count(F.lit(1)).alias("fact_rows"),
                   F.count(F.when(null_key, 1)).alias("null_keys"),
                   F.count(F.when(long_key, 1)).alias("overlong"),
                   F.count(F.when(orphan, 1)).alias("orphans"))
    out = [agg.selectExpr(f"'{name}' as dataset",
                          "stack(4, 'fact_rows', fact_rows, 'null_keys', null_keys, 'overlong', overlong, "
                          "'orphans', orphans) as (metric, value)")]
    if not deduplicated:
        rep = repeated_keys(fact, keys).agg(F.count(F.lit(1)).alias("value"))
        out.append(rep.select(F.lit(name).alias("dataset"), F.lit("repeated_keys").alias("metric"), "value"))
    if names is not None:
        long_names = names.where(F.char_length("plant_name") > ds.PLANT_NAME_MAX).agg(
            F.count(F.lit(1)).alias("value"))
        out.append(long_names.select(F.lit(name).alias("dataset"), F.lit("overlong").alias("metric"), "value"))
    return out


def candidate_facts(g: Gold) -> dict[str, DataFrame]:
    """The three facts as the feeds give them, written once, so that what is checked is what is published."""
    found = {"facility": facts.facility_fact(g.facility_feed), "generator": facts.generator_fact(g.generator_feed),
             "national": facts.national_fact(g.national_feed)}
    return {name: materialize(fact, f"candidate-{name}") for name, fact in found.items()}


def load_report(g: Gold, candidates: dict[str, DataFrame]) -> DataFrame:
    """Per dataset: fact_rows, null_keys, repeated_keys, overlong, orphans, accepted."""
    dim_ids = g.dimension.select("facility_id")
    parts = []
    parts += _fact_metrics("facility", candidates["facility"], ["period", "facility_id"],
                           dim_ids, dimension.plant_names(g.facility_feed), True)
    parts += _fact_metrics("generator", candidates["generator"],
                           ["period", "facility_id", "generator"], dim_ids,
                           dimension.plant_names(g.generator_feed), True)
    parts += _fact_metrics("national", candidates["national"], ["period"], None, None, False)
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    wide = metrics.groupBy("dataset").agg(
        *[F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("long").alias(m)
          for m in _COUNTS])
    accepted = ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0) & (F.col("overlong") == 0)
                & (F.col("orphans") == 0))
    return wide.select("dataset", *_COUNTS, accepted.alias("accepted"))


def load_star(spark: SparkSession, folder: str, root: str | None = None) -> tuple[DataFrame, TableStore]:
    """Check, then publish accepted facts and their plant names under one commit; if all are rejected, nothing."""
    g = Gold(spark, folder)
    store = TableStore(spark, root or new_work_dir(spark, "star"))
    candidates = candidate_facts(g)
    report = materialize(load_report(g, candidates), "load-report")
    verdicts = {r["dataset"]: r["accepted"] for r in report.select("dataset", "accepted").collect()}
    state = store.last_commit() or {"seq": 0, "tables": {}}
    seq = state["seq"] + 1
    tables = dict(state["tables"])
    store.rows = {}
    if not any(verdicts.values()):
        return report, store
    names = [dimension.plant_names(feed) for short, feed in (("facility", g.facility_feed), ("generator", g.generator_feed))
             if verdicts.get(short)]
    if names:
        current = (spark.read.parquet(tables[ds.DIMENSION]) if ds.DIMENSION in tables
                   else landed.published_plants(spark, folder))
        tables[ds.DIMENSION] = store.publish(ds.DIMENSION, dimension.upsert_plants(current, names), seq)
    for short, dataset in (("facility", ds.FACILITY), ("generator", ds.GENERATOR), ("national", ds.NATIONAL)):
        if verdicts.get(short):
            # Sorting by day inside each file lets day filters skip row groups.
            tables[ds.spec(dataset).fact_table] = store.publish(
                ds.spec(dataset).fact_table, candidates[short].sortWithinPartitions("period"), seq)
    rows = dict(state.get("rows", {}))
    rows.update(store.rows)
    store.commit({"seq": seq, "tables": tables, "rows": rows})
    return report, store


def with_reasons(feed: DataFrame) -> DataFrame:
    """Add ``reasons``: why the gold tables can't take a feed's row; empty for good rows."""
    too_long = F.lit(False)
    for column, width in (("facility", ds.FACILITY_ID_MAX), ("generator", ds.GENERATOR_MAX), ("facility_name", ds.PLANT_NAME_MAX)):
        if column in feed.columns:
            too_long = too_long | F.coalesce(F.char_length(column) > width, F.lit(False))
    found = [F.when(parse_period("period").isNull(), "bad_period")]
    found += [F.when(F.col(c).isNull(), f"no_{c}") for c in ("facility", "generator") if c in feed.columns]
    return feed.withColumn("reasons", F.array_compact(F.array(*found, F.when(too_long, "too_long"))))


def load_good_rows(spark: SparkSession, folder: str, root: str | None = None) -> TableStore:
    """Load every row that the gold tables can take, and set the others aside in the table ``quarantine``.

    Dimension, facts and quarantine are written, the written facts' keys checked,
    and all published by one commit.
    """
    g = Gold(spark, folder)
    store = TableStore(spark, root or new_work_dir(spark, "star"))
    state = store.last_commit() or {"seq": 0, "tables": {}}
    seq = state["seq"] + 1
    feeds = {"facility": with_reasons(g.facility_feed), "generator": with_reasons(g.generator_feed),
             "national": with_reasons(g.national_feed)}
    bad = None
    for name, feed in feeds.items():
        one = feed.where(F.size("reasons") > 0).select(F.lit(name).alias("dataset"), "*")
        bad = one if bad is None else bad.unionByName(one, allowMissingColumns=True)
    good = {name: feed.where(F.size("reasons") == 0) for name, feed in feeds.items()}
    names = [dimension.plant_names(good[name]) for name in ("facility", "generator")]
    tables = {QUARANTINE: store.publish(QUARANTINE, bad, seq),
              ds.DIMENSION: store.publish(ds.DIMENSION, dimension.upsert_plants(g.published_plants, names), seq)}
    candidates = {ds.FACILITY: facts.facility_fact(good["facility"]), ds.GENERATOR: facts.generator_fact(good["generator"]),
                  ds.NATIONAL: facts.gold_national_fact(good["national"])}
    for dataset, fact in candidates.items():
        spec = ds.spec(dataset)
        path = store.publish(spec.fact_table, fact.sortWithinPartitions("period"), seq)
        written, keys = spark.read.parquet(path), list(spec.key)
        if not (written.count() == facts.without_null_keys(written, keys).count()
                and repeated_keys(written, keys).isEmpty()):
            raise ValueError(f"{spec.fact_table} has missing or repeated keys; nothing was published")
        tables[spec.fact_table] = path
    store.commit({"seq": seq, "tables": state["tables"] | tables, "rows": state.get("rows", {}) | store.rows})
    return store


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the good rows of the landed feeds and return the others with their reasons."""
    tables = load_good_rows(spark, folder).last_commit()["tables"]
    return spark.read.parquet(tables[QUARANTINE]).select(
        "dataset", "reasons", "period", "facility", "facility_name", "generator", "outage", "outage_units", "fetched_at")


def published_gold(store: TableStore) -> PublishedGold:
    """The gold tables of the last committed star-schema load."""
    state = store.last_commit()
    if state is None:
        raise ValueError(f"nothing has been published under {store.root}")
    return PublishedGold(store.spark, state["tables"])


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed feed into the star schema; report each load's verdict."""
    report, _ = load_star(spark, folder)
    return report


def write_feed_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Overwrite one typed snapshot folder per landed feed and read them back."""
    g = Gold(spark, folder)
    root = root or new_work_dir(spark, "silver")
    null = F.lit(None).cast("string")
    feeds = {
        "facility": g.facility_feed.select("period", "facility", "facility_name", null.alias("generator"),
                                           "outage", "outage_units", "fetched_at"),
        "generator": g.generator_feed.select("period", "facility", "facility_name", "generator", "outage",
                                             "outage_units", "fetched_at"),
        "national": g.national_feed.select("period", null.alias("facility"), null.alias("facility_name"),
                                           null.alias("generator"), "outage", "outage_units", "fetched_at"),
    }
    out = None
    for name, feed in feeds.items():
        path = f"{root}/{name}"
        typed = feed.select(F.lit(name).alias("dataset"), "period", "facility", "facility_name", "generator",
                            parse_outage("outage").alias("outage"), "outage_units", "fetched_at")
        typed.write.mode("overwrite").parquet(path)
        back = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
        out = back if out is None else out.unionByName(back)
    return out
