"""Refresh runs replayed end to end: extract, gate, silver, gold.

A refresh run fetched pages of one dataset.  Replaying the saved runs applies
them in order of their first fetch (then run id):

* the cutoff of a sequential fetch decides each run's kept records and status
  (``PageSet``);
* a run that ended ``ok`` with at least one record passes the gate and gets a
  silver snapshot;
* its load is checked: after deduplication no key part may be NULL, the
  national load may not repeat a day, ids may not exceed 50 characters, names
  255 and generator labels 100;
* an accepted run upserts the plant dimension (facility and generator runs),
  then replaces its dataset's fact whole; a rejected run changes nothing.

Runs can land at any time and in any order.  ``run`` judges the runs whose pages
are new and saves their records, plant names and verdicts.  A run whose pages
arrive late is judged again, and only its newest verdict holds.  Names and facts
are then derived from the runs that are accepted now, so a run that turns out
aborted leaves no trace, and merging twice changes nothing.  A stop before the
commit leaves the previous tables current.

With ``lasting`` the runs of a dataset are merged instead of replacing each other:
every key keeps the figure of the last accepted run that holds it.

A run that a request error cut short is left out by default.  With
``allow_partial`` it counts like an ``ok`` run, and what it fetched replaces the
whole fact.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar import datasets as ds
from feedstar.functions.parse import parse_period
from feedstar.operators import runs as R
from feedstar.operators.joins import join_small
from feedstar.operators.ordering import number_rows
from feedstar.plans.pages import PageSet
from feedstar.session import materialize, new_work_dir
from feedstar.sinks.publish import TableStore, exists, list_names
from feedstar.sources import landed

#: The published table of lasting facts.
LASTING = "lasting_outages"
KNOWN = (ds.FACILITY, ds.GENERATOR, ds.NATIONAL)
PUBLISHED, REJECTED, EMPTY, UNKNOWN = "published", "rejected", "empty", "unknown_dataset"

FACT_COLUMNS = {
    ds.FACILITY: ["period", "facility_id", "outage"],
    ds.GENERATOR: ["period", "facility_id", "generator", "outage"],
    ds.NATIONAL: ["period", "outage"],
}
KEYS = ["period", "facility_id", "generator"]
FACT_SCHEMAS = {
    ds.FACILITY: "period date, facility_id string, outage double",
    ds.GENERATOR: "period date, facility_id string, generator string, outage double",
    ds.NATIONAL: "period date, outage double",
}


def load_rows(records: DataFrame, dataset: str) -> DataFrame:
    """A dataset's fact rows per run: parsed day, keys, greatest outage per key.

    The national load is not deduplicated; the others keep one row per key.
    """
    spec = ds.spec(dataset)
    typed = records.where(F.col("dataset") == dataset).select(
        "run_id", parse_period("period").alias("period"), F.col("facility").alias("facility_id"),
        "generator", "outage")
    keys = ["run_id", *spec.key]
    if spec.deduplicate:
        return typed.groupBy(*keys).agg(F.max("outage").alias("outage"))
    return typed.select(*keys, "outage")


def run_checks(records: DataFrame) -> DataFrame:
    """Per run with kept records: null_keys, repeated_keys and overlong counts.

    null_keys counts kept records whose key has a NULL part; repeated_keys the
    keys occurring more than once in the load rows (only the national load,
    which keeps every row, can repeat); overlong the records with an id over
    50, a name over 255 or a generator label over 100 characters.
    """
    period = parse_period("period")
    not_national = F.col("dataset") != ds.NATIONAL
    is_generator = F.col("dataset") == ds.GENERATOR
    null_key = (period.isNull() | (not_national & F.col("facility").isNull())
                | (is_generator & F.col("generator").isNull()))
    overlong = not_national & (
        F.coalesce(F.char_length("facility") > ds.FACILITY_ID_MAX, F.lit(False))
        | F.coalesce(F.char_length("facility_name") > ds.PLANT_NAME_MAX, F.lit(False))
        | (is_generator & F.coalesce(F.char_length("generator") > ds.GENERATOR_MAX, F.lit(False))))
    counts = records.groupBy("run_id").agg(
        F.count(F.when(null_key, 1)).alias("null_keys"),
        F.count(F.when(overlong, 1)).alias("overlong"))
    repeats = (records.where(F.col("dataset") == ds.NATIONAL)
               .groupBy("run_id", period.alias("period")).count().where(F.col("count") > 1)
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("repeated_keys")))
    return counts.join(repeats, "run_id", "left").select(
        "run_id", "null_keys", F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        "overlong")


class Refresh:
    """The tables of some datasets, kept current from saved refresh runs under one root.

    Verdicts are saved under the root, so use one root with the same options.
    """

    def __init__(self, spark: SparkSession, pages: DataFrame, plants: DataFrame, root: str | None = None,
                 datasets: tuple[str, ...] = KNOWN, allow_partial: bool = False, lasting: bool = False):
        for d in datasets:
            ds.spec(d)
        self.spark = spark
        self.datasets = tuple(datasets)
        self.loadable = (R.OK, R.PARTIAL) if allow_partial else (R.OK,)
        self.fetches = pages.select("run_id", "dataset", "fetched_at")
        # A page that lost its dataset still belongs to its run.
        self.pages = pages.where(F.col("dataset").isin(*self.datasets) | F.col("dataset").isNull())
        self.plants = plants.select("facility_id", "plant_name")
        self.root = root or new_work_dir(spark, "refresh")
        self.store = TableStore(spark, self.root)
        self.lasting = lasting

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> Refresh:
        return cls(spark, landed.feed_pages(spark, folder), landed.published_plants(spark, folder), **kw)

    # --- judging ---------------------------------------------------------------

    def _parts(self) -> tuple[list[str], list[str]]:
        """Names of the judged parts, complete and not; a part counts once its verdicts are complete."""
        folder = f"{self.root}/verdicts"
        names = [n.removeprefix("part=") for n in list_names(self.spark, folder)]
        complete = [n for n in names if exists(self.spark, f"{folder}/part={n}/_SUCCESS")]
        return complete, sorted(set(names) - set(complete))

    def _read(self, name: str) -> DataFrame:
        """The saved records, names or verdicts of all parts, as one table partitioned by ``part``."""
        return self.spark.read.parquet(f"{self.root}/{name}")

    def judge_new_runs(self) -> None:
        """Save records and verdicts of every run with pages that no part has seen."""
        # A run's first fetch counts whatever it asked for; its pages are read for these datasets only.
        mine = F.count(F.when(F.col("dataset").isin(*self.datasets), 1))
        landed_runs = (self.fetches.groupBy("run_id")
                       .agg(F.count("*").alias("fetches"), F.min("fetched_at").alias("first_fetched"), mine.alias("mine"))
                       .where("mine > 0").drop("mine"))
        (complete, broken), pages = self._parts(), self.pages
        if complete:
            seen = self._read("verdicts").where(~F.col("part").isin(broken)).select("run_id", "fetches")
            landed_runs = materialize(landed_runs.join(seen, ["run_id", "fetches"], "left_anti"), "new-runs")
            if landed_runs.isEmpty():
                return
            pages = join_small(pages, landed_runs.select("run_id"), "run_id", "left_semi")
        part = f"part=p{len(complete) + len(broken):06d}-{uuid.uuid4().hex[:8]}"
        page_set = PageSet(self.spark, pages)
        page_set.run_records().write.parquet(f"{self.root}/records/{part}")
        records = self.spark.read.parquet(f"{self.root}/records/{part}")
        (records.where(F.col("dataset").isin(ds.FACILITY, ds.GENERATOR) & F.col("facility").isNotNull())
         .groupBy("run_id", F.col("facility").alias("facility_id")).agg(F.max("facility_name").alias("plant_name"))
         .write.parquet(f"{self.root}/names/{part}"))
        self._judged(page_set, landed_runs, records).write.parquet(f"{self.root}/verdicts/{part}")

    def _judged(self, page_set: PageSet, landed_runs: DataFrame, records: DataFrame) -> DataFrame:
        v = page_set.runs.join(landed_runs, "run_id").join(run_checks(records), "run_id", "left").select(
            "run_id", "dataset", "status", "first_fetched", "fetches",
            F.col("records_kept").alias("records"),
            F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
            F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
            F.coalesce("overlong", F.lit(0)).cast("long").alias("overlong"))
        complete = F.col("status").isin(*self.loadable)
        gated = complete & (F.col("records") > 0)
        clean = (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0) & (F.col("overlong") == 0)
        outcome = (F.when(~complete, F.col("status"))
                   .when(F.col("records") == 0, F.lit(EMPTY))
                   .when(~clean, F.lit(REJECTED))
                   .otherwise(F.lit(PUBLISHED)))
        return v.select("*", gated.alias("gated"), outcome.alias("outcome"),
                        (outcome == PUBLISHED).alias("accepted"))

    @property
    def verdicts(self) -> DataFrame:
        """One row per run: status, outcome, counts and the part that holds its records."""
        self.judge_new_runs()
        complete, broken = self._parts()
        every = self._read("verdicts").where(~F.col("part").isin(broken))
        if len(complete) == 1:
            return every
        # A run whose pages came in several deliveries is judged again; its fullest verdict holds.
        return (every.groupBy("run_id").agg(F.max_by(F.struct(*[c for c in every.columns if c != "run_id"]),
                                                     F.struct("fetches", "part")).alias("v")).select("run_id", "v.*"))

    def run_log(self) -> DataFrame:
        return self.verdicts.select("run_id", "dataset", "status", "outcome", "records", "null_keys",
                                    "repeated_keys")

    # --- publishing -----------------------------------------------------------

    def _commit(self) -> dict:
        return self.store.last_commit() or {"seq": 0, "part": None, "tables": {}, "runs": {}, "judged": {}, "rows": {}}

    def table(self, name: str) -> DataFrame | None:
        """The committed version of a gold table, or None before its first load."""
        path = self._commit()["tables"].get(name)
        return self.spark.read.parquet(path) if path else None

    def dimension(self) -> DataFrame:
        dim = self.table(ds.DIMENSION)
        return dim.select("facility_id", "plant_name") if dim is not None else self.plants

    def fact(self, dataset: str) -> DataFrame:
        fact = self.table(ds.spec(dataset).fact_table)
        return fact if fact is not None else self.spark.createDataFrame([], FACT_SCHEMAS[dataset])

    def run(self) -> dict:
        """Judge what has landed, derive the tables from the accepted runs and return the last commit."""
        verdicts = self.verdicts
        state, newest = self._commit(), max(self._parts()[0])
        if state["part"] == newest:
            return state
        accepted = materialize(verdicts.where("accepted").select("run_id", "dataset", "part", "first_fetched"), "accepted")
        seq, tables, last = state["seq"] + 1, dict(state["tables"]), {}
        self.store.rows = {}
        if set(self.datasets) & {ds.FACILITY, ds.GENERATOR}:
            tables[ds.DIMENSION] = self.store.publish(ds.DIMENSION, self._renamed(accepted), seq)
        if self.lasting:
            tables[LASTING] = self.store.publish(LASTING, self._merged(accepted), seq)
        else:
            latest = accepted.groupBy("dataset").agg(F.max(F.struct("first_fetched", "run_id", "part")).alias("last"))
            last = {r.dataset: (r.run_id, r.part) for r in
                    latest.select("dataset", "last.run_id", "last.part").collect()}      # one row per dataset
        for dataset in self.datasets if not self.lasting else ():
            name = ds.spec(dataset).fact_table
            if dataset not in last:
                tables.pop(name, None)
            elif last[dataset] != (state["runs"].get(dataset), state["judged"].get(dataset)):
                loaded = load_rows(self._snapshot(dataset, *last[dataset]), dataset)
                tables[name] = self.store.publish(name, loaded.select(*FACT_COLUMNS[dataset]), seq)
        rows = {name: n for name, n in (state["rows"] | self.store.rows).items() if name in tables}
        new_state = {"seq": seq, "part": newest, "tables": tables, "rows": rows,
                     "runs": {d: run for d, (run, _) in last.items()}, "judged": {d: part for d, (_, part) in last.items()}}
        self.store.commit(new_state)
        return new_state

    def _renamed(self, accepted: DataFrame) -> DataFrame:
        """The dimension with each plant's name from the latest accepted run that names it."""
        names = join_small(self._read("names"), accepted.select("run_id", "part", "first_fetched"), ["run_id", "part"])
        current = self.plants.select("*", F.lit(None).cast("timestamp").alias("first_fetched"),
                                     F.lit(None).cast("long").alias("run_id"))
        return (current.unionByName(names.drop("part")).groupBy("facility_id")
                .agg(F.max(F.struct("first_fetched", "run_id", "plant_name")).alias("last"))
                .select("facility_id", "last.plant_name"))

    def _fact_rows(self, accepted: DataFrame) -> DataFrame:
        """The fact rows of every accepted run: run_id, period, facility_id, generator (NULL where unused), outage."""
        records = join_small(self._read("records"), accepted.select("run_id", "part"), ["run_id", "part"], "left_semi")
        rows = None
        for d in self.datasets:
            fact = load_rows(records, d)
            one = fact.select("run_id", *[F.col(k) if k in fact.columns else F.lit(None).cast("string").alias(k)
                                          for k in KEYS], "outage")
            rows = one if rows is None else rows.unionByName(one)
        return rows

    def _merged(self, accepted: DataFrame) -> DataFrame:
        """Per dataset and key the figure of the last accepted run that holds the key."""
        stamped = join_small(self._fact_rows(accepted), accepted.select("run_id", "dataset", "first_fetched"), "run_id")
        return (stamped.groupBy("dataset", *KEYS).agg(F.max(F.struct("first_fetched", "run_id", "outage")).alias("last"))
                .select("dataset", *KEYS, "last.outage", "last.run_id"))

    def lasting_facts(self) -> DataFrame:
        """The published lasting facts of all datasets with current plant names."""
        return join_small(self.table(LASTING), self.dimension(), "facility_id", "left").select(
            "dataset", *KEYS, "outage", "run_id", "plant_name")

    def changes(self) -> DataFrame:
        """What each published run inserted, updated and deleted in its dataset's fact.

        Every fact row counts as new for its own run and as old for the next
        one; both meet in one aggregate per run and key.
        """
        published = number_rows(self.verdicts.where("accepted").select("dataset", "first_fetched", "run_id", "part"),
                                [F.col("dataset"), F.col("first_fetched"), F.col("run_id")], "turn")
        published = materialize(published, "published-runs")
        rows = self._fact_rows(published).withColumn("row", F.struct("outage"))
        none = F.lit(None).cast("struct<outage: double>")
        sides = F.explode(F.array(F.struct(F.col("turn"), F.col("row").alias("new"), none.alias("old")),
                                  F.struct((F.col("turn") + 1).alias("turn"), none.alias("new"), F.col("row").alias("old"))))
        change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
                  .when(~F.col("new.outage").eqNullSafe(F.col("old.outage")), "update"))
        changed = (join_small(rows, published.select("run_id", "dataset", "turn"), "run_id")
                   .select("dataset", *KEYS, sides.alias("side")).select("dataset", *KEYS, "side.*")
                   .groupBy("dataset", "turn", *KEYS).agg(F.max("new").alias("new"), F.max("old").alias("old"))
                   .withColumn("change", change).where("change is not null"))
        # A dataset's last run has no next one, which this join leaves out.
        return join_small(changed, published.select("dataset", "turn", "run_id"), ["dataset", "turn"]).select(
            "dataset", "run_id", *KEYS, "change", F.col("old.outage").alias("old_outage"),
            F.col("new.outage").alias("new_outage"))

    # --- silver snapshots -----------------------------------------------------

    def _snapshot(self, dataset: str, run_id: int, part: str) -> DataFrame:
        """Overwrite silver/<dataset> with a run's records and read them back."""
        path = f"{self.root}/silver/{dataset}"
        (self._read("records").where((F.col("part") == part) & (F.col("run_id") == run_id))
         .select("dataset", "run_id", "page", "pos", "period", "facility", "facility_name", "generator", "outage",
                 "outage_units").write.mode("overwrite").parquet(path))
        return self.spark.read.parquet(path)

    def silver_snapshots(self) -> DataFrame:
        """Each dataset's snapshot: the records of the latest run that passed the gate."""
        gated = (self.verdicts.where("gated").groupBy("dataset")
                 .agg(F.max(F.struct("first_fetched", "run_id", "part")).alias("last"))
                 .select("dataset", "last.run_id", "last.part").collect())
        out = None
        for row in gated:
            back = self._snapshot(row.dataset, row.run_id, row.part)
            out = back if out is None else out.unionByName(back)
        if out is None:
            out = self.spark.createDataFrame(
                [], "dataset string, run_id long, page int, pos int, period string, facility string, "
                    "facility_name string, generator string, outage double, outage_units string")
        return out


# --- registered jobs --------------------------------------------------------------

def refresh_facility_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The facility fact left published after replaying every facility run."""
    r = Refresh.from_folder(spark, folder, datasets=(ds.FACILITY,))
    r.run()
    return r.fact(ds.FACILITY)


def refresh_generator_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The generator fact left published after replaying every generator run."""
    r = Refresh.from_folder(spark, folder, datasets=(ds.GENERATOR,))
    r.run()
    return r.fact(ds.GENERATOR)


def refresh_national_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The national fact left published after replaying every national run."""
    r = Refresh.from_folder(spark, folder, datasets=(ds.NATIONAL,))
    r.run()
    return r.fact(ds.NATIONAL)


def refresh_plant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The plant dimension after facility and generator runs upsert it in order."""
    r = Refresh.from_folder(spark, folder, datasets=(ds.FACILITY, ds.GENERATOR))
    r.run()
    return r.dimension()


def refresh_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """What the replay does with every run: published, rejected, empty, partial or aborted.

    Runs of a dataset outside the three known ones are reported as
    unknown_dataset with their fetch status, and nothing of theirs is loaded.
    """
    pages = landed.feed_pages(spark, folder)
    known = Refresh(spark, pages, landed.published_plants(spark, folder)).run_log()
    unknown_runs = (pages.where(~F.col("dataset").isin(*KNOWN) | F.col("dataset").isNull())
                    .select("run_id").distinct())
    others = pages.join(unknown_runs, "run_id", "left_semi")
    unknown = (PageSet(spark, others, stage=False).runs
               .where(~F.col("dataset").isin(*KNOWN) | F.col("dataset").isNull())
               .select("run_id", "dataset", "status", F.lit(UNKNOWN).alias("outcome"),
                       F.col("records_kept").alias("records"), F.lit(0).cast("long").alias("null_keys"),
                       F.lit(0).cast("long").alias("repeated_keys")))
    return known.unionByName(unknown)


def resume_interrupted_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension after national and facility runs were refreshed first and everything else later.

    The second refresh resumes on the first one's root: it judges and merges
    only what the first has not, and ends with the tables of one full refresh.
    """
    first = Refresh.from_folder(spark, folder, datasets=(ds.NATIONAL, ds.FACILITY))
    first.run()
    final = Refresh.from_folder(spark, folder, root=first.root)
    final.run()
    return final.dimension()


def write_silver_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's silver snapshot: the latest run that passed the gate, read back."""
    return Refresh.from_folder(spark, folder).silver_snapshots()


def refresh_with_partial_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The three facts left published when runs cut short by a request error are loaded too."""
    r = Refresh.from_folder(spark, folder, allow_partial=True)
    publishers = list(r.run()["runs"].values())                          # one run per dataset
    runs = r.verdicts.where(F.col("run_id").isin(publishers)).select(
        "dataset", "run_id", (F.col("status") == R.PARTIAL).alias("partial"))
    facts = None
    for dataset in KNOWN:
        fact = r.fact(dataset)
        one = fact.select(F.lit(dataset).alias("dataset"),
                          *[F.col(c) if c in fact.columns else F.lit(None).cast("string").alias(c)
                            for c in FACT_COLUMNS[ds.GENERATOR]])
        facts = one if facts is None else facts.unionByName(one)
    return facts.join(F.broadcast(runs), "dataset").select("dataset", "run_id", "partial", *FACT_COLUMNS[ds.GENERATOR])


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row that a published run inserted, updated or deleted, for copies that follow along."""
    return Refresh.from_folder(spark, folder).changes()


def refresh_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Refresh one named dataset end to end and return its outcome as one row.

    An unknown name is rejected before anything is read or written.
    """
    schema = "dataset string, known boolean, runs long, published long, fact_rows long"
    if dataset not in KNOWN:
        return spark.createDataFrame([(dataset, False, 0, 0, 0)], schema)
    r = Refresh.from_folder(spark, folder, datasets=(dataset,))
    r.run()
    # Runs are the dataset's run ids in the page table; the three counts are
    # one-row aggregates over a union, so no join is needed.
    runs = (r.pages.where(F.col("dataset") == dataset).select("run_id").distinct()
            .select(F.lit(1).alias("run"), F.lit(0).alias("pub"), F.lit(0).alias("row")))
    published = r.verdicts.where(F.col("outcome") == PUBLISHED).select(
        F.lit(0).alias("run"), F.lit(1).alias("pub"), F.lit(0).alias("row"))
    rows = r.fact(dataset).select(F.lit(0).alias("run"), F.lit(0).alias("pub"), F.lit(1).alias("row"))
    return runs.unionByName(published).unionByName(rows).agg(
        F.lit(dataset).alias("dataset"), F.lit(True).alias("known"),
        F.coalesce(F.sum("run"), F.lit(0)).cast("long").alias("runs"),
        F.coalesce(F.sum("pub"), F.lit(0)).cast("long").alias("published"),
        F.coalesce(F.sum("row"), F.lit(0)).cast("long").alias("fact_rows"))


def refresh_every_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """refresh_dataset called once with each known name and once with an unknown one."""
    out = None
    for name in (*KNOWN, "invalid-set"):
        one = refresh_dataset(spark, folder, name)
        out = one if out is None else out.unionByName(one)
    return out
