"""Jobs over saved page responses (``feed_pages``): the bronze layer.

``PageSet`` parses a page table (latest fetch per page, envelope, validation
sample, outcome), saves a narrow summary of each page, and derives from it the
per-run cutoff a sequential fetch would apply, the kept pages and their typed
records.  Every public function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions.parse import parse_outage
from feedstar.operators import runs as R
from feedstar.operators.joins import join_small
from feedstar.session import materialize, new_work_dir
from feedstar.sources import landed
from feedstar.sources.pages import NUMBER_MARK, parsed_pages

#: The fixed six-field record schema: JSON keys as the service spells them, and our names.
RECORD_FIELDS = {"period": "period", "facility": "facility", "facilityName": "facility_name", "generator": "generator",
                 "outage": "outage", "outage-units": "outage_units"}


def record_fields(record) -> list:
    """The six text fields of a record (VARIANT); NULL when absent, null or not an object."""
    text = lambda key: F.replace(F.try_variant_get(record, f"$['{key}']", "string"), F.lit(NUMBER_MARK))
    return [text(key).alias(name) for key, name in RECORD_FIELDS.items()]


def judged_records(parsed: DataFrame) -> DataFrame:
    """Judged pages whose ``data`` holds the fixed schema's text fields instead of whole records."""
    fields = F.transform("data", lambda record: F.struct(*record_fields(record)))
    return R.judge_pages(parsed).drop("sample").withColumn("data", fields)


class PageSet:
    """Parsed pages of one page table, with the sequential-fetch cutoff applied.

    With ``stage`` the parsed pages are saved with their records, which pays off
    where the records are read; the cutoff alone needs only the summary.
    """

    def __init__(self, spark: SparkSession, pages: DataFrame, cap: int | None = None, stage: bool = True):
        self.spark = spark
        self.pages = pages
        self.cap = cap
        self.stage = stage

    @classmethod
    def from_judged(cls, spark: SparkSession, judged: DataFrame) -> PageSet:
        """Over pages that were parsed and judged before, one row per run and page."""
        page_set = cls(spark, judged, stage=False)
        page_set.judged = judged
        return page_set

    @cached_property
    def judged(self) -> DataFrame:
        """Parsed, judged pages."""
        judged = judged_records(parsed_pages(self.pages))
        if not self.stage:
            return judged
        path = new_work_dir(self.spark, "pages")
        judged.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def _cutoffs(self) -> tuple[DataFrame, DataFrame]:
        return R.run_cutoffs(materialize(self.judged.select(*R.SUMMARY_COLUMNS), "page-summary"), cap=self.cap)

    @cached_property
    def runs(self) -> DataFrame:
        """One row per run (a row per run, not per page), written once and read back."""
        return materialize(self._cutoffs[0], "runs")

    def run_status(self) -> DataFrame:
        return self.runs.select("run_id", "dataset", "status", "stop_page", "pages_kept", "records_kept")

    def overdue_pages(self) -> DataFrame:
        """Pages called for by the page before that came late or never."""
        return R.overdue_pages(materialize(self._cutoffs[1], "flagged-pages"))

    def kept_pages(self) -> DataFrame:
        """Pages a sequential fetch keeps, for runs that are not aborted."""
        flagged = self._cutoffs[1]
        verdicts = self.runs.where(F.col("status") != R.ABORTED).select("run_id", "last_kept")
        return join_small(flagged, verdicts, "run_id").where(F.col("page") <= F.col("last_kept"))

    def kept_records(self) -> DataFrame:
        """Records of kept pages: run_id, dataset, page, pos, record (the six text fields)."""
        verdicts = self.runs.where(F.col("status") != R.ABORTED).select("run_id", "last_kept")
        pages = (join_small(self.judged.select("run_id", "dataset", "page", "data"), verdicts, "run_id")
                 .where(F.col("page") <= F.col("last_kept")))
        return pages.select("run_id", "dataset", "page", F.posexplode("data").alias("pos", "record"))

    def run_records(self) -> DataFrame:
        """Typed six-field records of kept pages (outage as DOUBLE)."""
        return (self.kept_records().select("run_id", "dataset", "page", F.col("pos").cast("int").alias("pos"), "record.*")
                .withColumn("outage", parse_outage("outage")))


def _pages(spark: SparkSession, folder: str, **kw) -> PageSet:
    return PageSet(spark, landed.feed_pages(spark, folder), **kw)


def unwrap_page_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved page's envelope: parsed?, record count, advertised total, error message."""
    p = parsed_pages(landed.feed_pages(spark, folder))
    return p.select("run_id", "page", "status", F.col("valid").alias("parsed"), "records", "total",
                    "error_message")


def plan_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The page requests a parallel fetch makes, planned from each run's first page."""
    p = parsed_pages(landed.feed_pages(spark, folder))
    first = p.where((F.col("page") == 0) & (F.col("status") == 200) & F.col("valid")).select(
        "run_id", "total", "page_length")
    n_pages = F.greatest(
        F.lit(1),
        F.when(F.col("page_length") > 0, F.ceil(F.col("total") / F.col("page_length"))).otherwise(1)
    ).cast("int")
    planned = first.select("run_id", "page_length",
                           F.explode(F.sequence(F.lit(0), n_pages - 1)).alias("page"))
    have = p.select("run_id", "page", F.lit(True).alias("fetched"))
    return planned.join(have, ["run_id", "page"], "left").select(
        "run_id", F.col("page").cast("int").alias("page"),
        (F.col("page").cast("long") * F.col("page_length")).alias("page_offset"),
        "page_length", F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"))


def sample_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The validation sample of every fetched page with records."""
    j = R.judge_pages(parsed_pages(landed.feed_pages(spark, folder)))
    return j.select("run_id", "page", F.explode("sample").alias("pos"))


def validate_page_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per sampled page: sampled records, how many lack a required key, and the verdict."""
    j = R.judge_pages(parsed_pages(landed.feed_pages(spark, folder)))
    return j.where(F.col("sampled") > 0).select(
        "run_id", "page", "sampled", "missing", (F.col("missing") == 0).alias("passed"))


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: ok, partial or aborted, the stopping page, and what was kept."""
    return _pages(spark, folder, stage=False).run_status()


def page_progress_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept page: its records, records so far in the run, and the advertised total."""
    kept = _pages(spark, folder, stage=False).kept_pages()
    return kept.select("run_id", "page", "records", F.col("records_through").alias("collected"), "total")


def extract_with_record_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Run cutoffs with the 5,000-record safety cap, cut at whole pages."""
    return _pages(spark, folder, cap=R.SAFETY_CAP, stage=False).runs.select(
        "run_id", "status", "pages_kept", "records_kept")


def explode_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every successfully fetched page, with position and key presence."""
    p = parsed_pages(landed.feed_pages(spark, folder)).where(R.fetched_ok())
    e = p.select("run_id", "page", F.posexplode("data").alias("pos", "record"))
    return e.select("run_id", "page", F.col("pos").cast("int").alias("pos"),
                    R.has_keys(F.col("record"), ["period"]).alias("has_period"),
                    R.has_keys(F.col("record"), ["facility"]).alias("has_facility"),
                    R.has_keys(F.col("record"), ["outage"]).alias("has_outage"))


def parse_records_fixed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every exploded record with the fixed six-field text schema."""
    p = parsed_pages(landed.feed_pages(spark, folder)).where(R.fetched_ok())
    e = p.select("run_id", "page", F.posexplode("data").alias("pos", "record"))
    return e.select("run_id", "page", F.col("pos").cast("int").alias("pos"), *record_fields(F.col("record")))


def json_type(value) -> Column:
    """The JSON type of a VARIANT value: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(value)
    marked = F.coalesce(F.startswith(F.try_variant_get(value, "$", "string"), F.lit(NUMBER_MARK)), F.lit(False))
    return (F.when(kind == "STRING", F.when(marked, "number").otherwise("string"))
            .when(kind == "VOID", "null").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT<"), "object").when(kind.startswith("ARRAY<"), "array").otherwise("number"))


def key_profile(pages: DataFrame) -> DataFrame:
    """Every key of the records with the types of its values: how many records and runs hold it, and since when.

    Records that are no objects count under a NULL key with their own type.
    """
    records = parsed_pages(pages).where(R.fetched_ok()).select("dataset", "run_id", "fetched_at", F.explode("data").alias("record"))
    keys = F.map_entries(F.try_variant_get("record", "$", "map<string,variant>"))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.col("record").alias("value")))
    held = records.select("dataset", "run_id", "fetched_at", F.explode(F.coalesce(keys, itself)).alias("held")).select(
        "dataset", "run_id", "fetched_at", F.col("held.key").alias("key_name"), json_type(F.col("held.value")).alias("json_type"))
    # Runs are grouped first, so that counting them needs no set of run ids.
    per_run = held.groupBy("dataset", "key_name", "json_type", "run_id").agg(
        F.count("*").alias("records"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    return per_run.groupBy("dataset", "key_name", "json_type").agg(
        F.sum("records").alias("records"), F.count("*").alias("runs"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen")).withColumn("in_schema", F.coalesce(F.col("key_name").isin(*RECORD_FIELDS), F.lit(False)))


def profile_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every key that the service sends, with value types and dates: what the fixed schema drops or converts."""
    return key_profile(landed.feed_pages(spark, folder))


def classify_page_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages per dataset and outcome, how many needed a retry, and their records."""
    j = R.judge_pages(parsed_pages(landed.feed_pages(spark, folder)))
    return j.groupBy("dataset", "outcome").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("retried"),
        F.sum("records").cast("long").alias("records"))


def extract_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the kept pages of every run that is not aborted."""
    return _pages(spark, folder).run_records().select(
        "run_id", "page", "pos", "period", "facility", "facility_name", "generator", "outage",
        "outage_units")
