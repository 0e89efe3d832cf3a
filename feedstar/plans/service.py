"""The paged query service: argument checks and the dashboard's queries.

Requests name a dataset and optional day and plant filters, plus a page
(limit 1 to 1000, default 100; offset 0 or more).  Results are ordered newest
first with the rest of the primary key as tie-breaker, so consecutive pages
never overlap.  Each query is a filter pushed to the scans, a size-checked
broadcast join to the plant dimension, and a top-k.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedstar import datasets as ds
from feedstar.functions.parse import display_label, grouped_megawatts, parse_period, row_json
from feedstar.operators.joins import join_small
from feedstar.operators.ordering import check_page_args, number_rows, page_rows
from feedstar.plans.gold import Gold, dimension_order, facility_order, generator_order, national_order
from feedstar.session import materialize, new_work_dir
from feedstar.sources import landed

VALID_DATASETS = (ds.FACILITY, ds.GENERATOR, ds.NATIONAL, ds.DIMENSION)


# --- argument checks ---------------------------------------------------------

def _check_day(period: str | None) -> _dt.date | None:
    if period is None or period == "":
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", period):
        raise ValueError(f"period must be yyyy-MM-dd, got {period!r}")
    try:
        return _dt.date.fromisoformat(period)
    except ValueError:
        raise ValueError(f"period is not a real day: {period!r}") from None


def _facility_filter(facility_id: str | None) -> str | None:
    if facility_id is None or facility_id == "" or facility_id == ds.ALL_FACILITIES:
        return None
    return facility_id


def check_request(dataset: str, limit: int | None = None, offset: int | None = None,
                  period: str | None = None, facility_id: str | None = None):
    """Validate one request the way the service does; raise ValueError on the first failure."""
    if dataset not in VALID_DATASETS:
        raise ValueError(f"unknown dataset: {dataset!r}")
    limit, offset = check_page_args(limit, offset)
    day = _check_day(period)
    fac = _facility_filter(facility_id)
    if dataset == ds.DIMENSION and day is not None:
        raise ValueError("the plant dimension has no period filter")
    if dataset == ds.NATIONAL and fac is not None:
        raise ValueError("the national dataset has no facility filter")
    return limit, offset, day, fac


def request_verdicts(requests: DataFrame) -> DataFrame:
    """(request_id, valid, reason) for a table of requests, checked in the service's order."""
    lim = F.coalesce(F.col("page_limit"), F.lit(ds.DEFAULT_LIMIT))
    off = F.coalesce(F.col("page_offset"), F.lit(0))
    has_period = F.col("period").isNotNull() & (F.col("period") != "")
    has_facility = (F.col("facility_id").isNotNull() & (F.col("facility_id") != "")
                    & (F.col("facility_id") != ds.ALL_FACILITIES))
    reason = (F.when(~F.col("dataset").isin(*VALID_DATASETS) | F.col("dataset").isNull(), "bad_dataset")
              .when(~lim.between(1, ds.MAX_LIMIT), "bad_limit")
              .when(off < 0, "bad_offset")
              .when(has_period & parse_period("period").isNull(), "bad_period")
              .when(((F.col("dataset") == ds.DIMENSION) & has_period)
                    | ((F.col("dataset") == ds.NATIONAL) & has_facility), "unsupported_filter"))
    return requests.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def validate_data_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged request with whether the service accepts it, and why not."""
    return request_verdicts(landed.data_requests(spark, folder))


# --- single queries ------------------------------------------------------------

def _filtered(rows: DataFrame, day, fac) -> DataFrame:
    if day is not None:
        rows = rows.where(F.col("period") == F.lit(day))
    if fac is not None:
        rows = rows.where(F.col("facility_id") == F.lit(fac))
    return rows


def get_data(spark: SparkSession, folder: str, dataset: str = ds.FACILITY, limit: int | None = 100,
             offset: int | None = 0, period: str | None = None, facility_id: str | None = None,
             gold: Gold | None = None) -> DataFrame:
    """One page of a dataset, as the service's data endpoint returns it, numbered by row_no."""
    limit, offset, day, fac = check_request(dataset, limit, offset, period, facility_id)
    g = gold or Gold(spark, folder, day)
    if dataset == ds.FACILITY:
        rows, order, cols = g.facility_rows(), facility_order(), ["period", "plant_name", "outage"]
    elif dataset == ds.GENERATOR:
        rows, order, cols = g.generator_rows(), generator_order(), ["period", "plant_name", "generator", "outage"]
    elif dataset == ds.NATIONAL:
        rows, order, cols = g.national_fact(), national_order(), ["period", "outage"]
    else:
        rows, order, cols = g.dimension, dimension_order(), ["facility_id", "plant_name"]
    page = page_rows(_filtered(rows, day, fac), order, limit, offset)
    return page.select("row_no", *cols)


def query_facility_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's opening page: latest 100 plant outages with plant names."""
    return get_data(spark, folder, ds.FACILITY)


def query_generator_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 100 generator outages with plant names."""
    return get_data(spark, folder, ds.GENERATOR)


def query_national_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 100 national daily outage totals."""
    return get_data(spark, folder, ds.NATIONAL)


def query_dimension_page(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 plants by id."""
    return get_data(spark, folder, ds.DIMENSION)


def facility_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every plant for the plant picker: by name (NULL names last), then id, numbered."""
    dim = Gold(spark, folder).dimension
    return number_rows(dim, [F.col("plant_name").asc_nulls_last(), F.col("facility_id").asc()]).select(
        F.col("row_no").cast("int").alias("row_no"), "facility_id", "plant_name")


def format_outage_report(spark: SparkSession, folder: str) -> DataFrame:
    """The generator report with display labels and digit-grouped megawatts."""
    rows = Gold(spark, folder).generator_rows()
    return rows.select(
        "period", "facility_id", "generator",
        display_label("plant_name").alias("plant_label"),
        display_label("generator").alias("generator_label"),
        grouped_megawatts("outage").alias("outage_text"))


def encode_query_rows_json(spark: SparkSession, folder: str) -> DataFrame:
    """The opening page encoded as JSON objects with explicit nulls."""
    page = query_facility_outages(spark, folder)
    return page.select("row_no", row_json("period", "plant_name", "outage").alias("json"))


def latest_day_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every plant's outage on the most recent day of the joined facility fact."""
    rows = Gold(spark, folder).facility_rows()
    latest = rows.select(F.max("period")).scalar()
    return rows.where(F.col("period") == latest).select("facility_id", "period", "plant_name", "outage")


def plant_outage_history(spark: SparkSession, folder: str, facility_id: str) -> DataFrame:
    """The whole history of one plant, newest first, numbered from 1 (no paging)."""
    rows = Gold(spark, folder).facility_rows().where(F.col("facility_id") == F.lit(facility_id))
    return number_rows(rows, [F.col("period").desc()]).select(
        F.col("row_no").cast("int").alias("row_no"), "period", "plant_name", "outage")


def hot_plant_outage_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of plant '46', the plant with the most rows in the feeds."""
    return plant_outage_history(spark, folder, "46")


# --- every page prepared, and the whole request log in one batch ----------------------------------------

_OUT_TYPES = {"period": "date", "plant_name": "string", "generator": "string", "outage": "double",
              "facility_id": "string"}
#: Columns each dataset returns; the others are NULL in a batch answer.
_RETURNS = {
    ds.FACILITY: ["period", "plant_name", "outage"],
    ds.GENERATOR: ["period", "plant_name", "generator", "outage"],
    ds.NATIONAL: ["period", "outage"],
    ds.DIMENSION: ["facility_id", "plant_name"],
}
# Stand-ins for "no filter" in join keys.  No request can name this day, whose year has five digits.
_NO_DAY, _NO_PLANT = "+10000-01-01", "\u0000"
#: Rows of a dataset whose prepared pages share a folder.
FOLDER_ROWS = 1_000_000
#: Positions that a page and a day are matched by.  A page, at most 1,000 rows long, touches two blocks.
_BLOCK = 1000


def _every_row(gold: Gold) -> DataFrame:
    """The rows of all four datasets in one written table.  The plant dimension counts as a single day."""
    out = None
    for dataset, rows in ((ds.FACILITY, gold.facility_rows()), (ds.GENERATOR, gold.generator_rows()),
                          (ds.NATIONAL, gold.national_fact()), (ds.DIMENSION, gold.dimension)):
        one = rows.select(F.lit(dataset).alias("dataset"), *[
            F.col(c) if c in rows.columns else (F.lit(_NO_DAY).cast("date") if c == "period" else F.lit(None).cast(t)).alias(c)
            for c, t in _OUT_TYPES.items()])
        out = one if out is None else out.unionByName(one)
    return materialize(out, "dataset-rows")


def _shown() -> list:
    """The columns that a row's dataset returns, the others NULL."""
    returned = F.create_map(*[x for d, cols in _RETURNS.items() for x in (F.lit(d), F.array(*map(F.lit, cols)))])
    return [F.when(F.array_contains(returned[F.col("dataset")], F.lit(c)), F.col(c)).alias(c) for c in _OUT_TYPES]


def publish_pages(gold: Gold, path: str) -> None:
    """Write every unfiltered page of the four datasets to the new folder ``path``.

    One distributed sort numbers all rows.  Folders hold neighbouring pages of one
    dataset, sorted, so reading a page opens one folder and skips most of its
    row groups, whatever its offset.
    """
    order = ["dataset", F.col("period").desc(), "facility_id", "generator"]
    numbered = number_rows(_every_row(gold), [F.col(c) if isinstance(c, str) else c for c in order], "_number")
    first = numbered.groupBy("dataset").agg(F.min("_number").alias("_first"))        # four rows
    at = F.col("_number") - F.col("_first")
    offset = at - at % ds.DEFAULT_LIMIT
    (numbered.join(F.broadcast(first), "dataset")
     .select("dataset", (offset - offset % FOLDER_ROWS).alias("folder"), offset.alias("page_offset"),
             (at % ds.DEFAULT_LIMIT + 1).cast("int").alias("row_no"), *_shown())
     .sortWithinPartitions("dataset", "folder", "page_offset", "row_no")
     .write.partitionBy("dataset", "folder").parquet(path))


def published_pages(spark: SparkSession, path: str, dataset: str | None = None, offset: int | None = None) -> DataFrame:
    """All prepared pages, or the one of ``dataset`` that begins at ``offset``, a multiple of the default limit."""
    pages = spark.read.parquet(path)
    if offset is not None:
        if dataset not in VALID_DATASETS or offset < 0 or offset % ds.DEFAULT_LIMIT:
            raise ValueError(f"no page of {dataset!r} begins at {offset!r}")
        pages = pages.where((F.col("dataset") == dataset) & (F.col("folder") == offset - offset % FOLDER_ROWS)
                            & (F.col("page_offset") == offset))
    return pages.select("dataset", "page_offset", "row_no", *_OUT_TYPES)


def publish_data_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare every page that the service can serve without filters, and read them back."""
    path = new_work_dir(spark, "data-pages")
    publish_pages(Gold(spark, folder), path)
    return published_pages(spark, path).select(
        "dataset", "page_offset", "row_no", "period", "plant_name", "generator", "outage", "facility_id")


def _day_positions(rows: DataFrame, plants: DataFrame) -> DataFrame:
    """How many rows each day holds (``n``) and how many come ``before`` it, for every filter that requests use.

    ``plants`` are the requested (dataset, key_plant).  Days count from the
    newest; a request for one day (``key_day``) starts at that day.
    """
    keyed = rows.select("dataset", "period", F.explode(F.array(F.lit(_NO_PLANT), "facility_id")).alias("key_plant"))
    days = (join_small(keyed, plants, ["dataset", "key_plant"], "left_semi")
            .groupBy("dataset", "key_plant", "period").agg(F.count("*").alias("n")))
    newer = (Window.partitionBy("dataset", "key_plant").orderBy(F.col("period").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    none = F.lit(0).cast("long")
    starts = F.array_distinct(F.array(F.struct(F.lit(_NO_DAY).cast("date").alias("key_day"), F.col("before")),
                                      F.struct(F.col("period").alias("key_day"), none.alias("before"))))
    return (days.withColumn("before", F.coalesce(F.sum("n").over(newer), none))
            .select("dataset", "key_plant", "period", "n", F.inline(starts)))


def _numbered_days(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of the ``asked`` (dataset, key_plant, period), each with its ``place`` in that day.

    Whole days are no more than the calendar has, so their list goes to the rows.
    Days of single plants can be as many as the rows, which are dealt once for
    both the search and the numbering.
    """
    day = ["dataset", "key_plant", "period"]
    whole = join_small(rows, asked.where(F.col("key_plant") == _NO_PLANT), ["dataset", "period"])
    single = rows.withColumn("key_plant", F.col("facility_id")).join(
        asked.where(F.col("key_plant") != _NO_PLANT), day, "left_semi")
    place = F.row_number().over(Window.partitionBy(*day).orderBy("facility_id", "generator")).cast("long")
    return whole.withColumn("place", place).unionByName(single.withColumn("place", place))


def answer_requests(requests: DataFrame, gold: Gold) -> DataFrame:
    """Answer every valid request: its filtered, ordered page of rows.

    Row counts per day tell which days a page covers and which of their rows it
    takes.  Only the rows of those days are sorted and numbered, day by day, so a
    deep offset costs no more than the first page.
    """
    verdicts = request_verdicts(requests).where("valid").select("request_id")
    has_period = F.col("period").isNotNull() & (F.col("period") != "")
    has_facility = (F.col("facility_id").isNotNull() & (F.col("facility_id") != "")
                    & (F.col("facility_id") != ds.ALL_FACILITIES))
    pages = materialize(requests.join(verdicts, "request_id", "left_semi").select(
        "request_id", "dataset",
        F.when(has_period, parse_period("period")).otherwise(F.lit(_NO_DAY).cast("date")).alias("key_day"),
        F.when(has_facility, F.col("facility_id")).otherwise(F.lit(_NO_PLANT)).alias("key_plant"),
        F.coalesce("page_offset", F.lit(0)).cast("long").alias("off"),
        F.coalesce("page_limit", F.lit(ds.DEFAULT_LIMIT)).cast("long").alias("lim")), "request-pages")
    rows = _every_row(gold)
    days = _day_positions(rows, materialize(pages.select("dataset", "key_plant").distinct(), "request-plants"))

    blocks = lambda first, end: F.explode(F.expr(f"sequence({first} div {_BLOCK}, ({end} - 1) div {_BLOCK})"))
    taken = (pages.withColumn("block", blocks("off", "off + lim"))
             .join(days.withColumn("block", blocks("before", "before + n")), ["dataset", "key_plant", "key_day", "block"])
             .where(f"block = greatest(off, before) div {_BLOCK}")            # the first block that both touch
             .withColumn("first", F.expr("greatest(off, before) - before + 1"))
             .withColumn("last", F.expr("least(off + lim, before + n) - before")).where("first <= last")
             .select("request_id", "dataset", "key_plant", "period", "first", "last",
                     (F.col("before") - F.col("off")).alias("shift")))
    taken = materialize(taken, "request-days")

    day = ["dataset", "key_plant", "period"]
    numbered = materialize(_numbered_days(rows, materialize(taken.select(*day).distinct(), "asked-days")), "asked-rows")
    places = taken.select("request_id", *day, "shift", F.explode(F.sequence("first", "last")).alias("place"))
    hit = join_small(places, numbered, [*day, "place"])
    return hit.select("request_id", (F.col("shift") + F.col("place")).cast("int").alias("row_no"), *_shown())


def answer_data_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the whole logged request table in one batch."""
    g = Gold(spark, folder)
    return answer_requests(landed.data_requests(spark, folder), g)
