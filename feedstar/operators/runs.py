"""Page outcomes, validation samples and the cutoff of a sequential fetch.

A refresh walks pages 0, 1, 2, ... and stops at the first page that ends it:
a refused key (403) or a failed validation aborts the run, a failed request
stops it with the pages before, an empty page stops it, and a data page is
kept and stops it when the records kept reach the advertised total or the page
is short.  Pages after the stop never count, whatever they hold.

Here every page is judged on its own row, running totals come from bounded
windows (``running_sums``), and the stopping page of each run is a plain
``min`` aggregate, so a run with very many pages is still spread over many
tasks.  Nothing is walked in a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.datasets import NATIONAL
from feedstar.operators.joins import join_small
from feedstar.operators.ordering import running_sums
from feedstar.sources.pages import computed_once

#: Seed and rate of the validation sample: a tenth of a page, at least one record.
SAMPLE_SEED = 42
SAMPLE_RATE = 0.1
#: Record count at which a capped refresh stops, at whole pages (the service client's safety brake).
SAFETY_CAP = 5000

#: Seconds that a page may take: two tries of ten.
PAGE_SECONDS = 20

#: What the cutoff needs to know of a judged page.
SUMMARY_COLUMNS = ["run_id", "page", "dataset", "outcome", "records", "total", "page_length", "fetched_at"]

FORBIDDEN, REQUEST_ERROR, INVALID, EMPTY, DATA = "forbidden", "request_error", "invalid", "empty", "data"
OK, PARTIAL, ABORTED = "ok", "partial", "aborted"


def fetched_ok() -> Column:
    return (F.col("status") == 200) & F.col("valid")


def sample_positions(seed: int = SAMPLE_SEED, rate: float = SAMPLE_RATE) -> Column:
    """Positions of the page's validation sample, as an array of ints.

    The max(1, floor(n * rate)) positions whose lowercase hex md5 of
    '<seed>:<run_id>:<page>:<pos>' is smallest; empty when the page has no
    records.  Computed inside the page row, so it needs no shuffle.
    """
    n = F.col("records")
    k = F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(float(rate))).cast("int"))
    prefix = F.concat_ws(":", F.lit(str(seed)), F.col("run_id").cast("string"), F.col("page").cast("string"))
    keyed = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(F.md5(F.concat_ws(":", prefix, i.cast("string"))).alias("h"), i.alias("pos")))
    ranked = F.slice(F.array_sort(keyed), 1, k)
    return F.when(fetched_ok() & (n > 0), F.transform(ranked, lambda x: x["pos"])).otherwise(
        F.array().cast("array<int>"))


def has_keys(record: Column, keys: list[str]) -> Column:
    """True when the record (VARIANT) is a JSON object holding every key (null values count)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.try_variant_get(record, f"$['{k}']", "variant").isNotNull()
    return cond


def required_keys_present(record: Column, dataset: Column) -> Column:
    """period and outage, plus facility unless the dataset is the national one."""
    base = has_keys(record, ["period", "outage"])
    fac = has_keys(record, ["facility"])
    return base & (fac | (dataset == F.lit(NATIONAL)))


def judge_pages(parsed: DataFrame) -> DataFrame:
    """Add sample (positions), sampled, missing and outcome to parsed pages."""
    with_sample = computed_once(parsed, "sample", sample_positions())
    missing = F.size(F.filter(
        F.col("sample"),
        lambda p: ~required_keys_present(F.element_at(F.col("data"), p + 1), F.col("dataset"))))
    judged = with_sample.withColumn("sampled", F.size("sample").cast("int")).withColumn(
        "missing", missing.cast("int"))
    outcome = (F.when(F.col("status") == 403, F.lit(FORBIDDEN))
               .when(~fetched_ok(), F.lit(REQUEST_ERROR))
               .when(F.col("missing") > 0, F.lit(INVALID))
               .when(F.col("records") == 0, F.lit(EMPTY))
               .otherwise(F.lit(DATA)))
    return judged.withColumn("outcome", outcome)


def run_cutoffs(judged: DataFrame, cap: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide what a sequential fetch keeps; returns (runs, pages).

    ``runs``: run_id, dataset, status, stop_page, pages_kept, records_kept,
    last_kept (last kept page, -1 when none).  ``pages``: one summary row per
    judged page with ``records_through`` (records on pages up to this one),
    ``contiguous`` (every earlier page was fetched) and ``ends`` (the page
    would stop a walk that reached it).
    With ``cap`` a data page also stops the run once (page+1)*page_length
    reaches it.
    """
    summary = judged.select(*SUMMARY_COLUMNS, F.lit(1).alias("present"))
    sums = running_sums(summary, ["run_id"], "page", ["records", "present"])
    contiguous = F.col("present_through") == F.col("page") + 1
    stops = (F.col("records_through") >= F.col("total")) | (F.col("records") < F.col("page_length"))
    if cap is not None:
        stops = stops | ((F.col("page") + 1).cast("long") * F.col("page_length") >= F.lit(cap))
    flagged = sums.withColumn("contiguous", contiguous).withColumn(
        "ends", (F.col("outcome") != DATA) | stops)
    per_run = flagged.groupBy("run_id").agg(
        F.max("dataset").alias("dataset"),
        F.max(F.when(F.col("contiguous"), F.struct("page", "records_through"))).alias("last"),
        F.min(F.when(F.col("contiguous") & F.col("ends"),
                     F.struct("page", "outcome", "records_through", "records"))).alias("stop"))
    # Without a flagged end, the last contiguous data page ends the run (no successor).
    nothing = F.col("last").isNull()
    flagged_end = F.col("stop").isNotNull()
    outcome = F.when(flagged_end, F.col("stop.outcome")).otherwise(F.lit(DATA))
    stop_page = F.when(flagged_end, F.col("stop.page")).otherwise(F.col("last.page"))
    through = F.when(flagged_end, F.col("stop.records_through")).otherwise(F.col("last.records_through"))
    aborted = outcome.isin(FORBIDDEN, INVALID)
    status = (F.when(nothing, F.lit(OK)).when(aborted, F.lit(ABORTED))
              .when(outcome == REQUEST_ERROR, F.lit(PARTIAL)).otherwise(F.lit(OK)))
    last_kept = (F.when(nothing | aborted, F.lit(-1))
                 .when(outcome == DATA, stop_page).otherwise(stop_page - 1))
    records_kept = (F.when(nothing | aborted, F.lit(0))
                    .when(outcome == DATA, through)
                    .otherwise(through - F.coalesce(F.col("stop.records"), F.lit(0))))
    runs = per_run.select(
        "run_id", "dataset", status.alias("status"), stop_page.cast("int").alias("stop_page"),
        (last_kept + 1).cast("int").alias("pages_kept"), records_kept.cast("long").alias("records_kept"),
        last_kept.cast("int").alias("last_kept"))
    return runs, flagged


def overdue_pages(flagged: DataFrame, seconds: int = PAGE_SECONDS) -> DataFrame:
    """Pages that a sequential fetch called for and that came late or never.

    ``flagged`` is the second table of ``run_cutoffs``.  A page that doesn't end its
    run calls for the next one, which is due ``seconds`` after its own fetch.  A
    missing page is overdue once any page was fetched after that.
    """
    now = flagged.agg(F.max("fetched_at")).first()[0]
    ended = flagged.where("contiguous and ends").groupBy("run_id").agg(F.min("page").alias("_end"))
    walked = join_small(flagged.where("contiguous"), ended, "run_id", "left").where("_end is null or page < _end")
    fetched = flagged.select("run_id", "page", F.col("fetched_at").alias("arrived_at"))
    due = F.col("fetched_at") + F.make_dt_interval(secs=F.lit(seconds))
    called = (walked.select("run_id", (F.col("page") + 1).alias("page"), "dataset", due.alias("due_at"),
                            F.col("records_through").cast("long").alias("records"))
              .join(fetched, ["run_id", "page"], "left"))
    return (called.where(F.coalesce("arrived_at", F.lit(now)) > F.col("due_at"))
            .select("run_id", "page", "dataset", "due_at", "arrived_at", "records"))
