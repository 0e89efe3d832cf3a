"""Finds secrets in texts: by patterns, and by how random a string looks.

Passwords, access keys and long hexadecimal numbers follow patterns.  Other keys
are only recognised by their letters: two Markov models give the chance of each
character after the one before, one for random strings and one for ordinary
identifiers.  A long string is a secret if the first model explains it so much
better that the logarithm of their ratio exceeds a threshold.

The models learn from labelled samples: strings drawn evenly from the alphabets
that keys use, and the words of a bounded number of documents, without what the
patterns find there.

Everything is a DataFrame expression.  A regular expression cuts a text into
matches and the gaps between them, whose lengths give the places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedstar.llm.tables import read_table, text_or_empty
from feedstar.session import materialize

#: Each kind's pattern, the group that holds the secret and the fewest characters of that group.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
}
#: Strings that the models judge, and the name of those that look random.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
RANDOM = "random"
#: How much more likely a string must be under the model of random strings, as a natural logarithm.
LEAST_RATIO = 20.0

#: The models treat all separators as one character.
SEPARATORS = "+/=-"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_"
#: Random strings of each alphabet, and about how many documents (of at most so many characters) lend their words.
SAMPLE_STRINGS, SAMPLE_DOCUMENTS, SAMPLE_CHARS = 2_000, 1_000, 10_000


def matches(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """The pattern's matches in order, with the gap before each, their sizes and whether they are long enough."""
    whole, secret = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.split(text, pattern, -1)
    sized = F.zip_with(whole, secret, lambda match, value: F.struct(
        F.char_length(match).alias("size"), (F.char_length(value) >= least).alias("kept"), match.alias("match")))
    one = lambda match, i: F.struct(
        F.lit(number).alias("kind"), i.alias("place"), F.char_length(F.get(gaps, i)).alias("gap"),
        match["size"].alias("size"), match["kept"].alias("kept"), match["match"].alias("match"))
    return F.when(text.rlike(pattern), F.transform(sized, one))


def pairs_of(value: Column) -> Column:
    """Every two neighbouring characters of a string, separators being equal."""
    letters = F.split(F.translate(value, SEPARATORS, "_" * len(SEPARATORS)), "")
    return F.zip_with(letters, F.slice(letters, F.lit(2), F.size(letters)), lambda a, b: F.concat(a, b))


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Samples for the models: ``value`` and whether it is ``random``."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    keys = docs.sparkSession.range(SAMPLE_STRINGS).select(F.explode(F.array(
        digest, F.base64(F.unhex(digest)), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))).alias("value"))
    # Hashes are even, so their lowest share picks about as many documents as it should, without a sort.
    lowest = min(int(SAMPLE_DOCUMENTS / max(docs.count(), 1) * 2**64) - 2**63, 2**63 - 1)
    text = text_or_empty(text_col)
    teachers = (docs.select(F.xxhash64(id_col, text_col).alias("_hash"), text.alias("_text"))
                .where(F.col("_hash") <= lowest)
                .where(F.char_length("_text") <= SAMPLE_CHARS).dropDuplicates(["_hash"]))
    ordinary = F.col("_text")
    for pattern, _, _ in PATTERNS.values():
        ordinary = F.regexp_replace(ordinary, pattern, " ")
    words = teachers.select(F.explode(F.regexp_extract_all(ordinary, F.lit("[A-Za-z0-9]+"), F.lit(0))).alias("_word"))
    # Identifiers join words by separators or capitals, and constants are written in capitals.
    joined = F.concat(F.lit("_"), "_word", F.lit("_"))
    humps = F.concat("_word", F.initcap("_word"))
    return keys.withColumn("random", F.lit(True)).unionByName(
        words.select(F.explode(F.array(joined, F.upper(joined), humps)).alias("value"), F.lit(False).alias("random")))


def pair_ratios(samples: DataFrame) -> DataFrame:
    """Per two characters (``pair``) the logarithm of how much likelier the second is in random strings (``ratio``).

    Every pair of the alphabet counts once more for both labels, so the table is
    complete and has a row per pair.
    """
    letters = F.split(F.lit(ALPHABET), "")
    every = (samples.sparkSession.range(1).select(F.explode(letters).alias("a"))
             .select("a", F.explode(letters).alias("b")).select(F.concat("a", "b").alias("pair"))
             .select("pair", F.explode(F.array(F.lit(True), F.lit(False))).alias("random")))
    seen = samples.select(F.explode(pairs_of(F.col("value"))).alias("pair"), "random").where(F.char_length("pair") == 2)
    count = lambda label: F.count(F.when(F.col("random") == label, 1))
    counts = (seen.unionByName(every).groupBy("pair")
              .agg(count(True).alias("in_random"), count(False).alias("in_ordinary")))
    first = Window.partitionBy(F.substring("pair", 1, 1))
    chance = lambda n: F.col(n) / F.sum(n).over(first)
    return counts.select("pair", F.log(chance("in_random") / chance("in_ordinary")).alias("ratio"))


def secret_spans(docs: DataFrame, samples: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: every document (``uid`` and its id), and the secrets found.

    Secrets have ``uid``, ``kind`` (of PATTERNS, or RANDOM), ``start`` and ``end``
    in code points.  Random strings that overlap a pattern's match are left out.
    ``samples`` (``value``, ``random``) replaces the samples taken from ``docs``.  A
    NULL text has no secrets; repeated rows are separate documents.
    """
    if samples is None:
        samples = labelled_strings(docs, id_col, text_col)
    ratios = materialize(pair_ratios(samples), "pair-ratios")
    searched = [matches(F.col("_text"), n, *pattern)
                for n, pattern in enumerate([*PATTERNS.values(), (CANDIDATE, 0, 1)])]
    # The first element of each document stands for the document itself.
    itself = F.array(F.struct(F.lit(-1).alias("kind"), *[F.lit(0).alias(c) for c in ("place", "gap", "size")],
                              F.lit(True).alias("kept"), F.lit("").alias("match")))
    found = materialize(
        docs.select(F.monotonically_increasing_id().alias("uid"), F.col(id_col).alias("_id"),
                    text_or_empty(text_col).alias("_text"))
        .select("uid", "_id", F.explode(F.concat(itself, *[F.coalesce(s, F.slice(itself, 1, 0)) for s in searched])).alias("m"))
        .select("uid", F.when(F.col("m.kind") < 0, F.col("_id")).alias("_id"), "m.*"), "secret-matches")

    is_random = F.col("kind") == len(PATTERNS)
    upto = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("uid", "kind").orderBy("place"))
    placed = (found.where("kind >= 0").withColumn("end", upto).where("kept")
              .select("uid", "kind", "place", (F.col("end") - F.col("size")).alias("start"), "end"))
    # Lines drawn from separators, and numbers, are no keys.
    lettered = found.where(is_random & F.col("match").rlike("[A-Za-z]"))
    likely = (lettered.select("uid", "place", F.explode(pairs_of(F.col("match"))).alias("pair")).where("pair <> '__'")
              .join(F.broadcast(ratios), "pair")              # len(ALPHABET)^2 rows
              .groupBy("uid", "place").agg(F.sum("ratio").alias("ratio")).where(F.col("ratio") >= LEAST_RATIO))
    spans = placed.where(~is_random).unionByName(
        placed.where(is_random).join(likely.select("uid", "place"), ["uid", "place"]))

    in_text = Window.partitionBy("uid").orderBy("start", "kind")
    before = F.max(F.when(~is_random, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(~is_random, F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    overlaps = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    name = F.element_at(F.array(*map(F.lit, [*PATTERNS, RANDOM])), F.col("kind") + 1)
    return (found.where("kind < 0").select("uid", F.col("_id").alias(id_col)),
            spans.withColumn("_overlaps", overlaps).where(~is_random | ~F.col("_overlaps"))
            .select("uid", name.alias("kind"), "start", "end"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of each document: how many of each pattern, and the places of all."""
    docs, spans = secret_spans(read_table(spark, folder, "documents"))
    order = F.array_position(F.array(*map(F.lit, [*PATTERNS, RANDOM])), F.col("kind"))
    place = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("text"))
    by_pattern = F.col("kind") != RANDOM
    joined = lambda places: F.array_join(F.transform(F.array_sort(places), lambda p: p["text"]), ",")
    found = spans.groupBy("uid").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in PATTERNS],
        joined(F.collect_list(F.when(by_pattern, place))).alias("base"), joined(F.collect_list(place)).alias("spans"))
    return docs.join(found, "uid", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
