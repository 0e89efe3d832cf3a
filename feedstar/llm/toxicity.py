"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are densities and rates of a whole text: words of a lexicon,
words whose beginning is in the lexicon, how close they stand to the second
person, capitals, punctuation and obfuscated spellings.  The lexicon holds a
few general insults, and the words and word beginnings that set toxic training
texts apart, so it follows the labels' languages.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.labelled import labelled_sample
from feedstar.llm.tables import read_table, text_or_empty
from feedstar.session import materialize

#: Most labelled documents that the model is fitted on.
TRAINING_ROWS = 8_000
THRESHOLD = 0.7
LEXICON_SIZE = 200
#: Letters of a word's beginning.
STEM = 4
#: Words to either side in which a second-person word counts as near.
NEAR = 5

INSULTS = frozenset("asshole bastard bitch clown cretin disgusting dumb filth garbage idiot imbecile jerk loser moron "
                    "pathetic scum stupid trash vermin worthless".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
                          "vos tú ti tus usted ustedes vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORDS = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"(?<!\S)(?=\S*[^\W\d_])(?=\S*[013457@$!]\S*[^\W\d_])[^\W_][\w@$!]+")
CAPITALS = re.compile(r"\b[A-Z]{3,}\b")


def learned_lexicon(sample: pd.DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word beginnings that are far more frequent among toxic texts, the strongest first."""
    found = []
    toxic = sample["label"] > 0
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    for cut in (None, STEM):
        counts = {True: Counter(), False: Counter()}
        for text, label in zip(sample["text"], toxic):
            words = WORDS.findall(text.lower())
            counts[bool(label)].update({w[:cut] for w in words if cut is None or len(w) > cut})
        strength = {}
        for word, n in counts[True].items():
            odds = math.log((n + 0.1) / (n_toxic + 1) / ((counts[False][word] + 0.1) / (n_clean + 1)))
            if n >= 3 and odds > 2.5:
                strength[word] = n * odds
        found.append(frozenset(sorted(strength, key=lambda w: (-strength[w], w))[:LEXICON_SIZE]))
    return found[0], found[1]


def features(text: str, lexicon: frozenset[str], stems: frozenset[str]) -> list[float]:
    """The dense features of one text; all zero for an empty one."""
    words = WORDS.findall(text.lower())
    n = len(words)
    if not n:
        return [0.0] * 11
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    learned = [i for i, w in enumerate(words) if w in lexicon]
    begun = [i for i, w in enumerate(words) if w[:STEM] in stems]
    hits = sorted({*insults, *learned, *begun})
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    disguised = DISGUISED.findall(text) if any(c in text for c in "013457@$") else []
    revealed = sum(w.lower().translate(DISGUISES) in INSULTS or w.lower().translate(DISGUISES) in lexicon
                   for w in disguised)
    marks = text.count("!") + text.count("?")
    return [len(insults) / n, len(learned) / n, len(begun) / n, float(len(hits)), near / n,
            len(CAPITALS.findall(text)) / n, marks / n, (text.count("*") + text.count("#") + text.count("$")) / n,
            len(disguised) / n, float(revealed), math.log(n)]


def with_features(docs: DataFrame, text: Column, lexicon: frozenset[str], stems: frozenset[str]) -> DataFrame:
    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t, lexicon, stems))

    return docs.withColumn("_features", array_to_vector(dense(text)))


def toxicity_scores(docs: DataFrame, training: DataFrame, text_col: str = "text", seed: int = 7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD on), other columns untouched.

    Columns that already have these two names are replaced.  Repeated rows each get their score.
    ``training`` has ``doc_id``, ``text`` and ``label`` and is bounded.  A third of it isn't
    seen by the lexicon or the trees and calibrates them.  With labels of one
    kind only, every text gets that label's share as its score.  NULL counts
    as the empty text.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(3))
    sample = training.where(part > 0).select("text", "label").toPandas()
    share = training.agg(F.avg("label")).first()[0] or 0.0
    if sample["label"].nunique() < 2 or training.where(part == 0).select("label").distinct().count() < 2:
        return docs.withColumn("score", F.lit(float(share))).withColumn(
            "predicted", F.lit(int(share >= THRESHOLD)))
    lexicon, stems = learned_lexicon(sample)
    rows = materialize(with_features(training, F.col("text"), lexicon, stems)
                       .select("_features", "label", part.alias("part")).coalesce(4), "toxicity-features")
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=15, maxDepth=3, seed=seed,
                          predictionCol="_tree").setRawPredictionCol("_raw").setProbabilityCol("_probability")
    model = trees.fit(rows.where("part > 0").coalesce(1))
    raw = vector_to_array(F.col("_probability"))[1]
    curve = IsotonicRegression(featuresCol="_chance", labelCol="label", predictionCol="_calibrated").fit(
        model.transform(rows.where("part = 0")).withColumn("_chance", raw))
    scored = curve.transform(model.transform(with_features(docs, text_or_empty(text_col), lexicon, stems))
                             .withColumn("_chance", raw))
    return (scored.withColumn("score", F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0)))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
            .drop("_features", "_tree", "_raw", "_probability", "_chance", "_calibrated"))


def held_out() -> Column:
    """One document in three, chosen by its id, teaches nothing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    training = labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", held_out(), TRAINING_ROWS)
    return toxicity_scores(docs, training).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
