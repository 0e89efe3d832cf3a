"""License scan by diagonal voting.

Every run of three words of every text is joined, by hash, to the places where
the templates hold the same three words.  A match votes for a diagonal: the
word of the text where the template would begin.  Votes of neighbouring
diagonals are merged, because an inserted or missing word shifts the rest of a
template, and a merged span counts once its words cover enough of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedstar.llm.tables import read_table, text_or_empty, written_rows

GRAM_WORDS = 3
#: Words by which an edit may shift the rest of a template, up to a quarter of the template.
SHIFT_WORDS = 4
#: Share of a template's words that a span must hold.
LEAST_COVERAGE = 0.6
#: Letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license by themselves; only whole occurrences count.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening sentences of license texts and notices; edited copies count too.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License": "apache-2",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "All rights reserved": "all-rights-reserved",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def words_of(text: Column) -> Column:
    """The words with A-Z in lower case.  Two letters beyond ASCII whose lower case is ASCII are kept apart."""
    plain = F.replace(F.replace(text, F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def grams_of(words: Column) -> Column:
    """Every run of GRAM_WORDS words, joined by spaces; none for shorter texts."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - GRAM_WORDS),
                       lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(GRAM_WORDS)]))
    return F.when(F.size(words) >= GRAM_WORDS, runs).otherwise(F.array().cast("array<string>"))


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template and gram.  Templates need at least GRAM_WORDS words."""
    entries = [F.struct(F.lit(n).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                        F.lit(text in phrases).alias("phrase"))
               for n, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    return (spark.range(1).select(F.inline(F.array(*entries)))
            .select("template", "label", "phrase", words_of(F.col("text")).alias("_words"))
            .select("template", "label", "phrase", F.size("_words").alias("template_words"),
                    F.posexplode(grams_of(F.col("_words"))).alias("at", "template_gram")))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> tuple[DataFrame, DataFrame]:
    """Two tables: every document with its number of words, and the license spans found.

    Documents have ``uid``, the id and ``n_words``.  Spans have ``uid``,
    ``label``, ``phrase`` (a whole phrase of ``phrases``), ``first_word``,
    ``end_word`` and ``coverage`` (0 to 1).  A NULL text has no words.
    """
    templates = template_grams(docs.sparkSession, phrases, notices)
    # The first element of each document has no gram: it carries the document itself.
    runs = (docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                        words_of(text_or_empty(text_col)).alias("_words"))
            .select("_row", "_id", F.size("_words").alias("n_words"),
                    F.posexplode(F.concat(F.array(F.lit(None).cast("string")), grams_of(F.col("_words"))))
                    .alias("_place", "_gram")))
    same = (F.xxhash64("_gram") == F.xxhash64("template_gram")) & (F.col("_gram") == F.col("template_gram"))
    found = written_rows(
        runs.join(F.broadcast(templates), same, "left").where("_gram is null or template is not null")
        .select("_row", "_id", "n_words", "template", "label", "phrase", "template_words", "at",
                (F.col("_place") - 1).alias("place")), "license-votes").drop("uid")

    template = ["_row", "template", "label", "phrase", "template_words"]
    diagonals = (found.where("template is not null").withColumn("diagonal", F.col("place") - F.col("at"))
                 .groupBy(*template, "diagonal")
                 .agg(F.collect_set("at").alias("votes"), F.min("place").alias("first_word"),
                      (F.max("place") + GRAM_WORDS).alias("end_word")))
    along = Window.partitionBy("_row", "template").orderBy("diagonal")
    shift = F.when(F.col("phrase"), 0).otherwise(F.least(F.lit(SHIFT_WORDS), F.floor(F.col("template_words") / 4)))
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > shift
    merged = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("_span", F.sum("_new").over(along))
              .groupBy(*template, "_span")
              .agg(F.flatten(F.collect_list("votes")).alias("votes"), F.min("first_word").alias("first_word"),
                   F.max("end_word").alias("end_word")))
    covered = F.size(F.array_distinct(F.flatten(
        F.transform("votes", lambda at: F.sequence(at, at + GRAM_WORDS - 1)))))
    spans = (merged.withColumn("coverage", covered / F.col("template_words"))
             .where(F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(LEAST_COVERAGE))
             .where(F.col("end_word") - F.col("first_word") <= F.col("template_words") * 1.5)
             .select(F.col("_row").alias("uid"), "label", "phrase", "first_word", "end_word", "coverage"))
    rows = found.where("template is null").select(F.col("_row").alias("uid"), F.col("_id").alias(id_col), "n_words")
    return rows, spans


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses each document names: places of whole phrases, and labels of phrases and notices."""
    docs, spans = license_spans(read_table(spark, folder, "documents"))
    start = F.when(F.col("phrase"), F.col("first_word"))
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = spans.groupBy("uid").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.max("coverage").alias("score"))
    return docs.join(found, "uid", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
