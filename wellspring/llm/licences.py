"""Licence statements in documents: a trained paragraph classifier, confirmed by templates.

A logistic regression over hashed single words and word pairs names the
licence family of each paragraph or none. It learns from varied templates
and from paragraphs of the corpus itself. A second, one-dimensional
regression on paragraphs held out of the first turns its odds into calibrated
probabilities that a paragraph is a licence statement at all. What passes
must also share its five-word shingles with a template of that family, or is
reported as a statement of an unknown licence.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.tables import saved


def _under(*names: str) -> list[str]:
    """Usual short statements that name a licence."""
    return [f"{verb} under {the}{name}." for name in names for verb in ("Licensed", "Released", "Distributed", "Available", "Published") for the in ("the ", "the terms of the ")]


#: Opening or usual statements of public licences, by family.
TEMPLATES = {
    "Apache": [
        *_under("Apache License"),
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD": [
        *_under("BSD License", "3-Clause BSD License"),
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "Creative Commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "GPL": [
        *_under("GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License"),
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "ISC": [
        *_under("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        *_under("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "MPL": [*_under("Mozilla Public License"), "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
FAMILIES = ["none", *TEMPLATES]
SHINGLE = 5
SIMILARITY = 0.8
FEATURES = 1 << 14
#: A statement that fits no template has to be so likely, and to name a licence.
UNKNOWN, SURE, NAMING = "unknown", 0.9, r"(?i)\blicen[cs]e"
#: Each template has several of the telling words.
TELLING = r"(?i)licen[cs]|software|source|permi|public|copy|CC BY"
#: Variants made of each template, and about how many corpus paragraphs are taken as examples of other text.
VARIANTS, OTHERS = 60, 4000


def _words(text: Column) -> Column:
    """Lower-case words; digits read as 0, so that versions and years don't matter."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"\d+", "0"), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """The runs of SHINGLE words; the whole sequence when it is shorter."""

    def cut(words: Column) -> Column:
        runs = F.transform(words, lambda w, i: F.when(i <= F.size(words) - SHINGLE, F.concat_ws(" ", w, *(F.get(words, i + n) for n in range(1, SHINGLE)))))
        return F.when(F.size(words) < SHINGLE, F.array(F.array_join(words, " "))).otherwise(F.array_compact(runs))

    # As the element of an array the words are computed once and not for each use.
    return F.transform(F.array(words), cut)[0]


def _features(df: DataFrame) -> DataFrame:
    grams = NGram(n=2, inputCol="words", outputCol="pairs").transform(df).withColumn("grams", F.concat("words", "pairs"))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(grams).drop("pairs", "grams")


class Templates:
    """The shingles of each template, cut as those of paragraphs are; to Spark they are constants."""

    def __init__(self, spark: SparkSession):
        texts = spark.createDataFrame([(f, t) for f, texts in TEMPLATES.items() for t in texts], "family string, text string")
        rows = texts.select("family", _words(F.col("text")).alias("words")).select("family", F.array_distinct(_shingles(F.col("words"))).alias("shingles")).collect()
        self.known = sorted({shingle for row in rows for shingle in row["shingles"]})
        self.every = F.from_json(F.lit(json.dumps(self.known)), "array<string>")
        self.each = F.from_json(F.lit(json.dumps([row.asDict() for row in rows])), "array<struct<family: string, shingles: array<string>>>")

    def nearest(self, shingles: Column, family: Column | None = None) -> Column:
        """Largest share of a template's shingles that `shingles` holds, of all templates or those of one family."""
        templates = self.each if family is None else F.filter(self.each, lambda t: t["family"] == family)
        shares = F.transform(templates, lambda t: F.size(F.array_intersect(shingles, t["shingles"])) / F.size(t["shingles"]))
        return F.coalesce(F.array_max(shares), F.lit(0.0))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph from 0, statement, words) for each line with a word."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("paragraph", "statement"))
    return lines.withColumn("words", _words(F.col("statement"))).where(F.size("words") > 0)


def wrapped_statements(docs: DataFrame, templates: Templates) -> DataFrame:
    """Rows as of `paragraphs` for statements wrapped over lines, none of which holds a template alone.

    Shingles are cut across the ends of lines. Neighbouring lines that share in
    a template's shingle belong together, however many they are.
    """
    rows = docs.where(F.col("text").rlike(TELLING)).select("doc_id", F.split("text", "\n", -1).alias("lines"))
    rows = rows.withColumn("words", F.flatten(F.transform("lines", lambda line, i: F.transform(_words(line), lambda w: F.struct(w.alias("word"), i.alias("line"))))))

    def hit(word: Column, i: Column) -> Column:
        run = [word, *(F.get("words", i + n) for n in range(1, SHINGLE))]
        return F.struct(run[0]["line"].alias("first"), run[-1]["line"].alias("last"), F.concat_ws(" ", *(w["word"] for w in run)).alias("shingle"))

    rows = rows.withColumn("hits", F.filter(F.transform("words", hit), lambda h: h["last"].isNotNull() & h["shingle"].isin(templates.known)))
    # A shingle across the end of a line ties it to the next one.
    apart = lambda before, after: F.coalesce(after["first"] > before["last"], F.lit(True))
    first = F.transform(F.filter("hits", lambda h, i: apart(F.get("hits", i - 1), h)), lambda h: h["first"])
    last = F.transform(F.filter("hits", lambda h, i: apart(h, F.get("hits", i + 1))), lambda h: h["last"])
    runs = rows.select("doc_id", "lines", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("run")).where("run.last > run.first")
    parts = runs.select("doc_id", F.col("run.first").alias("paragraph"), F.slice("lines", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + 1).alias("part"))
    joined = parts.withColumn("statement", F.array_join("part", "\n")).withColumn("words", _words(F.col("statement")))
    alone = F.exists("part", lambda line: templates.nearest(_shingles(_words(line))) >= SIMILARITY)
    return joined.where((templates.nearest(_shingles(F.col("words"))) >= SIMILARITY) & ~alone).drop("part")


def learn_licences(docs: DataFrame, templates: Templates) -> tuple[LogisticRegressionModel, float, float]:
    """The classifier, and the slope and offset that turn its licence odds into calibrated log odds."""
    spark = docs.sparkSession
    examples = spark.createDataFrame([(float(FAMILIES.index(f)), t) for f, texts in TEMPLATES.items() for t in texts], "label double, statement string")
    varied = examples.select("label", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("v"), _words(F.col("statement")).alias("words"))
    # Each variant but the first lacks about one word in twelve.
    varied = varied.withColumn("words", F.expr("filter(words, (w, i) -> v = 0 or pmod(xxhash64(w, i, v), 12) > 0)"))
    total = docs.agg(F.sum(F.size(F.split("text", "\n", -1)))).first()[0] or 0
    chosen = F.pmod(F.xxhash64("doc_id", "paragraph", "statement"), F.lit(1_000_003)) < 1_000_003 * min(1.0, OTHERS / max(total, 1))
    # Licence statements and pieces of them among the examples of other text would teach the opposite.
    licence = F.arrays_overlap(_shingles(F.col("words")), templates.every)
    others = paragraphs(docs).where(chosen).where(~licence)
    rows = varied.select("label", "v", "words").union(others.select(F.lit(0.0), F.pmod(F.xxhash64("statement"), F.lit(VARIANTS)).cast("int"), "words"))
    rows = saved(rows, "licence-examples")
    learned, held = (_features(rows.where(f"v % 4 {sign} 3")) for sign in ("<>", "="))
    model = LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial").fit(learned)
    odds = _scored(model, held).select((F.col("label") > 0).cast("double").alias("label"), array_to_vector(F.array("odds")).alias("features"))
    scale = LogisticRegression(maxIter=40, regParam=1e-3).fit(odds)
    return model, float(scale.coefficients[0]), float(scale.intercept)


def _scored(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """With the likeliest licence family and the log odds of any licence against none."""
    chances = model.transform(df).withColumn("chances", vector_to_array("probability"))
    none = F.least(F.greatest(F.col("chances")[0], F.lit(1e-12)), F.lit(1 - 1e-12))
    named = F.slice("chances", 2, len(FAMILIES) - 1)
    family = F.array(*map(F.lit, TEMPLATES))[F.array_position(named, F.array_max(named)).cast("int") - 1]
    return chances.select(*df.columns, family.alias("family"), (F.log(1 - none) - F.log(none)).alias("odds"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence statements: doc_id, paragraph (line number from 0), family, probability, similarity and statement.

    A paragraph is a line, or several where a statement is wrapped over them; it
    then has the number of the first. It is reported if it is more likely than
    not a licence statement and has at least 0.8 of the five-word shingles of a
    template of its family. One that speaks of licences and is a statement with a
    probability of 0.9 or more, but fits no template, has the family `unknown`.
    Documents without a statement have no row, null and blank texts among
    them; repeated rows are reported each time. Other columns are ignored.
    """
    templates = Templates(docs.sparkSession)
    model, slope, offset = learn_licences(docs, templates)
    # A line without a telling word can neither fit a template nor name a licence.
    lines = paragraphs(docs.where(F.col("text").rlike(TELLING)).select("doc_id", "text")).where(F.col("statement").rlike(TELLING))
    found = _scored(model, _features(lines.union(wrapped_statements(docs, templates))))
    found = found.withColumn("probability", 1 / (1 + F.exp(-(slope * F.col("odds") + offset)))).where("probability > 0.5")
    found = found.withColumn("shingles", _shingles(F.col("words")))
    found = found.withColumn("similarity", templates.nearest(F.col("shingles"), F.col("family"))).withColumn("nearest", templates.nearest(F.col("shingles")))
    unknown = (F.col("nearest") < SIMILARITY) & (F.col("probability") >= SURE) & F.col("statement").rlike(NAMING)
    family = F.when(F.col("similarity") >= SIMILARITY, F.col("family")).when(unknown, F.lit(UNKNOWN))
    return found.withColumn("family", family).where("family is not null").select("doc_id", "paragraph", "family", "probability", "similarity", "statement")
