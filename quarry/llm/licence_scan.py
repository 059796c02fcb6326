"""Find licence texts and notices in documents.

Passages of a text are normalised to lower-case words and compared with licence
templates by the Dice coefficient of their sets of word bigrams.  Two sets can only be
that alike if their sizes are, so a template is filed under each size that could match
it and meets only passages of such a size.

A passage is a line, the whole text, or a run of as many words as a template has,
within a line or across lines.  A run starts where one of the template's rarer bigrams
puts its start, in texts that hold enough of these bigrams for a match.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import stored
from quarry.llm.words import row_key

#: Full licence texts, one file each, named by SPDX identifier.
LICENCE_TEXTS = Path(__file__).parent / "licences"

#: Common short notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]


def notice_templates(spark: SparkSession) -> DataFrame:
    """Short notices and full licence texts: (licence, template)."""
    texts = [(f.stem, f.read_text("utf-8")) for f in sorted(LICENCE_TEXTS.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + texts, "licence string, template string")


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


#: Template rows up to which the table of templates is sent to all executors.
MOST_BROADCAST_ROWS = 100_000


def _bigrams(words: Column) -> Column:
    """Neighbouring word pairs as hashes, with the passage's start as a word before the first."""
    pairs = lambda ws: F.zip_with(F.concat(F.array(F.lit("")), F.slice(ws, 1, F.greatest(F.size(ws) - 1, F.lit(0)))), ws, lambda a, b: F.xxhash64(a, b))
    return F.element_at(F.transform(F.array(words), pairs), 1)  # computes the words once


def _small(df: DataFrame) -> DataFrame:
    """A table derived from the templates, worked out once and sent to all tasks if small."""
    df = stored(df, "licence-templates")
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def _rare_bigrams(templates: DataFrame, low: float) -> DataFrame:
    """The rarer half of each template's bigrams: ``template``, ``length`` (its words),
    ``bigram``, ``offset`` and ``need``.

    A match shares the part ``low`` of a template's bigrams, so it can miss only the
    rest: of these bigrams it has at least ``need``.  Bigrams count as rare if they
    occur once in the template and have long words.
    """
    size = F.size(F.array_distinct(_bigrams(F.col("words"))))
    measured = templates.select(
        F.xxhash64("words").alias("template"), F.size("words").alias("length"), (F.ceil(size * low - 1e-9) - 1).alias("shared"),
        F.zip_with(_bigrams(F.col("words")), "words", lambda b, w: F.struct(b.alias("bigram"), F.length(w).alias("long"))).alias("pairs"))
    pairs = measured.select("template", "length", "shared", F.posexplode("pairs"))
    of_template = Window.partitionBy("template")
    ranked = (
        pairs.where("pos > 0").groupBy("template", "length", "shared", "col.bigram").agg(
            F.count(F.lit(1)).alias("times"), F.min("pos").alias("pos"), F.max("col.long").alias("long"))
        .withColumn("n", F.count(F.lit(1)).over(of_template))
        .withColumn("rank", F.row_number().over(of_template.orderBy("times", F.desc("long"), "bigram")))
        .withColumn("rare", F.greatest(F.ceil(F.col("n") / 2), F.col("n") - F.col("shared") + 1)))
    return ranked.where("shared > 0 and rank <= rare").select(
        "template", "length", "bigram", F.col("pos").alias("offset"), (F.col("rare") - F.col("n") + F.col("shared")).alias("need"))


def _likely_starts(keyed: DataFrame, templates: DataFrame, low: float) -> DataFrame:
    """Where licences may start: ``_row``, ``start`` and ``length`` in words.  A text without
    a row here has too few of every template's rare bigrams for any of its passages to match."""
    pairs = keyed.select("_row", F.posexplode(_bigrams(normal_words(F.col("_text")))).alias("at", "bigram"))
    return stored(
        pairs.join(_small(_rare_bigrams(templates, low)), "bigram")
        .groupBy("_row", "template", "length", "need").agg(
            F.count_distinct("bigram").alias("found"), F.collect_set(F.greatest(F.col("at") - F.col("offset"), F.lit(0))).alias("starts"))
        .where("found >= need").select("_row", "length", F.explode("starts").alias("start")).distinct(), "licence-starts")


def _passages(likely: DataFrame, starts: DataFrame, id_col: str) -> DataFrame:
    """The ``words`` of whole texts, of their lines, and of the runs that begin at ``starts``."""
    whole = likely.select(id_col, F.explode(F.array_distinct(F.concat(F.array("_text"), F.split("_text", "\n")))).alias("passage"))
    words = likely.distinct().select(id_col, "_row", F.posexplode(normal_words(F.col("_text"))).alias("at", "word"))
    runs = words.join(starts.withColumn("at", F.explode(F.expr("sequence(start, start + length - 1)"))), ["_row", "at"]).groupBy(
        id_col, "_row", "start", "length").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("run"))
    return (whole.select(id_col, normal_words(F.col("passage")).alias("words")).where(F.size("words") > 0)
            .unionByName(runs.select(id_col, F.col("run.word").alias("words"))))


def scan_licences(docs: DataFrame, templates: DataFrame | None = None, least_dice: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found: the id, ``licence``, ``dice`` (of the
    closest passage) and ``n_passages`` (different passages that match).

    ``templates`` holds (licence, template); one of a single word says too little and
    is never found.  Of several licences that fit a passage the closest counts, ties by name.  Null and empty texts hold none; repeated ids are one document.
    """
    templates = notice_templates(docs.sparkSession) if templates is None else templates
    templates = templates.where("template is not null").select("licence", normal_words(F.col("template")).alias("words")).where(F.size("words") > 0)
    low, high = least_dice / (2 - least_dice), (2 - least_dice) / least_dice
    pairs = templates.select("licence", F.xxhash64("words").alias("template"), F.array_distinct(_bigrams(F.col("words"))).alias("of_template"))
    filed = _small(pairs.select("licence", "template", F.explode(F.sequence(
        F.ceil(F.size("of_template") * low - 1e-9).cast("int"), F.floor(F.size("of_template") * high + 1e-9).cast("int"))).alias("size")))
    pairs = _small(pairs.select("template", "of_template").dropDuplicates(["template"]))
    keyed = docs.select(id_col, row_key(docs, id_col, text_col).alias("_row"), F.col(text_col).alias("_text")).where(F.length("_text") > 0)
    starts = _likely_starts(keyed, templates, low)
    likely = stored(keyed.join(starts.select("_row").distinct(), "_row", "left_semi"), "licence-texts")
    passages = _passages(likely, starts, id_col).select(
        id_col, F.array_distinct(_bigrams(F.col("words"))).alias("of_passage")).withColumn("size", F.size("of_passage"))
    dice = 2 * F.size(F.array_intersect("of_passage", "of_template")) / (F.col("size") + F.size("of_template"))
    best = (
        passages.join(filed, "size").join(pairs, "template").withColumn("dice", dice).where(F.col("dice") >= least_dice)
        .groupBy(id_col, F.xxhash64("of_passage").alias("passage")).agg(F.min(F.struct((-F.col("dice")).alias("distance"), "licence", "dice")).alias("best")))
    return best.groupBy(id_col, F.col("best.licence").alias("licence")).agg(
        F.max("best.dice").alias("dice"), F.count(F.lit(1)).alias("n_passages"))
