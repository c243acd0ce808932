"""Find licence notices in documents and name their licence family.

A notice may stand on one line or be wrapped over several, so single lines are judged as well as
passages that begin at a line and run on into the next ones.

A logistic regression over the words and word pairs of a paragraph separates licence families
from ordinary text. It is trained on notice templates with varied details, and on paragraphs of
the corpus itself for the *unknown* class. How sure a prediction must be is set on corpus
paragraphs that were kept from training, and a prediction only stands if the paragraph also
shares most of its wording with a template of the predicted family.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read_documents
from eventide.session import materialize

UNKNOWN = "unknown"

# Common notices by family; {v} stands for a version, {w} for what is licensed, {h} for a holder.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version {v}.",
        "{w} is released under the Apache License {v}.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "{w} is distributed under the terms of the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "creative-commons": [
        "Licensed under CC BY {v}.", "Licensed under CC BY-SA {v}.", "Licensed under CC BY-NC {v}.",
        "{w} is licensed under CC BY-ND {v}.",
        "{w} is licensed under a Creative Commons Attribution {v} International License.",
        "{w} is made available under the Creative Commons Attribution-NonCommercial-ShareAlike {v} licence.",
    ],
    "gpl": [
        "{w} is licensed under the GNU General Public License, version {v}.",
        "Released under the GNU GPL v{v} or later.",
        "Licensed under the GNU Lesser General Public License, version {v}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ],
    "mit": [
        "Released under the MIT License.", "{w} is licensed under the MIT license.",
        "Copyright (c) {h}. Distributed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.",
        "Licensed under the Mozilla Public License, version {v}.", "{w} is available under the MPL {v}.",
    ],
    "reserved": [
        "Copyright {h}. All rights reserved.", "© {h}. All rights reserved.",
        "No part of {w} may be reproduced without the prior written permission of {h}.",
    ],
}
VERSIONS = ("1.0", "2.0", "2.1", "3", "3.0", "4.0")
WORKS = ("This work", "This software", "The project", "This document", "The code", "This article")
HOLDERS = ("2014 the authors", "2021 the contributors", "2019 the publisher")

PASSAGE_WORDS = 32         # about the longest notice; how far a passage runs on over line breaks
SAMPLE_PARAGRAPHS = 4000   # distinct corpus lines used for the unknown class: half to train, half to calibrate
FEATURES = 1 << 12
FALSE_ALARMS = 0.001       # share of ordinary paragraphs that may pass for a notice before confirmation
MIN_WORDING = 0.6          # share of a template's words that must occur in the paragraph
LICENCE_WORDS = r"(?i)licen[cs]e|copyright|©|all rights|redistribut|\bCC BY|\bGPL\b|\bMPL\b|hereby granted|free software|reproduced without"
WRAPPED_LICENCE_WORDS = LICENCE_WORDS.replace(" ", r"\s+(?:[^\p{L}\s]+\s+)?")   # also across a line break


def words_of(text: Column) -> Column:
    """Lower-case words, without digits and punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}©]+"), lambda w: w != "")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, ``paragraph`` (line number from 0) and ``line`` of every line with a letter."""
    return docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("paragraph", "line")).where(F.col("line").rlike(r"\p{L}"))


def passages(docs: DataFrame) -> DataFrame:
    """doc_id, ``row`` (a number for each row of ``docs``), ``paragraph``, ``last`` (numbers of the
    first and last line) and ``words`` of everything that may be a notice.

    Those are all single lines with a letter. In texts with a typical licence word, which every
    wrapped notice has, they are also the next ``PASSAGE_WORDS`` words from the start of each
    line, up to a line without letters.
    """
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    lines = numbered.select("doc_id", "row", F.posexplode(_lines(F.col("text"))).alias("paragraph", "line"))
    single = lines.where(F.col("line").rlike(r"\p{L}")).select(
        "doc_id", "row", "paragraph", F.col("paragraph").alias("last"), words_of(F.col("line")).alias("words"))
    # Every line of a passage has a word, so this many lines suffice. A passage is cut at once,
    # so all passages of a long text take little more room than the text.
    ahead = lambda i: F.array_join(F.slice("lines", i + 1, PASSAGE_WORDS), "\n")
    block = lambda i: F.element_at(F.split(ahead(i), r"\n[^\p{L}\n]*(?:\n|\z)", 2), 1)
    passage = lambda line, i: F.regexp_extract(block(i), rf"\A(?:[^\p{{L}}]*\p{{L}}+){{1,{PASSAGE_WORDS}}}", 0)
    wrapped = (numbered.where(F.col("text").rlike(WRAPPED_LICENCE_WORDS)).select("doc_id", "row", _lines(F.col("text")).alias("lines"))
               .select("doc_id", "row", F.posexplode(F.transform("lines", passage)).alias("paragraph", "passage"))
               .where(F.col("passage").contains("\n") & F.substring_index("passage", "\n", 1).rlike(r"\p{L}")))
    return single.unionByName(wrapped.select(
        "doc_id", "row", "paragraph", (F.col("paragraph") + F.regexp_count("passage", F.lit("\n"))).alias("last"),
        words_of(F.col("passage")).alias("words")))


def _templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(family, notice) for family, all_ in NOTICES.items() for notice in all_],
                                 "family string, notice string")


def _examples(spark: SparkSession) -> DataFrame:
    """Every template with every combination of details it has room for."""
    filled = _templates(spark)
    for mark, values in (("{v}", VERSIONS), ("{w}", WORKS), ("{h}", HOLDERS)):
        options = F.when(F.col("notice").contains(mark), F.array(*[F.lit(v) for v in values])).otherwise(F.array(F.lit("")))
        filled = filled.select("family", F.explode(F.transform(options, lambda v: F.replace("notice", F.lit(mark), v))).alias("notice"))
    return filled.select(F.col("family").alias("label_name"), words_of(F.col("notice")).alias("words"))


def _ordinary_lines(docs: DataFrame) -> DataFrame:
    """``line`` and its hash ``h`` of ``SAMPLE_PARAGRAPHS`` distinct lines, chosen by hash from all
    paragraphs without typical licence words; a licence text has lines without any, so it is left
    out as a whole."""
    blocks = docs.select(F.explode(F.split("text", r"\n[^\p{L}\n]*\n")).alias("block"))
    lines = (blocks.where(~F.col("block").rlike(WRAPPED_LICENCE_WORDS)).select(F.explode(_lines(F.col("block"))).alias("line"))
             .where(F.col("line").rlike(r"\p{L}")).withColumn("h", F.xxhash64("line")))
    # Few lines outside the sample pass the threshold, so the final sort is small at any size.
    different = lines.agg(F.approx_count_distinct("h")).first()[0]
    share = F.pmod("h", F.lit(1_000_003)) / 1_000_003
    return (lines.where(share * different <= 1.5 * SAMPLE_PARAGRAPHS).distinct()
            .orderBy(F.pmod("h", F.lit(1_000_003)), "h", "line").limit(SAMPLE_PARAGRAPHS))


def train(docs: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its class names, and the probability a notice must reach."""
    spark = docs.sparkSession
    ordinary = _ordinary_lines(docs)
    ordinary = materialize(ordinary.select(F.lit(UNKNOWN).alias("label_name"), words_of(F.col("line")).alias("words"),
                                           (F.pmod("h", F.lit(2)) == 0).alias("train")))
    names = [UNKNOWN, *sorted(NOTICES)]
    label = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("label_name")).cast("double") - 1
    rows = _examples(spark).unionByName(ordinary.where("train").drop("train")).withColumn("label", label)
    # Every class counts the same, however many examples it has.
    rows = materialize(rows.withColumn("weight", 1000.0 / F.count("*").over(Window.partitionBy("label"))))
    model = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="f1"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="pairs", outputCol="f2"),
        VectorAssembler(inputCols=["f1", "f2"], outputCol="features"),
        LogisticRegression(maxIter=60, regParam=0.002, weightCol="weight"),
    ]).fit(rows.coalesce(4))
    doubt = predict(model, names, ordinary.where("NOT train")).approxQuantile("probability", [1 - FALSE_ALARMS], 0.0)
    return model, names, max([0.5, *doubt])


def predict(model: PipelineModel, names: list[str], rows: DataFrame) -> DataFrame:
    """Add the likeliest licence ``family`` and its ``probability`` to rows with ``words``."""
    keep = rows.columns
    scores = model.transform(rows).select(*keep, F.slice(vector_to_array("probability"), 2, len(names) - 1).alias("p"))
    best = F.array_max("p")
    family = F.element_at(F.array(*[F.lit(n) for n in names[1:]]), F.array_position("p", best).cast("int"))
    return scores.select(*keep, family.alias("family"), best.alias("probability"))


def _one_per_notice(found: DataFrame) -> DataFrame:
    """Of passages of one family that overlap, the single lines, or the best if all are wrapped."""
    of_text = Window.partitionBy("row", "family")
    in_order = of_text.orderBy("paragraph", "last").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("paragraph") > F.coalesce(F.max("last").over(in_order), F.lit(-1))
    grouped = found.withColumn("begins", begins.cast("int")).withColumn(
        "notice", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    of_notice = Window.partitionBy("row", "family", "notice")
    single = F.col("last") == F.col("paragraph")
    best = F.row_number().over(of_notice.orderBy(F.desc("wording"), F.desc("probability"), "paragraph"))
    return (grouped.withColumn("on_a_line", F.max(single).over(of_notice)).withColumn("place", best)
            .where(single | (~F.col("on_a_line") & (F.col("place") == 1))))


def find_notices(docs: DataFrame) -> DataFrame:
    """doc_id, ``paragraph`` (number of its first line, from 0), ``family``, ``probability`` and
    ``wording`` (share of the closest template's words found) of all licence notices in ``docs``
    (doc_id, text).

    NULL and empty texts have no paragraphs. Repeated rows are reported as often as they occur.
    An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    model, names, enough = train(docs)
    scored = predict(model, names, passages(docs))
    # The templates are a fixed list of a few dozen rows.
    templates = _templates(spark).select(F.col("family"), F.array_distinct(words_of(
        F.regexp_replace("notice", r"\{[vwh]\}", ""))).alias("template")).groupBy("family").agg(
        F.collect_list("template").alias("templates"))
    wording = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "words")) / F.size(t)))
    found = (scored.where(F.col("probability") >= enough).join(F.broadcast(templates), "family")
             .withColumn("wording", wording).where(F.col("wording") >= MIN_WORDING))
    found = materialize(found.select("doc_id", "row", "paragraph", "last", "family", "probability", "wording"))
    return _one_per_notice(found).select("doc_id", "paragraph", "family", "probability", "wording")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their family."""
    return find_notices(read_documents(spark, data_dir))
