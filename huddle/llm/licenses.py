"""Licence scanning: lines, stretches of words and whole texts against licence templates, by word bigrams.

A template matches when the Dice coefficient of the two sets of word bigrams
reaches the threshold. That is only possible for texts of nearly the template's
size, so a text is compared with the few templates whose size allows it.
Notices that wrap over several lines or stand inside a longer one are found as
stretches of words that begin with a bigram of the template. All of it is Spark
SQL expressions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import read_documents

#: Wordings by which texts name their licence: (licence, kind, wording).
TEMPLATES = [
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "permissive", "This file is licensed to you under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "permissive", "Released under the MIT License."),
    ("MIT", "permissive", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("BSD-3-Clause", "permissive", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "copyleft", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "copyleft", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "copyleft", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "non-commercial", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "reserved", "All rights reserved."),
]


def words(text: Column) -> Column:
    """The words of a text, in lower case and without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words of a text."""
    own = words(text)
    pairs = F.zip_with(own, F.slice(own, 2, F.size(own)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def template_table(spark: SparkSession, templates: list[tuple[str, str, str]], threshold: float) -> DataFrame:
    """One row for each template and size of text that can reach the threshold with it."""
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("license"), F.lit(kind).alias("kind"), F.lit(text).alias("wording")) for name, kind, text in templates]))
    sized = spark.range(1).select(rows.alias("t")).select("t.*", bigrams(F.col("t.wording")).alias("template"))
    # Of sets of a and b bigrams at most the smaller is shared: 2 min(a, b) / (a + b) >= threshold.
    own, ratio = F.size("template"), threshold / (2 - threshold)
    return sized.withColumn("size", F.explode(F.sequence(F.ceil(own * ratio - 1e-9).cast("int"), F.floor(own / ratio + 1e-9).cast("int")))).drop("wording")


def telling_words(pairs: set[str], needed: int) -> set[str]:
    """Long words of a template of which any text has one that shares ``needed`` of the template's bigrams."""
    told, left = set(), pairs
    for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
        if len(left) < needed:
            break
        if any(word in pair for pair in left):
            told.add(word)
            left = {pair for pair in left if word not in pair}
    return told


def find_stretches(source: DataFrame, templates: list[tuple[str, str, str]], threshold: float) -> DataFrame:
    """Stretches of words, across line breaks, that match a template: ``id``, ``license``, ``kind``, ``dice`` and the ``line`` on which they begin."""
    ratio, rows, told = threshold / (2 - threshold), [], set()
    for name, kind, wording in templates:
        own = re.findall(r"[^\W_]+", wording.lower())
        pairs = [f"{a} {b}" for a, b in zip(own, own[1:])]
        if pairs:
            template = sorted(set(pairs))
            needed = math.ceil(len(template) * ratio - 1e-9)
            told |= telling_words(set(template), needed)
            rows += [(start, name, kind, template, needed, math.ceil(len(pairs) / ratio)) for start in template]
    known = source.sparkSession.createDataFrame(rows, "start string, license string, kind string, template array<string>, needed int, most int")
    starts, longest = sorted({row[0] for row in rows}), max((row[-1] for row in rows), default=1)
    # Inside an array the text is put in lower case once, and not for each word.
    texts = source.where(F.exists(F.array(F.lower("text")), lambda lower: reduce(or_, [lower.contains(word) for word in sorted(told)], F.lit(False))))
    placed = lambda line, i: F.transform(F.filter(words(line), lambda w: w != ""), lambda w: F.struct(w.alias("word"), (i + 1).alias("line")))
    texts = texts.select("id", F.flatten(F.transform(F.split("text", r"\r?\n"), placed)).alias("words"))
    joined = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a["word"], F.lit(" "), b["word"]))
    texts = texts.select("id", F.col("words.line").alias("lines"), joined.alias("pairs"))
    begun = F.filter(F.transform("pairs", lambda pair, i: F.when(pair.isin(starts), i)), lambda i: i.isNotNull())
    stretch = lambda i: F.struct(F.get("lines", i).alias("line"), F.filter(F.slice("pairs", i + 1, longest), lambda pair: pair.isNotNull()).alias("pairs"))
    found = texts.select("id", F.explode(F.transform(begun, stretch)).alias("s")).select("id", "s.line", "s.pairs", F.get("s.pairs", F.lit(0)).alias("start"))
    found = found.join(F.broadcast(known), "start").withColumn("pairs", F.slice("pairs", F.lit(1), F.col("most")))
    found = found.where(F.size(F.array_intersect("pairs", "template")) >= F.col("needed"))

    def dice(size: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", F.lit(1), size))
        return 2 * F.size(F.array_intersect(own, F.col("template"))) / (F.size(own) + F.size("template"))

    best = F.array_max(F.transform(F.sequence("needed", F.size("pairs")), dice))
    return found.select("id", "license", "kind", best.alias("dice"), "line").where(F.col("dice") >= threshold)


def find_licenses(documents: DataFrame, id: str = "doc_id", text: str = "text", templates: list[tuple[str, str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Each licence that a row's text names, once: ``id``, ``license``, ``kind``, the best ``dice``, and the first ``line`` that names it, from 1.

    Where no line names it by itself, ``line`` is the one on which the best
    stretch of words begins, or 0 if only the text as a whole matches. Null and
    empty texts name none. Rows that repeat an id are merged.
    """
    spark = documents.sparkSession
    known = template_table(spark, templates, threshold)
    # No template has more characters than this; twice as many leave room for punctuation and markup.
    longest = 2 * max(len(wording) for _, _, wording in templates)
    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    lines = F.split("text", r"\r?\n")
    units = F.when(F.length("text") <= longest, F.concat(F.array(F.col("text")), lines)).otherwise(F.concat(F.array(F.lit(None).cast("string")), lines))
    # Every template has a bigram, and a bigram needs a blank or other mark between two words.
    found = source.select("id", F.posexplode(units).alias("line", "unit")).where("unit IS NOT NULL")
    sized = found.withColumn("own", bigrams(F.col("unit"))).withColumn("size", F.size("own"))
    shared = F.size(F.array_intersect("own", "template"))
    scored = sized.join(F.broadcast(known), "size").withColumn("dice", 2 * shared / (F.col("size") + F.size("template"))).where(F.col("dice") >= threshold)
    columns = ["id", "license", "kind", "dice", "line"]
    both = scored.select(*columns, F.lit(True).alias("whole")).union(find_stretches(source, templates, threshold).select(*columns, F.lit(False)))
    of_line, of_stretch = F.min(F.when(F.col("whole") & (F.col("line") > 0), F.col("line"))), F.min(F.when(~F.col("whole"), F.struct(-F.col("dice"), "line")))["line"]
    dice = F.coalesce(F.max(F.when(F.col("whole"), F.col("dice"))), F.max("dice"))
    return both.groupBy("id", "license", "kind").agg(dice.alias("dice"), F.coalesce(of_line, of_stretch, F.lit(0)).alias("line"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, one row for each document and licence."""
    return find_licenses(read_documents(spark, folder)).withColumnRenamed("id", "doc_id")
