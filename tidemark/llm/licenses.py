"""License notices in texts, found by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the places where the
same pair stands in a template. The offset between both places is the hit's diagonal: a
copy of a template gives many hits on one diagonal, and on neighbouring ones where words
were added or left out. Diagonals with enough hits are merged with their neighbours, and
what covers enough of a template is a notice. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import tables


class Template(NamedTuple):
    """A wording that stands for a license; a phrase counts only if all of its words stand consecutively."""

    label: str
    text: str
    is_phrase: bool = False


PHRASES = [
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
]
#: Openings and usual short forms of common licenses.
NOTICES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
             "except in compliance with the License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation"),
    Template("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]
#: Word pairs of a template, at most: each has a bit of its own in one number.
MOST_PAIRS = 63
#: Hits that a diagonal needs to count, unless all pairs of the template are fewer.
LEAST_HITS = 3
#: Words by which neighbouring diagonals of one notice may be apart, and the share of a template that a notice covers.
DRIFT, COVERED = 3, 0.7


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and other signs beyond ASCII; only A to Z are lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def pairs_of(rows: DataFrame, words: str = "words") -> DataFrame:
    """A row for each word of ``words``: its place ``at``, and the hash and text of it and the next word.

    One more row, with the empty pair, follows the last word; its place is the number of words.
    """
    ended = F.concat(words, F.array(F.lit("")))
    placed = rows.select("*", F.posexplode(ended).alias("at", "word"))
    following = F.get(words, F.col("at") + 1)
    return placed.select(*(c for c in rows.columns if c != words), "at", F.xxhash64("word", following).alias("hash"),
                         F.concat_ws(" ", "word", following).alias("pair"))


def template_pairs(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """Every word pair of the templates with its place, and the empty pair, which belongs to no template."""
    given = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, wording string, phrase boolean")
    given = given.select("template", "label", "phrase", words_of(F.col("wording")).alias("words"))
    given = given.withColumn("pairs", F.size("words") - 1).filter(
        F.when(F.col("pairs").between(1, MOST_PAIRS), True).otherwise(
            F.raise_error(F.lit(f"a template has 2 to {MOST_PAIRS + 1} words")).cast("boolean")))
    pairs = pairs_of(given).filter("at < pairs OR template = 0 AND pair = ''")
    own = F.col("pair") != ""
    return pairs.select("hash", "pair", *(F.when(own, F.col(c)).alias(c) for c in ("template", "label", "phrase", "pairs")),
                        F.when(own, F.col("at")).alias("place"),
                        F.when(own, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("bit"))


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    templates: list[Template] = PHRASES + NOTICES) -> DataFrame:
    """The license notices of every text.

    Returns one row per row of ``docs``: ``key``, ``n_words`` and ``notices``, an array of
    (``label``, ``phrase``, ``first``, ``last``, ``covered``) with the first and last word
    of each notice, counted from 0, and the share of its template that it covers. All
    places of a phrase are listed.

    A null or empty text has no words. Rows with the same key, or with none, stay apart.
    Other columns are ignored. An empty table gives no row.
    """
    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), words_of(F.col(text)).alias("words"))
    known = template_pairs(docs.sparkSession, templates).withColumnRenamed("pair", "known")
    hits = pairs_of(rows).join(F.broadcast(known), "hash").filter("pair = known")
    # The row of the empty pair brings each text along, whether it has other hits or not.
    template = ["template", "label", "phrase", "pairs"]
    hits = hits.select("row", "key", *template, "at", "bit", (F.col("at") - F.col("place")).alias("diagonal")).repartition("row")
    diagonals = hits.groupBy("row", "key", *template, "diagonal").agg(
        F.bit_or("bit").alias("found"), F.min("at").alias("first"), F.max("at").alias("last"))
    enough = F.bit_count("found") >= F.when(F.col("phrase"), F.col("pairs")).otherwise(F.least("pairs", F.lit(LEAST_HITS)))
    diagonals = diagonals.filter(F.col("template").isNull() | enough)
    beside = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(beside) > DRIFT)
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("notice", F.sum("apart").over(beside))
    notices = merged.groupBy("row", "key", *template, "notice").agg(
        F.bit_or("found").alias("found"), F.min("first").alias("first"), F.max("last").alias("last"))
    covered = F.bit_count("found") / F.col("pairs")
    notice = F.struct("label", "phrase", "first", (F.col("last") + 1).alias("last"), covered.alias("covered"))
    is_notice = F.col("template").isNotNull() & (covered >= COVERED)
    return notices.groupBy("row", "key").agg(
        F.max(F.when(F.col("template").isNull(), F.col("last"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(is_notice, notice))).alias("notices")).select(F.col("key").alias(key), "n_words", "notices")


def license_labels(notices: DataFrame) -> DataFrame:
    """``license_notices`` in brief: counts and places of the phrases, labels of phrases and of all notices, and a score.

    The score is the largest share of a template that any notice covers, 0 without notices.
    """
    phrases = F.filter("notices", lambda n: n["phrase"])
    starts = F.transform(phrases, lambda n: n["first"].cast("long"))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")
    key = notices.columns[0]
    return notices.select(
        key, "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["covered"])), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_labels(license_notices(tables.read(spark, data_dir, "documents")))
