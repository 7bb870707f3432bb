"""Licence notices in texts, found by an exact set-similarity join.

A notice counts as found in a block of words that contains enough of its distinct words.
Blocks of ``2 * STRIDE`` words begin every ``STRIDE`` words, so any stretch of up to ``STRIDE``
words lies whole in one of them.

The notices' words are ordered by their frequency in all texts, rarest first. A block that
contains the needed number of a notice's words must have one of its first few in that order
(prefix filter), enough words of notices at all (length filter), and enough of them after
the first one that both share (positional filter). Only blocks that pass are compared.

Phrases are notices of which all words are needed, one after the other. Each place where
a phrase stands is counted in the block whose first half it begins in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.columns import lower_ascii
from tickflow.sources.tables import checkpoint_dir, read_table

#: Share of a notice's distinct words that a block must contain, and words from one block's begin to the next.
CONTAINMENT = 0.9
STRIDE = 16
#: Words are runs of digits, letters and characters beyond ASCII; A-Z is lower-cased before.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases and their labels.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)
#: Typical sentences of licence notices, cut to at most ``STRIDE`` words, and their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("licensed under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("you may not use this file except in compliance with the license", "apache-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided", "bsd"),
    ("under the terms of the gnu general public license as published by the free software foundation", "gpl"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("permission to use copy modify and or distribute this software for any purpose is hereby granted", "isc"),
    ("waived all copyright and related or neighboring rights", "cc0"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("licensed under cc by sa", "cc-by-sa"),
    ("licensed under a creative commons attribution license", "cc-by"),
)


def notice_words(text: Column) -> Column:
    """The text's lower-cased words."""
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def _blocks(words: Column) -> Column:
    """``block``, its number, and its ``words``, for each block of a text; none if it has no words."""
    last = ((F.size(words) - 1) / STRIDE).cast("int")
    numbers = F.when(F.size(words) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        numbers, lambda i: F.struct(i.alias("block"), F.slice(words, i * STRIDE + 1, 2 * STRIDE).alias("words"))
    )


def _check_length(texts: Iterable[str]) -> None:
    """Notices must fit into half a block; the count takes each blank for a word's end."""
    if long := [text for text in texts if len(text.split()) > STRIDE]:
        raise ValueError(f"cut notices to {STRIDE} words: {long}")


def _templates(spark: SparkSession, phrases: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str]]) -> DataFrame:
    """``template``, ``label``, ``phrase``, its words in order or NULL, ``wanted``, the distinct ones, and ``needed``."""
    _check_length([text for text, _ in (*phrases, *notices)])
    rows = [(text, label, True) for text, label in phrases] + [(text, label, False) for text, label in notices]
    rows = [(i, *row) for i, row in enumerate(rows)]
    known = spark.createDataFrame(rows, "template int, text string, label string, is_phrase boolean")
    words, wanted = notice_words(F.col("text")), F.array_distinct(notice_words(F.col("text")))
    share = F.when(F.col("is_phrase"), 1.0).otherwise(CONTAINMENT)
    return known.select(
        "template",
        "label",
        F.when(F.col("is_phrase"), words).alias("phrase"),
        wanted.alias("wanted"),
        F.ceil(share * F.size(wanted)).cast("int").alias("needed"),
    )


def _by_frequency(texts: DataFrame, templates: DataFrame) -> list[str]:
    """The templates' words, those that are rarest in the rows (text) first."""
    vocabulary = templates.select(F.explode("wanted").alias("word")).distinct()
    words = texts.select(F.explode(notice_words(F.col("text"))).alias("word"))
    counts = words.join(F.broadcast(vocabulary), "word").groupBy("word").count()
    ordered = vocabulary.join(counts, "word", "left").orderBy(F.coalesce("count", F.lit(0)), "word")
    return [r["word"] for r in ordered.select("word").collect()]


def _prefixes(templates: DataFrame, order: Column) -> DataFrame:
    """The templates with ``first``, a word of their prefix, and ``after``, how many of their words come after it."""
    ordered = templates.withColumn("wanted", F.array_intersect(order, "wanted"))
    prefix = F.slice("wanted", F.lit(1), F.size("wanted") - F.col("needed") + 1)
    rows = ordered.select("*", F.posexplode(prefix).alias("place", "first"))
    return rows.withColumn("after", F.size("wanted") - F.col("place") - 1).drop("place")


def _places(block: Column, phrase: Column) -> Column:
    """Where the phrase begins within the first ``STRIDE`` words of the block."""
    return F.filter(F.sequence(F.lit(0), F.lit(STRIDE - 1)), lambda i: F.slice(block, i + 1, F.size(phrase)) == phrase)


def scan_licenses(
    docs: DataFrame,
    phrases: Iterable[tuple[str, str]] = PHRASES,
    notices: Iterable[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: the id, ``n_words``, the phrases' places and labels, all labels, and a score.

    ``phrases`` and ``notices`` are pairs of a text of at most ``STRIDE`` words and its label.
    ``n_places`` counts all places of phrases; ``first_word`` and ``last_word`` are the smallest and
    greatest word at which one begins, from 0, or NULL. ``phrase_labels`` and ``labels`` are sorted
    arrays. ``score`` is the greatest share of a notice's distinct words in one block, of those that were
    found, or 0. NULL counts as empty. Each row stands for itself, so repeated rows and ids are as good
    as others, and an empty table gives no rows. Other columns of the input are not read.
    """
    checkpoint_dir(docs.sparkSession)
    templates = _templates(docs.sparkSession, phrases, notices)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    words_in_order = _by_frequency(rows, templates)
    order = F.array(*map(F.lit, words_in_order)).cast("array<string>")
    prefixes = _prefixes(templates, order)
    rare = [r["first"] for r in prefixes.select("first").distinct().collect()]
    rare = F.array(*map(F.lit, rare)).cast("array<string>")

    scanned = rows.select("id", F.monotonically_increasing_id().alias("row"), notice_words(F.col("text")).alias("words"))
    promising = F.filter(_blocks(F.col("words")), lambda b: F.arrays_overlap(b["words"], rare))
    scanned = scanned.select("id", "row", F.size("words").cast("long").alias("n_words"), promising.alias("blocks")).checkpoint()

    blocks = scanned.select("row", F.inline("blocks")).withColumn("known", F.array_intersect(order, "words"))
    tokens = blocks.select("*", F.posexplode("known").alias("place", "first")).where(F.array_contains(rare, F.col("first")))
    common = F.array_intersect("known", "wanted")
    rest = F.least(F.col("after"), F.size("known") - F.col("place") - 1)  # words that may still agree
    begin = F.col("block").cast("long") * STRIDE
    found = (
        tokens.join(F.broadcast(prefixes), "first")
        .where((F.size("known") >= F.col("needed")) & (1 + rest >= F.col("needed")))
        .withColumn("common", common)
        .where((F.size("common") >= F.col("needed")) & (F.get("common", F.lit(0)) == F.col("first")))  # each pair once
        .withColumn("starts", F.when(F.col("phrase").isNotNull(), _places(F.col("words"), F.col("phrase"))))
        .where(F.col("phrase").isNull() | (F.size("starts") > 0))
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("phrase").isNotNull(), F.size("starts"))).alias("n_places"),
            F.min(begin + F.array_min("starts")).alias("first_word"),
            F.max(begin + F.array_max("starts")).alias("last_word"),
            F.collect_set(F.when(F.col("phrase").isNotNull(), F.col("label"))).alias("phrase_labels"),
            F.collect_set("label").alias("labels"),
            F.max(F.size("common") / F.size("wanted")).alias("score"),
        )
    )
    none = F.array().cast("array<string>")
    return scanned.join(found, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_places", F.lit(0)).cast("long").alias("n_places"),
        "first_word",
        "last_word",
        *[F.coalesce(F.sort_array(c), none).alias(c) for c in ("phrase_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices: where the usual phrases stand, and which licences it names."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
