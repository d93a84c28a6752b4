"""Find licence phrases and notices in documents by diagonal voting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common notices, found also where a few words differ.
NOTICES = {
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file "
                     "except in compliance with the license",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the "
                  "gnu general public license as published by the free software foundation",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files",
}

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  drift: int = 3, coverage: float = 0.7) -> DataFrame:
    """``doc_id, text_hash, label, exact, start, stop, score``: the places, in words from 0,
    where a phrase or notice stands in a document's whole text. ``text_hash`` tells rows
    that repeat a ``doc_id`` apart; rows that are equal in both have their places once.

    All rolling word pairs of the texts are joined by hash with the positions of
    the templates' pairs and compared as words. The hits of a template vote for
    the diagonal (place in the text less place in the template) they lie on. A
    phrase stands where all of its pairs are on one diagonal. For a notice,
    diagonals up to ``drift`` words apart are merged, as words put in or left out
    move the rest, and the span counts if it holds at least ``coverage`` of
    the template's pairs, each once however often it is met; ``score`` is that share. Null texts have no places.
    """
    templates = [(text, label, True) for text, label in (PHRASES if phrases is None else phrases).items()] \
        + [(text, label, False) for label, text in (NOTICES if notices is None else notices).items()]
    pairs = [(n, label, exact, i, len(words) - 1, words[i], words[i + 1])
             for n, (text, label, exact) in enumerate(templates) for words in [text.split()] for i in range(len(words) - 1)]
    table = documents.sparkSession.createDataFrame(
        pairs, "template int, label string, exact boolean, at int, pairs int, one string, two string") \
        .withColumn("pair", F.xxhash64("one", "two"))

    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    rolling = words.where(F.size("words") > 1).select("doc_id", "text_hash", F.posexplode(F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("a"),
        F.slice("words", F.lit(2), F.size("words") - 1).alias("b"))).alias("place", "gram")) \
        .select("doc_id", "text_hash", "place", "gram.a", "gram.b", F.xxhash64(F.lower("gram.a"), F.lower("gram.b")).alias("pair"))
    hits = rolling.join(F.broadcast(table), "pair") \
        .where((ascii_lower(F.col("a")) == F.col("one")) & (ascii_lower(F.col("b")) == F.col("two")))
    diagonals = hits.groupBy("doc_id", "text_hash", "template", "label", "exact", "pairs",
                             (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("met"), F.min("place").alias("start"), (F.max("place") + 1).alias("stop"))

    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    opens = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > drift)
    spans = diagonals.where("not exact or size(met) = pairs") \
        .withColumn("opens", F.coalesce(opens.cast("int"), F.lit(0))).withColumn("span", F.sum("opens").over(along)) \
        .groupBy("doc_id", "text_hash", "template", "label", "exact", "pairs", "span").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("met")))).alias("votes"), F.min("start").alias("start"), F.max("stop").alias("stop"))
    return spans.withColumn("score", F.col("votes") / F.col("pairs")) \
        .where((F.col("score") >= coverage) & (F.col("stop") - F.col("start") <= F.col("pairs") + 1 + 2 * drift)) \
        .select("doc_id", "text_hash", "label", "exact", "start", "stop", "score")


def license_report(documents: DataFrame) -> DataFrame:
    """One row per document with its licence phrases and notices: ``doc_id, n_words,
    n_base`` (places of phrases), ``first_word`` and ``last_word`` (the smallest and largest
    start of one, else null), ``base_labels``, ``labels`` (of notices too; both sorted
    and comma-joined) and ``score`` (the best of its places, else 0)."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    places = scan_licenses(documents).groupBy("doc_id", "text_hash").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"))
    counts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counts.join(places, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
