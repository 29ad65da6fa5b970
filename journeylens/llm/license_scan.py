"""Licence notices in texts, found through a positional index of rare words.

Each licence is known by templates: short names and passages of its text.  Of a
template only the rarest words of its key phrase, as counted over all documents,
are looked up.
Where they stand at the distances that the template gives, its start is known;
then the template's key phrase must stand there word for word.  Everything runs
as DataFrame expressions in one pass over the texts after the count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RARE_WORDS = 3  # looked up for each template

# what stands between words: ASCII other than letters and digits
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """A name or passage of a licence, as lower-case words.

    ``key`` is the phrase in it that must be there; the other words may differ.
    """

    label: str
    text: str
    key: str = ""
    is_name: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def phrase(self) -> list[str]:
        return (self.key or self.text).split()

    @property
    def phrase_at(self) -> int:
        size = len(self.phrase)
        return next(i for i in range(len(self.words)) if self.words[i : i + size] == self.phrase)


NAMES = (
    Template("mit", "mit license", is_name=True),
    Template("apache", "apache license", is_name=True),
    Template("gpl", "general public license", is_name=True),
)

PASSAGES = (
    Template("lgpl", "lesser general public license"),
    Template("agpl", "affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template("cc", "creative commons attribution"),
    # the short form, as in "CC BY-NC-SA 4.0"; "cc by" alone may mean a copy of a letter
    *(Template("cc", f"{before} cc by") for before in ("under", "under a", "under the")),
    *(Template("cc", f"cc by {after}") for after in ("nc", "sa", "nd", "1 0", "2 0", "2 5", "3 0", "4 0")),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "you may not use this file except in compliance",
    ),
    Template(
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        "gnu general public license as published by the free software foundation",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "for any purpose with or without fee is hereby granted",
    ),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def _words(text: str) -> Column:
    """The text's words and an empty string after them; one more stands first if the text begins with a break."""
    lowered = F.translate(F.concat(F.coalesce(F.col(text), F.lit("")), F.lit(" ")), _UPPER, _LOWER)
    return F.split(lowered, _BREAKS)


def document_frequencies(docs: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[str, int]:
    """In how many texts each word of the templates occurs."""
    vocabulary = sorted({w for t in templates for w in t.words})
    present = docs.select(F.explode(F.array_intersect(_words(text), F.lit(vocabulary))).alias("word"))
    counted = {r.word: r["count"] for r in present.groupBy("word").count().collect()}  # one row for each template word
    return {w: counted.get(w, 0) for w in vocabulary}


def _postings(spark: SparkSession, templates: tuple[Template, ...], frequency: dict[str, int]) -> DataFrame:
    """A row for each rare word of each template, and one for the empty string that ends every text."""
    rows = [("", None, None, None, None, None, None, None, None)]
    for number, t in enumerate(templates):
        rare = sorted(range(t.phrase_at, t.phrase_at + len(t.phrase)), key=lambda i: (frequency[t.words[i]], t.words[i], i))[:RARE_WORDS]
        rows += [(t.words[i], number, t.label, t.is_name, i, len(rare), t.words, t.phrase_at, t.phrase) for i in rare]
    schema = "word string, template int, label string, is_name boolean, place int, looked_up int, words array<string>, phrase_at int, phrase array<string>"
    return spark.createDataFrame(rows, schema)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", names: tuple[Template, ...] = NAMES, passages: tuple[Template, ...] = PASSAGES) -> DataFrame:
    """The licences that each text names or quotes.

    Columns: ``key``; ``n_words``; ``n_base``, the number of places where one of
    ``names`` stands, with the start of the first and last (``first_word``,
    ``last_word``, words from 0, null if there is none); ``base_labels``, the
    labels of those names, and ``labels``, with those of ``passages`` too, both
    sorted and joined by commas; ``score``, the largest share of a found
    template's words that stand in their places, 0 if none is found.

    A null or empty text has no words and no labels.  Repeated rows each get a
    row, an empty table gives an empty one.
    """
    templates = (*names, *passages)
    postings = _postings(docs.sparkSession, templates, document_frequencies(docs, templates, text))
    read = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), _words(text).alias("all"))
    # The generator, the look-up and the comparisons are one pass: no word but a looked-up one leaves it.
    spread = read.select("key", "row", "all", F.posexplode("all").alias("at", "word"))
    start = F.col("at") - F.col("place")
    # Most rare words stand outside any key phrase; dropped here, they are neither shuffled nor sorted.
    verified = F.when(start >= 0, F.slice("all", start + F.col("phrase_at") + 1, F.size("phrase")) == F.col("phrase"))
    met = spread.join(F.broadcast(postings), "word").where(F.col("template").isNull() | verified)
    there = F.slice("all", start + 1, F.size("words"))
    alike = F.aggregate(F.zip_with(there, "words", lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    hits = met.select(
        "key", "row", "template", "label", "is_name", "looked_up",
        F.coalesce(start, "at").alias("start"),
        (alike / F.size("words")).alias("share"),
        (F.element_at("all", 1) == "").cast("int").alias("shift"),
    )
    # every other column follows from the template and its start
    places = hits.groupBy(*hits.columns).agg(F.count(F.lit(1)).alias("agree"))
    found = places.where(F.col("template").isNull() | (2 * F.col("agree") > F.col("looked_up")))
    word = F.when(F.col("is_name"), F.col("start") - F.col("shift"))
    return (
        found.groupBy("key", "row")
        .agg(
            (F.max(F.when(F.col("template").isNull(), F.col("start") - F.col("shift")))).cast("long").alias("n_words"),
            F.count_if("is_name").alias("n_base"),
            F.min(word).cast("long").alias("first_word"),
            F.max(word).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(F.col("is_name"), F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
        .withColumnRenamed("key", key)
    )
