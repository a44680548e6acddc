"""License notices in text, found by an exact set-similarity join with templates.

A text matches a template if some stretch of it, at most twice as long as the
template and regardless of line ends, contains at least a given share of the
template's distinct words. Words are put in one global order, the rarest in the
corpus first. A match must then contain a word of the template's short prefix,
have enough template words around it at all, and have enough of them left behind
it in that order; only places that pass these filters are compared with the
template in full. No match is lost to the filters.

Some words tell two licenses apart, so none of them may be missing: those that
name the license and those that qualify its name. A word next to a qualifier
that the template lacks belongs to another license and is not counted.

All steps are built-in Spark expressions and joins. The templates are a short
list given as an argument, so they are the only side that is broadcast.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.store import new_workspace, write_table

C = F.col

#: Phrases that name a license, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Customary wording of license notices, and the license's label.
TEMPLATES = [
    ("Released under the MIT License", "mit"),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
        "mit",
    ),
    ("Licensed under the Apache License, Version 2.0", "apache-2"),
    ("You may not use this file except in compliance with the License", "apache-2"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("Licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License", "cc-by-nc"),
    ("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "cc-by-nc-sa"),
    ("Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "cc-by-nc-nd"),
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "cc-by-nd"),
    ("Licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("Licensed under the GNU General Public License, version 3", "gpl-3"),
    ("Redistribute it and/or modify it under the terms of the GNU General Public License as published", "gpl"),
    ("Redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published", "lgpl"),
    ("Redistribute it and/or modify it under the terms of the GNU Affero General Public License as published", "agpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2"),
]
#: Words that turn the license named beside them into another one.
QUALIFIERS = {"noncommercial", "non", "commercial", "sharealike", "share", "noderivatives", "noderivs", "no", "lesser", "library", "affero"}
#: Words that name a license. Numbers and other parts of a template's label name it too.
NAMES = {"attribution", "gnu", "mozilla"}
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _spaced(text: Column) -> Column:
    """Words (letters, digits and non-ASCII characters) with single spaces between them; lines stay apart."""
    return F.regexp_replace(text, r"[\x00-\x09\x0B-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")


def _lowered(text: Column) -> Column:
    return F.translate(text, LETTERS, LETTERS.lower())


def _literal(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def _split_words(text: str) -> list[str]:
    return "".join(c.lower() if c in LETTERS else c if c.isalnum() or ord(c) > 127 else " " for c in text).split()


def _template_words(text: str) -> set[str]:
    return set(_split_words(text))


def _width(text: str) -> int:
    """Longest stretch, in words, that can match a template."""
    return 2 * len(_split_words(text))


def _rows(spark: SparkSession, rows: list[Column]) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(*rows)))


def _prefix_index(spark: SparkSession, order: list[str], templates: list[tuple[str, str]], threshold: float) -> tuple[DataFrame, list[str]]:
    """One row per template and prefix word, with the word's place in the template's rarest-first order; and all prefix words."""
    rank = {w: i for i, w in enumerate(order)}
    rows, anchors = [], set()
    for text, label in templates:
        words = sorted(_template_words(text), key=rank.get)
        need = ceil(threshold * len(words))
        required = [w for w in words if w in QUALIFIERS | NAMES | {*label.split("-")}]
        for place, word in enumerate(words[: len(words) - need + 1], 1):
            anchors.add(word)
            fields = {"word": F.lit(word), "place": F.lit(place), "need": F.lit(need), "width": F.lit(_width(text))}
            fields |= {"template": _literal(words), "label": F.lit(label)}
            fields |= {"required": _literal(required), "foreign": _literal(sorted(QUALIFIERS - {*words}))}
            rows.append(F.struct(*[c.alias(n) for n, c in fields.items()]))
    return _rows(spark, rows), sorted(anchors)


def _surroundings(flat: Column, anchors: list[str], order: list[str], reach: int, least: int) -> Column:
    """Every place of an anchor word that has ``least`` template words within ``reach`` words: the word, its place in ``near``, and ``near``."""

    def around(words: Column) -> Column:
        spots = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(anchors), i)))
        return F.transform(
            spots,
            lambda i: F.struct(
                F.get(words, i).alias("word"),
                F.least(i, F.lit(reach)).alias("at"),
                F.slice(words, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach + 1).alias("near"),
            ),
        )

    # The array of one array gives the split text a name, so it is split only once.
    places = F.transform(F.array(F.split(_lowered(flat), " ")), around)[0]
    return F.filter(places, lambda p: F.size(F.array_intersect(_literal(order), p["near"])) >= least)


def _own_words(near: Column, foreign: Column) -> Column:
    """``near`` with an empty word for each one next to a word of ``foreign``."""

    def own(word: Column, i: Column) -> Column:
        beside = [F.coalesce(F.array_contains(foreign, F.get(near, i + step)), F.lit(False)) for step in (-1, 1)]
        return F.when(beside[0] | beside[1], "").otherwise(word)

    return F.transform(near, own)


def _most_common(near: Column, at: Column, width: Column, template: Column, required: Column) -> Column:
    """Largest number of template words in a stretch of ``width`` words that contains the place ``at`` and all ``required`` words."""

    def common(start: Column) -> Column:
        stretch = F.slice(near, start + 1, width)
        return F.when(F.size(F.array_except(required, stretch)) == 0, F.size(F.array_intersect(template, stretch)))

    return F.array_max(F.transform(F.sequence(F.greatest(at - width + 1, F.lit(0)), at), common))


def _places(spaced: Column, phrase: str) -> Column:
    """Word numbers at which ``phrase`` starts in a text of words with single spaces between them."""
    words = phrase.split()
    wanted = _literal(words)
    split = F.split(_lowered(spaced), " ")
    starts = F.transform(
        F.filter(
            F.transform(split, lambda w, i: F.struct(i.alias("i"), w.alias("w"))), lambda x: x["w"] == words[0]
        ),
        lambda x: x["i"],
    )
    exact = F.filter(starts, lambda i: F.slice(split, i + 1, len(words)) == wanted)
    # Looking for the phrase in the lower-cased text first spares nearly all texts the search word by word.
    likely = F.concat(F.lit(" "), F.lower(spaced), F.lit(" ")).contains(f" {phrase} ")
    return F.when(likely, exact).otherwise(F.array().cast("array<int>"))


def scan(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """License labels of every document, one row per input row.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands
    word for word), ``first_word`` and ``last_word`` (the first and last such
    place, or NULL), ``base_labels`` and ``labels`` (arrays: of the phrases;
    of phrases and templates) and ``score`` (largest share of a matching
    template's words found in a stretch; 1 for a phrase, 0 without a match).
    NULL and empty texts have no words and no labels. Repeated rows and NULL
    ids are each judged on their own.
    """
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*[_template_words(t) for t, _ in templates]))
    source = docs.select(C(doc_id).alias("doc_id"), F.coalesce(C(text), F.lit("")).alias("text"))
    counted = (
        source.select(F.explode(F.split(_spaced(C("text")), "[ \n]")).alias("w"))
        .select(F.lower("w").alias("w"))
        .filter(C("w").isin(vocabulary))
        .groupBy("w")
        .count()
    )
    frequency = dict(counted.collect())  # at most one row per template word
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    least = min(ceil(threshold * len(_template_words(t))) for t, _ in templates)

    prepared = source.select("doc_id", F.trim(F.regexp_replace(_spaced(C("text")), "[ \n]+", " ")).alias("flat"))
    found = {label: f"places_{i}" for i, label in enumerate(phrases.values())}
    columns = [_places(C("flat"), phrase).alias(found[label]) for phrase, label in phrases.items()]
    prefixes, anchors = _prefix_index(spark, order, templates, threshold)
    reach = max(_width(t) for t, _ in templates)  # with the word beside the longest stretch
    judged = prepared.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.when(C("flat") == "", 0).otherwise(F.length("flat") - F.length(F.replace("flat", F.lit(" "), F.lit(""))) + 1).alias("n_words"),
        *columns,
        _surroundings(C("flat"), anchors, order, reach, least).alias("places"),
    )
    judged = write_table(judged, new_workspace(spark, "license-places"))

    found_words = judged.select("row", F.inline("places")).withColumn("shared", F.array_intersect(_literal(order), "near"))
    pairs = found_words.join(F.broadcast(prefixes), "word")
    rank = F.array_position("shared", C("word"))
    ahead = F.least(C("place"), rank) - 1
    behind = F.least(F.size("template") - C("place"), F.size("shared") - rank)
    matches = (
        pairs.filter((F.size("shared") >= C("need")) & (ahead + 1 + behind >= C("need")))
        .filter(F.size(F.array_intersect("template", "shared")) >= C("need"))
        .withColumn("near", _own_words(C("near"), C("foreign")))
        .withColumn("common", _most_common(C("near"), C("at"), C("width"), C("template"), C("required")))
        .filter(C("common") >= C("need"))
        .groupBy("row")
        .agg(F.collect_set("label").alias("matched"), F.max(C("common") / F.size("template")).alias("share"))
    )
    places = F.array_sort(F.concat(*found.values()))
    base = F.filter(F.array(*[F.when(F.size(c) > 0, F.lit(label)) for label, c in found.items()]), lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    return judged.join(matches, "row", "left").select(
        "doc_id",
        C("n_words").cast("long").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("matched", empty))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
