"""License notices in documents: short phrases, and notices that were reworded.

Phrases are looked up word by word. Longer notices are found by an exact
set-similarity join of templates and text windows: a window matches when it holds
at least ``CONTAINMENT`` of the template's different words. Windows start at every
word and are twice as long as the template, so as many words may be inserted as it
has. They are counted only inside blocks that hold enough of the template's words;
blocks overlap so far that every window lies wholly in one.

The template's words are ordered by how many documents hold them, the rarest
first. A text with a match must then hold one of the first few (prefix filter), so
many up to a later position that those after it can make up the rest (positional
filter), and enough of them in all (length filter). No matching window is lost; the
rest are never formed.

A null text is an empty one without words. Repeated rows give equal rows.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.llm.expressions import let, whole_text

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CONTAINMENT = 0.8

#: Phrases that name a license, with the license's label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The notices that licenses ask authors to put into their files, by label.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files (the Software), to deal in the Software without restriction, including without"
    " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
    " Software",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the"
    " License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
    " any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met: Redistributions of source code must retain the above copyright notice,"
    " this list of conditions and the following disclaimer.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
    " was not distributed with this file, You can obtain one at",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc-by": "This work is licensed under a Creative Commons Attribution International License. To view a copy of this"
    " license, visit",
}


def words_of(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), GAP), "")


def _notice_words(notice: str) -> list[str]:
    return [w for w in re.split(GAP, notice.lower()) if w]


def rarest_first(docs: DataFrame, notices: dict[str, str]) -> dict[str, list[str]]:
    """Each notice's different words by the number of documents that hold them.

    Only counts of the notices' own words come back, however large the corpus.
    """
    vocabulary = sorted({w for notice in notices.values() for w in _notice_words(notice)})
    held = F.array_intersect(words_of(whole_text()), F.array(*map(F.lit, vocabulary)))
    rows = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    seen = {row["word"]: row["count"] for row in rows}
    return {
        label: sorted(set(_notice_words(notice)), key=lambda w: (seen.get(w, 0), w))
        for label, notice in notices.items()
    }


def _quote(words: Column, label: str, notice: list[str], window: int) -> Column:
    """Where one window holds the largest share of the notice's words; null below the threshold.

    Struct ``label, share, first_word, last_word``. Of several such windows it is the last,
    without the words after those that count.
    """
    size = len(notice)
    need = math.ceil(CONTAINMENT * size)
    wanted = F.array(*map(F.lit, notice))

    def held_from(start: Column, length: int) -> Column:
        return F.size(F.array_intersect(F.slice(words, start + 1, F.lit(length)), wanted))

    # A block holds the windows that start at its first ``window`` words.
    blocks = F.filter(
        F.sequence(F.lit(0), F.floor((F.size(words) - 1) / window).cast("int")),
        lambda k: held_from(k * window, 2 * window - 1) >= need,
    )

    def best_of(block: Column) -> Column:
        starts = F.sequence(block * window, (block + 1) * window - 1)
        return F.array_max(F.transform(starts, lambda at: F.struct(held_from(at, window).alias("held"), at.alias("at"))))

    def placed(best: Column) -> Column:
        inside = F.slice(words, best["at"] + 1, F.lit(window))
        reach = F.array_max(F.transform(wanted, lambda word: F.array_position(inside, word)))
        first = best["at"].cast("long")
        share = (best["held"] / size).alias("share")
        found = F.struct(F.lit(label).alias("label"), share, first.alias("first_word"), (first + reach - 1).alias("last_word"))
        return F.when(best["held"] >= need, found)

    position = 2 * (size - need) + 1
    early = F.size(F.array_intersect(F.array(*map(F.lit, notice[:position])), words))
    enough = (early + size - position >= need) & (F.size(F.array_intersect(wanted, words)) >= need)
    return F.when(enough, let(F.array_max(F.transform(blocks, best_of)), placed))


def _phrase_places(words: Column) -> Column:
    """Struct ``n, first, last, labels`` of the places where a phrase's words stand in a row."""

    def count_words(text: Column) -> Column:
        return ((F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))) / 2).cast("long")

    def located(text: Column) -> Column:
        found = []
        for phrase, label in PHRASES.items():
            parts = phrase.split()
            sought = F.lit(f" {'  '.join(parts)} ")
            rest = F.length(F.replace(text, sought, F.lit("")))
            times = ((F.length(text) - rest) / F.length(sought)).cast("long")
            first = count_words(F.substring_index(text, f" {'  '.join(parts)} ", 1))
            after = count_words(F.substring_index(text, f" {'  '.join(parts)} ", -1))
            last = count_words(text) - after - len(parts)
            found.append(
                F.struct(times.alias("n"), first.alias("first"), last.alias("last"), F.lit(label).alias("label"))
            )
        return F.filter(F.array(*found), lambda p: p["n"] > 0)

    joined = F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))
    return let(
        let(joined, located),
        lambda found: F.struct(
            F.aggregate(found, F.lit(0).cast("long"), lambda acc, p: acc + p["n"]).alias("n"),
            F.array_min(F.transform(found, lambda p: p["first"])).alias("first"),
            F.array_max(F.transform(found, lambda p: p["last"])).alias("last"),
            F.transform(found, lambda p: p["label"]).alias("labels"),
        ),
    )


def scan(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Each document's id with the licenses its text names or quotes.

    ``score`` is 1 for a phrase, else the best share of a notice found in one window.
    ``quotes`` has each notice found, with that share and the places of its first and last word.
    """
    notices = NOTICES if notices is None else notices
    order = rarest_first(docs, notices)
    windows = {label: 2 * len(_notice_words(notice)) for label, notice in notices.items()}
    prefix = sorted({w for ws in order.values() for w in ws[: len(ws) - math.ceil(CONTAINMENT * len(ws)) + 1]})
    no_places = "struct<n:bigint,first:bigint,last:bigint,labels:array<string>>"
    none = F.struct(F.lit(0), F.lit(None), F.lit(None), F.array()).cast(no_places)
    may_name = F.regexp_like(whole_text(), F.lit("(?i:license|cc)"))

    def matches(words: Column) -> Column:
        each = F.array(*(_quote(words, label, ws, windows[label]) for label, ws in order.items()))
        return F.filter(each, lambda quote: quote.isNotNull())

    no_match = F.array().cast("array<struct<label:string,share:double,first_word:bigint,last_word:bigint>>")
    found = let(
        words_of(whole_text()),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.when(may_name, _phrase_places(words)).otherwise(none).alias("named"),
            F.when(F.arrays_overlap(words, F.array(*map(F.lit, prefix))), matches(words))
            .otherwise(no_match)
            .alias("quoted"),
        ),
    )
    quoted = F.transform("_found.quoted", lambda m: m["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return docs.select("doc_id", found.alias("_found")).select(
        "doc_id",
        F.col("_found.n_words").alias("n_words"),
        F.col("_found.named.n").alias("n_base"),
        F.col("_found.named.first").alias("first_word"),
        F.col("_found.named.last").alias("last_word"),
        listed(F.col("_found.named.labels")).alias("base_labels"),
        listed(F.concat("_found.named.labels", quoted)).alias("labels"),
        F.when(F.col("_found.named.n") > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max(F.transform("_found.quoted", lambda m: m["share"])), F.lit(0.0)))
        .alias("score"),
        F.col("_found.quoted").alias("quotes"),
    )
