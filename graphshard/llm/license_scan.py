"""Licence scans: find the licence notices in documents and name the licence.

Passages are normalised and compared to known notices and licence texts by the Dice coefficient
of their word pairs.  A passage is a line, or a window of as many words as the notice has, so
notices are found within longer lines and across lines.  A text is compared only to notices that it
can hold: it must have one of a notice's rarest pairs, and then enough of all its pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib.resources import files
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices by which works state their licence: SPDX identifier and text.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License, or any later version."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    *((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in sorted(files("graphshard.llm").joinpath("licenses").iterdir(), key=lambda f: f.name)),
)
_PASSAGES = "array<struct<score:double,size:int,rank:int,license:string,at:int>>"


@dataclass(frozen=True)
class Notice:
    """A notice as its different word pairs."""

    license: str
    #: Its place in the order by name, which settles ties.
    rank: int
    #: Its word pairs, repeated ones included.
    size: int
    pairs: tuple[str, ...]
    #: The pairs that a passage must hold at least to resemble it.
    needed: int
    #: So many of its rarest pairs that no passage can resemble it without one of them.
    guards: tuple[str, ...]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def _pairs(words: Column) -> Column:
    """All neighbouring words."""
    joined = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.slice(joined, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def notice_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def prepare_notices(notices: Sequence[tuple[str, str]], similarity: float) -> list[Notice]:
    """Work out what a text must hold to be compared to each notice.

    A passage whose Dice coefficient with a notice of m pairs is s or more shares s / (2 - s) * m
    pairs with it.  So of any m + 1 - that many pairs it holds one.  Pairs that few notices have
    count as rare, and of these the longest.
    """
    words = [(name, notice_words(text)) for name, text in sorted(notices)]
    own = [sorted({f"{a} {b}" for a, b in zip(w, w[1:])}) for _, w in words]
    spread = Counter(pair for pairs in own for pair in pairs)
    out = []
    for rank, ((name, text), pairs) in enumerate(zip(words, own)):
        if pairs:
            needed = max(1, ceil(similarity / (2 - similarity) * len(pairs) - 1e-9))
            rarest = sorted(pairs, key=lambda pair: (spread[pair], -len(pair), pair))
            out.append(Notice(name, rank, len(text) - 1, tuple(pairs), needed, tuple(rarest[:len(pairs) + 1 - needed])))
    return out


def _constant(pairs: Iterable[str]) -> Column:
    """An array of constants as one literal: thousands of single ones would be slow to plan."""
    return F.split(F.lit("\n".join(pairs)), "\n")


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _passages(pairs: Column, lines: Column, notice: Notice, similarity: float) -> Column:
    """The windows of a notice's size that begin with one of its pairs, and the lines, that resemble it."""
    none = F.array().cast(_PASSAGES)

    def score(at: Column, n: Column) -> Column:
        return _let(F.array_distinct(F.slice(pairs, at, n)), lambda passage: F.struct(
            (2 * F.size(F.array_intersect(passage, _constant(notice.pairs))) / (F.size(passage) + len(notice.pairs))).alias("score"),
            n.cast("int").alias("size"), F.lit(-notice.rank).alias("rank"), F.lit(notice.license).alias("license"), at.cast("int").alias("at")))

    def search(shared: Column) -> Column:
        places = F.filter(F.transform(pairs, lambda pair, i: F.when(F.array_contains(shared, pair), i + 1)), lambda at: at.isNotNull())
        return _let(places, lambda places: _let(
            # Too few of the notice's pairs follow within its size unless the last one needed does.
            F.filter(places, lambda at, i: F.coalesce(F.get(places, i + notice.needed - 1) < at + notice.size, F.lit(False))),
            lambda starts: F.transform(starts, lambda at: score(at, F.least(F.lit(notice.size), F.size(pairs) - at + 1)))))

    fitting = F.filter(lines, lambda x: x["n"].between(notice.needed, notice.size / (similarity / (2 - similarity)) + 1e-9))
    whole = F.transform(fitting, lambda x: score(x["at"], x["n"]))
    return _let(F.array_intersect(pairs, _constant(notice.pairs)), lambda shared: F.when(
        F.size(shared) >= notice.needed, F.filter(F.concat(search(shared).cast(_PASSAGES), whole.cast(_PASSAGES)), lambda x: x["score"] >= similarity)).otherwise(none))


def _apart(found: Column) -> Column:
    """The best passages that don't overlap, in the order of the text."""
    overlap = lambda x, y: (x["at"] <= y["at"] + y["size"]) & (y["at"] <= x["at"] + x["size"])
    kept = F.aggregate(F.sort_array(found, asc=False), F.array().cast(_PASSAGES),
                       lambda kept, x: F.when(F.exists(kept, lambda y: overlap(x, y)), kept).otherwise(F.concat(kept, F.array(x))))
    return F.array_sort(kept, lambda x, y: x["at"] - y["at"])


def _scan(text: Column, pairs: Column, marks: Column, notices: Sequence[Notice], similarity: float) -> Column:
    """The passages of a text that resemble a notice, given its pairs and those of them that guard notices."""
    def search(line_of: Column, begins: Column) -> Column:
        lines = F.transform(begins, lambda at, i: F.struct(at.alias("at"), (F.coalesce(F.get(begins, i + 1), F.size(line_of) + 1) - at - 1).alias("n")))
        found = _let(lines, lambda lines: F.concat(*[
            F.when(F.arrays_overlap(marks, _constant(notice.guards)), _passages(pairs, lines, notice, similarity)).otherwise(F.array().cast(_PASSAGES))
            for notice in notices]))
        return F.transform(_apart(found), lambda x: F.struct(x["license"].alias("license"), x["score"].alias("score"), F.get(line_of, x["at"] - 1).alias("line")))

    line_of = F.flatten(F.transform(F.split(text, "\n"), lambda line, i: F.array_repeat(i + 1, F.size(_words(line)))))
    begins = lambda line_of: F.filter(F.transform(line_of, lambda line, i: F.when((i == 0) | (F.get(line_of, i - 1) != line), i + 1)), lambda at: at.isNotNull())
    return _let(line_of, lambda line_of: _let(begins(line_of), lambda begins: search(line_of, begins)))


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, similarity: float = 0.8) -> DataFrame:
    """Add ``notices`` to documents with a ``text``, an array of structs (license, score, line).

    Each passage that resembles a notice, with a Dice coefficient of ``similarity`` or more, is
    listed with the line in which it begins.  Of passages that overlap the most similar counts (of
    equals the longest, then the first by name).  Missing and empty texts have none.  The new
    column replaces an input column of that name.
    """
    known = prepare_notices(notices, similarity)
    guards = _constant(sorted({pair for notice in known for pair in notice.guards}))
    found = _let(_pairs(_words(F.col("text"))), lambda pairs: _let(
        F.array_intersect(pairs, guards), lambda marks: F.when(F.size(marks) > 0, _scan(F.col("text"), pairs, marks, known, similarity))))
    return docs.withColumn("notices", F.coalesce(found, F.array().cast("array<struct<license:string,score:double,line:int>>")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan_licenses(docs).drop("text")
    return found.withColumns({"n_notices": F.size("notices"), "licenses": F.array_sort(F.array_distinct("notices.license"))})
