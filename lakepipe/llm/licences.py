"""Licence notices in texts, found by Dice coefficient over word bigrams.

Each line and each paragraph of a text is normalised (lower case, letters and
digits only) and compared with short licence templates.  A template is only
compared when the two bigram counts allow the wanted coefficient at all:
with ``m`` shared bigrams at most the smaller count, ``2m / (a + b) >= t``
needs ``min(a, b) >= t / (2 - t) * max(a, b)``.

Notices amid other text are found by windows of a template's length, moved over
the words of each paragraph.  A window begins and ends with a bigram of the
template, as others beside them only lower the coefficient.

By the same bound a notice shares at least ``t / (2 - t) * b`` of a template's ``b``
bigrams, so it has one of any ``b`` less that many, plus one.  A text without any of
these is not looked at further.

Everything is one projection in Spark's own expressions: no shuffle and no join.
"""

from __future__ import annotations

import math
import re
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _gnu(kind: str, version: str) -> list[str]:
    """The short notice and the usual file header of a GNU licence."""
    name = f"GNU {kind} License"
    return [f"This work is licensed under the {name}, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version."]


def _creative_commons(short: str, long: str, version: str = "4.0 International") -> list[str]:
    return [f"Licensed under CC {short} {version.split()[0]}.",
            f"This work is licensed under a Creative Commons {long} {version} License."]


# Usual short notices and the opening paragraphs of common licences.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License. See the LICENSE file in the project root for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License.",
    ],
    "GPL-2.0": _gnu("General Public", "2"),
    "GPL-3.0": _gnu("General Public", "3"),
    "LGPL-2.1": _gnu("Lesser General Public", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public", "3"),
    "AGPL-3.0": _gnu("Affero General Public", "3"),
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ],
    "CC-BY-3.0": _creative_commons("BY", "Attribution", "3.0 Unported"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "all-rights-reserved": ["All rights reserved."],
}


# Words that make another licence of an otherwise equal notice, each with its spellings.
TELLING_WORDS = ["lesser|library", "affero", "sharealike|alike|sa", "noncommercial|commercial|nc",
                 "noderivatives|noderivs|derivatives|nd"]


def _words(text: str) -> list[str]:
    return re.sub(r"[^\w]+|_+", " ", text.lower()).split()


def _bigrams(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _pairs(words: Column) -> Column:
    return F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda w, i: F.concat_ws(" ", F.get(words, i), w))


def _same_terms(notice: Column, template: str) -> Column:
    """Whether ``notice`` (plain words) names the version of ``template`` and exactly its telling words."""
    plain, padded = f" {' '.join(_words(template))} ", F.concat(F.lit(" "), notice, F.lit(" "))
    terms = [(word, bool(re.search(f" (?:{word}) ", plain))) for word in TELLING_WORDS]
    same = F.lit(True)
    if others := [word for word, present in terms if not present]:
        same = ~padded.rlike(f" (?:{'|'.join(others)}) ")
    for word in [word for word, present in terms if present] + re.findall(r"\b\d(?: \d)*\b", plain):
        same = same & padded.rlike(f" (?:{word}) ")
    return same


def _hints(known: list[list[str]], low: float) -> str:
    """A pattern for bigrams of which every notice has one; the longest, as they are rare."""
    rare = {pair for b in known
            for pair in sorted(b, key=len, reverse=True)[:len(b) - math.ceil(len(b) * low) + 1]}
    by_letter = groupby(sorted(rare), key=lambda pair: pair[0])
    return " (?:" + "|".join(f"{letter}(?:{'|'.join(pair[1:] for pair in pairs)})"
                             for letter, pairs in by_letter) + ") "


def _windows(paragraph: Column, known: list[tuple[str, list[str], int, str]], threshold: float) -> Column:
    """Notices within a paragraph: the best of those that overlap, in text order.

    ``paragraph`` has ``lines`` (plain, none empty), ``words``, ``line_of`` each word and ``pairs``.
    """
    low = threshold / (2 - threshold)

    def matches(rank: int, name: str, b: list[str], span: int, template: str) -> Column:
        def scored(start: Column, hits: Column) -> Column:
            end = F.array_max(F.filter(hits, lambda h: h < start + span))
            window = F.transform(F.array(end), lambda e: F.struct(
                e.alias("end"), F.array_distinct(F.slice(paragraph["pairs"], start + 1, e - start + 1)).alias("pairs")))
            return F.get(F.transform(window, lambda w: F.struct(
                (2.0 * F.size(F.array_intersect(w["pairs"], F.lit(b))) / (F.size(w["pairs"]) + len(b))).alias("dice"),
                F.lit(-rank).alias("rank"), start.alias("start"), (w["end"] + 1).alias("end"),
                F.lit(name).alias("licence"))), 0)

        hits = F.array_compact(F.transform(paragraph["pairs"], lambda pair, i: F.when(pair.isin(b), i)))
        enough = math.ceil(len(b) * low) - 1
        scores = F.flatten(F.transform(F.array(hits), lambda hits: F.transform(
            F.filter(hits, lambda h, i: F.get(hits, i + enough) < h + span), lambda h: scored(h, hits))))
        return F.filter(scores, lambda m: (m["dice"] >= threshold) & _same_terms(
            F.array_join(F.slice(paragraph["words"], m["start"] + 1, m["end"] - m["start"] + 1), " "), template))

    found = F.concat(*[matches(rank, *template) for rank, template in enumerate(known)])
    best = F.transform(F.array(F.sort_array(found, asc=False)), lambda found: F.aggregate(
        found, F.filter(found, lambda m: F.lit(False)),
        lambda kept, m: F.when(F.exists(kept, lambda k: (k["start"] <= m["end"]) & (m["start"] <= k["end"])), kept)
        .otherwise(F.concat(kept, F.array(m)))))
    in_order = F.sort_array(F.transform(F.flatten(best), lambda m: F.struct(m["start"], m["end"], m["licence"], m["dice"])))
    return F.transform(in_order, lambda m: F.struct(
        m["licence"].alias("licence"), m["dice"].alias("dice"),
        F.array_join(F.slice(paragraph["words"], m["start"] + 1, m["end"] - m["start"] + 1), " ").alias("notice"),
        F.array(F.array_join(paragraph["lines"], " "),
                F.get(paragraph["lines"], F.get(paragraph["line_of"], m["start"])),
                F.get(paragraph["lines"], F.get(paragraph["line_of"], m["end"]))).alias("units")))


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_notices, licences, notices`` for every row of ``docs``.

    ``notices`` lists each line and paragraph that matches as a whole once for its
    best template, then the notices amid other text, with ``licence, dice, notice``
    (the normalised words); ties go to the name that comes first.  ``licences`` has
    the distinct names, sorted.  A notice must name the template's version, and words such as "Lesser"
    or "NonCommercial" exactly where the template does.  A NULL or empty text has none of them.
    """
    known = [(name, _bigrams(t), len(_words(t)) - 1, t) for name, texts in sorted((templates or TEMPLATES).items())
             for t in texts]
    low = threshold / (2 - threshold)
    sizes = [len(b) for _, b, _, _ in known]
    least, most = math.ceil(min(sizes) * low), math.floor(max(sizes) / low)
    hints = _hints([b for _, b, _, _ in known], low)

    def hinted(unit):
        return F.concat(F.lit(" "), _plain(unit), F.lit(" ")).rlike(hints)

    def best_match(unit):
        pairs = unit["pairs"]
        scores = [F.when(F.size(pairs).between(math.ceil(len(b) * low), math.floor(len(b) / low))
                         & _same_terms(unit["words"], template),
                         F.struct((2.0 * F.size(F.array_intersect(pairs, F.lit(b)))
                                   / (F.size(pairs) + len(b))).alias("dice"),
                                  F.lit(-rank).alias("rank"), F.lit(name).alias("licence")))
                  for rank, (name, b, _, template) in enumerate(known)]
        best = F.array_max(F.array(*scores))
        return F.struct(best["licence"].alias("licence"), best["dice"].alias("dice"),
                        unit["words"].alias("notice"))

    # Texts without a hint go on empty.
    docs = docs.select("doc_id", F.when(hinted(F.col("text")), F.col("text")).otherwise("").alias("text"))
    text = F.col("text")
    paragraphs = F.split(text, r"\n[ \t\r]*\n")
    units = F.filter(F.array_union(F.split(text, "\n"), paragraphs), hinted)
    # A unit needs at least one bigram more words than bigrams; repeated bigrams only add words.
    spoken = F.filter(F.transform(units, lambda u: F.split(_plain(u), " ")), lambda w: F.size(w) > least)
    paired = F.transform(spoken, lambda w: F.struct(F.array_join(w, " ").alias("words"),
                                                    F.array_distinct(_pairs(w)).alias("pairs")))
    sized = F.filter(paired, lambda u: F.size(u["pairs"]).between(least, most))
    whole = F.filter(F.transform(sized, best_match), lambda m: m["dice"] >= threshold)

    lines = F.transform(F.filter(F.array_distinct(paragraphs), hinted), lambda p: F.filter(
        F.transform(F.split(p, "\n"), _plain), lambda line: line != ""))
    worded = F.transform(lines, lambda lines: F.struct(
        lines.alias("lines"), F.split(F.array_join(lines, " "), " ").alias("words"),
        F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.size(F.split(line, " "))))).alias("line_of")))
    read = F.transform(worded, lambda p: F.struct(p["lines"], p["words"], p["line_of"], _pairs(p["words"]).alias("pairs")))
    within = F.flatten(F.transform(read, lambda p: _windows(p, known, threshold)))

    # A window of a line or paragraph that matches as a whole is the same notice again.
    def all_notices(whole):
        new = F.filter(within, lambda m: ~F.exists(whole, lambda w: (w["licence"] == m["licence"])
                                                   & F.array_contains(m["units"], w["notice"])))
        return F.concat(whole, F.transform(new, lambda m: F.struct(m["licence"], m["dice"], m["notice"])))

    found = F.flatten(F.transform(F.array(whole), all_notices))
    return (docs.select("doc_id", found.alias("notices"))
            .select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                    F.sort_array(F.array_distinct("notices.licence")).alias("licences"), "notices"))
