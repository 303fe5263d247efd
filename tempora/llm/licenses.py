"""Licence notices in documents, by likeness to templates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

#: Names of the Creative Commons licences by what they ask for.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Names of the GNU licences and the versions of each.
GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
#: Notices by the licence's short identifier, as projects usually write them. An identifier that others
#: continue, as ``GPL`` does for ``GPL-3.0``, is a family: its notices don't tell the version.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    # The disclaimer follows the second condition only where there is no third one.
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. This software is provided by the copyright holders and contributors"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
for _short, (_name, _versions) in GNU.items():
    TEMPLATES.append((_short, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"))
    for _version in _versions:
        _id = f"{_short}-{_version}" if "." in _version else f"{_short}-{_version}.0"
        TEMPLATES += [
            (_id, f"This work is licensed under the GNU {_name} Public License, version {_version}."),
            (_id, f"GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version"),
        ]
for _short, _name in CREATIVE_COMMONS.items():
    TEMPLATES += [(f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}.") for _version in ("2.0", "2.5", "3.0", "4.0")]
    TEMPLATES += [
        (f"CC-{_short}-3.0", f"licensed under a Creative Commons {_name} 3.0 Unported License"),
        (f"CC-{_short}-4.0", f"licensed under a Creative Commons {_name} 4.0 International License"),
    ]
#: What separates words.
GAP = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), GAP), lambda word: word != "")


def bigrams(found: Column) -> Column:
    """Pairs of neighbouring words, in the order of the text."""
    following = F.slice(found, F.lit(2), F.greatest(F.size(found) - 1, F.lit(0)))
    both = F.arrays_zip(F.slice(found, F.lit(1), F.size(following)).alias("a"), following.alias("b"))
    return F.transform(both, lambda pair: F.concat_ws(" ", pair["a"], pair["b"]))


def once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column; exploding an array of one element has it computed once a row."""
    return rows.withColumn(name, F.explode(F.array(value)))


def best_window(pairs: Column, at: Column, after: Column, template: Column, least: float) -> Column:
    """The most similar run of bigrams that has ``at`` and begins behind ``after``, null under ``least``.

    It begins and ends with a bigram of the template, since others at the ends make it less similar.
    """
    begin = F.greatest(after + 1, at - template["reach"] + 1)
    places = F.filter(
        F.sequence(begin, F.least(F.size(pairs), at + template["reach"] - 1)),
        lambda i: F.array_contains(template["pairs"], F.element_at(pairs, i)),
    )

    def compared(first: Column, last: Column) -> Column:
        run = F.array_distinct(F.slice(pairs, first, last - first + 1))
        dice = 2 * F.size(F.array_intersect(run, template["pairs"])) / (F.size(run) + F.size(template["pairs"]))
        dice = F.when(F.size(F.array_except(template["version"], run)) == 0, dice).otherwise(0.0)
        return F.struct(
            template["family"].alias("family"), (-dice).alias("unlike"), template["license"].alias("license"),
            first.alias("first"), last.alias("last"),
        )

    def ending(first: Column) -> Column:
        ends = F.filter(places, lambda i: (i >= at) & (i < first + template["reach"]))
        return F.transform(ends, lambda last: compared(first, last))

    runs = F.flatten(F.transform(F.filter(places, lambda i: i <= at), ending))
    return F.when(F.size(places) >= template["shared"], F.array_min(F.filter(runs, lambda run: -run["unlike"] >= least)))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.85) -> DataFrame:
    """The passages of documents that are like a licence notice: ``doc_id, passage, license, dice``.

    A passage is any run of words, also over line breaks or within a paragraph; ``passage`` is the line
    in which it begins, from 1. Its likeness to a template is the Dice coefficient of their distinct word
    bigrams, ``least`` or more, and it has all bigrams of the template that hold a digit, so no version is
    guessed. Of passages that overlap the most similar one counts, the first by identifier among equals,
    and a family only where no other licence is found. Null and empty texts have no bigrams and give no rows; repeated rows give
    theirs each; other columns are ignored.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame(templates, "license string, text string")
    known = given.select("license", F.array_distinct(bigrams(words(F.col("text")))).alias("pairs")).where(F.size("pairs") > 0).collect()
    if not known:
        return docs.select("doc_id", F.lit(0).alias("passage"), F.lit("").alias("license"), F.lit(0.0).alias("dice")).limit(0)
    names = {name for name, _ in known}
    ratio = least / (2 - least)
    anchors, options = set(), []
    for name, pairs in known:
        # A similar passage has so many of the template's bigrams, so it has one of any larger rest.
        shared = math.ceil(ratio * len(pairs) - 1e-9)
        anchors.update(sorted(pairs, key=lambda pair: (-len(pair), pair))[: len(pairs) - shared + 1])
        reach = math.floor(len(pairs) / ratio + 1e-9)
        options.append(F.struct(
            F.lit(name).alias("license"), F.lit(any(other.startswith(f"{name}-") for other in names)).alias("family"),
            F.array(*map(F.lit, pairs)).alias("pairs"), F.lit(shared).alias("shared"), F.lit(reach).alias("reach"),
            F.array(*(F.lit(pair) for pair in pairs if any(map(str.isdigit, pair)))).cast("array<string>").alias("version"),
        ))

    # Few texts have a rare bigram of a template; only those are taken apart. Looking at the starts of words alone is quicker.
    any_anchor = r"(?<![\p{L}\p{N}])(?:" + "|".join(pair.replace(" ", GAP) for pair in sorted(anchors)) + ")"
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.lower("text").rlike(any_anchor))
    texts = once(texts, "pairs", bigrams(words(F.col("text"))))
    numbered = F.transform("pairs", lambda pair, i: F.when(pair.isin(sorted(anchors)), i + 1))
    texts = once(texts, "anchors", F.filter(numbered, lambda i: i.isNotNull())).where(F.size("anchors") > 0)

    def around(at: Column, i: Column) -> Column:
        """The best passage for each template whose first anchor is this one."""
        after = F.when(i > 0, F.get("anchors", i - 1)).otherwise(0)
        return F.transform(F.array(*options), lambda template: best_window(F.col("pairs"), at, after, template, least))

    found = F.filter(F.flatten(F.transform("anchors", around)), lambda run: run.isNotNull())
    texts = once(texts, "found", F.array_sort(found)).where(F.size("found") > 0)

    def apart(taken: Column, run: Column) -> Column:
        # Neighbouring passages share no word, so a bigram lies between them.
        overlaps = F.exists(taken, lambda other: (run["first"] <= other["last"] + 1) & (other["first"] <= run["last"] + 1))
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(run)))

    texts = texts.withColumn("found", F.aggregate("found", F.slice("found", 1, 1), apart))
    # The number of words up to the end of each line tells the line of a word.
    sizes = F.transform(F.split("text", "\n"), lambda line: F.size(words(line)))
    start = F.struct(F.lit(0).alias("words"), F.lit(1).alias("line"))

    def line_of(word: Column) -> Column:
        def further(state: Column, size: Column) -> Column:
            total = state["words"] + size
            return F.struct(total.alias("words"), (state["line"] + (total < word).cast("int")).alias("line"))

        return F.aggregate("sizes", start, further, lambda state: state["line"])

    rows = once(texts, "sizes", sizes).select("doc_id", "sizes", F.explode("found").alias("run"))
    return rows.select("doc_id", line_of(F.col("run.first")).alias("passage"), "run.license", (-F.col("run.unlike")).alias("dice"))
