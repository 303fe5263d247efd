"""Every operator on small awkward tables, against plain Python."""

import collections
import datetime as dt
import itertools
import math
import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import decontamination, language_model, near_duplicates as copies
from tempora.llm.decontamination import Automaton, contamination, without_passages
from tempora.llm.licenses import license_notices
from tempora.llm.nearest import search
from tempora.llm.packing import pack
from tempora.llm.quality import quality
from tempora.llm.token_counts import count_tokens
from tempora.llm.toxicity import toxicity
from tempora.llm.url_lists import judge_captures
from tempora.llm.words import spaced_words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Made up for the tests; ``found``, ``_score`` and ``label`` clash with names that operators use.
SCHEMA = "doc_id long, text string, found string, label string, n_chars int"
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE + " extra"), (4, None), (5, ""), (6, " \n\t "), (7, "one two"), (8, "one two"),
    (9, "Grüße  an <|endoftext|> alle, don't!\n\n x"), (10, BASE.replace("word3", "WORD3")), (10, BASE.replace("word3", "WORD3")),
    (11, "long " * 30_000), (12, " ".join(f"other{i}" for i in range(3000))),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", len(t or "")) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_match_the_library(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path).collect())
    sizes = [(i, len((t or "").encode()), len(known.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    assert got == sorted((i, b, n, n > 512) for i, b, n in sizes)
    assert count_tokens(none, path).count() == 0


def test_packing_places_every_token_once(docs, none):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = pack(docs, path).collect()
    total, ends = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        total[r.doc_id] += r.length
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    assert total[4] == total[5] == 1 and set(total) == {i for i, _ in TEXTS}
    for spans in map(sorted, ends.values()):
        assert spans[0][0] == 0 and spans[-1][1] <= 2048
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(ends) <= sum(total.values()) // 2048 + 2
    assert pack(none, path).count() == 0


def groups(texts, size, percent):
    """Components by comparing all pairs of shingle sets."""
    sets = []
    for i, text in texts:
        words = spaced_words(text)
        k = min(size, len(words))
        sets.append((i, {tuple(words[a : a + k]) for a in range(len(words) - k + 1)} if words else set()))
    label = {i: i for i, _ in texts}
    for _ in texts:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates_match_all_pairs(spark, docs, none):
    random = np.random.default_rng(4)
    varied = []
    for i in range(60):
        words = BASE.split()
        for at in random.integers(0, 60, random.integers(0, 4)):
            words[at] = f"changed{random.integers(0, 5)}"
        varied.append((100 + i, " ".join(words)))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(varied, "doc_id long, text string"))
    rows = copies.near_duplicates(table, size=4).collect()
    expected = groups(TEXTS + varied, 4, 80)
    assert {r.doc_id: r.component_id for r in rows} == expected and len(rows) == len(TEXTS) + 60
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert copies.near_duplicates(none).count() == 0


def test_many_texts_just_under_the_limit(spark, monkeypatch):
    """Made-up texts with a long passage in common and an ending of their own, some of which a few others share."""
    monkeypatch.setattr(copies, "BLOCK", 60)
    random = np.random.default_rng(6)
    texts = []
    for i in range(500):
        ending = [f"own{i}x{n}" for n in range(9)]
        if i % 7 == 0:
            ending[:6] = [f"group{i % 5}x{n}" for n in range(6)]
        texts.append((int(i), " ".join([*(f"common{n}" for n in range(60)), *ending])))
    texts = [texts[i] for i in random.permutation(500)]
    sets = [set(copies.shingles(text, 4).tolist()) for _, text in texts]
    near = [(a, b) for a in range(500) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = {i: i for i, _ in texts}
    for _ in range(5):
        for a, b in near:
            i, j = texts[a][0], texts[b][0]
            label[i] = label[j] = min(label[i], label[j])
    assert 50 < len(near) < 2000 and len(set(label.values())) > 400
    rows = copies.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), size=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == label


def test_automaton_matches_search_for_every_window():
    random = np.random.default_rng(2)
    for _ in range(200):
        draw = lambda n: [b"abc"[i : i + 1] for i in random.integers(0, 3, n)]
        items = [(str(i), draw(random.integers(1, 12))) for i in range(random.integers(0, 4))]
        text, window = draw(40), int(random.choice([3, 5]))
        hit, found = set(), set()
        for item, words in items:
            k = min(window, len(words))
            for a in range(len(words) - k + 1):
                for b in range(len(text) - k + 1):
                    if text[b : b + k] == words[a : a + k]:
                        hit |= set(range(b, b + k))
                        found.add(item)
        spans, ids = Automaton(items, window).find(text)
        assert ids == found and {i for a, b in spans for i in range(a, b)} == hit


def test_benchmark_passages_are_found_and_cut(spark, docs, none):
    passage = " ".join(BASE.split()[20:35])
    items = spark.createDataFrame([(1, passage), (2, None), (None, "one two three"), (3, "")], "item_id long, text string")
    rows = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert rows[1].n_hit == 15 and rows[1].n_items == 1 and rows[4].n_words == 0 and not rows[7].contaminated
    cut = {r.doc_id: r for r in without_passages(docs, items).collect()}
    assert "word25" not in cut[1].text and cut[1].n_chars == len(cut[1].text) and cut[7].text == "one two"
    assert without_passages(docs, items).columns == docs.columns and cut[4].text is None
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0
    assert contamination(none, items).count() == 0


def test_large_benchmarks_take_passes_and_blocks(spark, docs, monkeypatch):
    """Made-up items; the results do not depend on how many fit at a time."""
    random = np.random.default_rng(3)
    words = BASE.split() + [f"other{i}" for i in range(300)]
    items = [(i, " ".join(words[at : at + 12])) for i, at in enumerate(random.integers(0, 340, 60).tolist())]
    table = spark.createDataFrame(items, "item_id long, text string")
    named = docs.withColumn("found_0", F.lit("clash"))
    once = [sorted(map(str, f(named, table).collect())) for f in (contamination, without_passages)]
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 50)
    monkeypatch.setattr(decontamination, "PASS_CHARS", 2000)
    assert [sorted(map(str, f(named, table).collect())) for f in (contamination, without_passages)] == once
    monkeypatch.undo()
    plan = without_passages(docs, table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan


def test_toxicity_and_quality_learn_from_labels(spark, docs, none):
    """Made-up texts: toxic ones hold one of two invented insults, bad ones are shouted."""
    random = np.random.default_rng(1)
    rows = []
    for i in range(400):
        words = [f"w{n}" for n in random.integers(0, 200, 40)]
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        words[7] = ("glorf" if i % 8 else "snarbly") if toxic else words[7]
        rows.append((i, " ".join(words) if good else " ".join(words).upper() + "!!!", toxic, good))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    texts = table.select("doc_id", "text", F.lit("x").alias("label"))
    labels, learn = table.drop("text"), F.col("doc_id") < 300
    for name, fit in (("toxic", toxicity), ("quality", quality)):
        score = fit(texts, labels, learn)
        scored = table.withColumn("score", score("text")).where("doc_id >= 300").collect()
        right = sum((r.score > 0.5) == bool(r[name]) for r in scored)
        assert right >= 97
        assert all(0 <= r.score <= 1 for r in docs.select(score("text").alias("score")).collect())
        unlearnt = fit(texts, labels.limit(0), learn)
        assert {r.score for r in docs.select(unlearnt("text").alias("score")).collect()} == {0.5}


def test_toxic_words_of_a_rare_language_count(spark):
    """Made-up texts: invented insults, of which a rare language has seven learnt texts."""
    random = np.random.default_rng(8)
    rows = []
    for i in range(2400):
        words = [f"w{n}" for n in random.integers(0, 300, 20)]
        if toxic := i % 6 == 0:
            words[3], words[12] = random.choice(["glorf", "snarbly", "vockit", "drumple"], 2, replace=False)
        rows.append((i, " ".join(words), int(toxic)))
    for i in range(3000, 3017):
        words = [f"r{n}" for n in random.integers(0, 300, 20)]
        words[5], words[15] = "zurbo", "quimpa"
        rows.append((i, " ".join(words), 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity(table.drop("toxic"), table.drop("text"), F.col("doc_id") < 3007)
    scored = table.where("doc_id >= 3007").select(score("text").alias("score")).collect()
    assert len(scored) == 10 and all(r.score >= 0.7 for r in scored)


def test_long_texts_gather_no_toxicity(spark):
    """Made-up texts: short toxic ones hold two invented insults, and so do long clean ones by chance."""
    random = np.random.default_rng(8)
    insults = ["glorf", "snarbly", "vockit", "drumple"]
    rows = []
    for i in range(1200):
        words = [f"w{n}" for n in random.integers(0, 300, 20)]
        if toxic := i % 6 == 0:
            words[3], words[12] = random.choice(insults, 2, replace=False)
        rows.append((i, " ".join(words), int(toxic)))
    for i in range(2000, 2020):
        rows.append((i, " ".join([*map(str, random.permutation(3000)), *random.choice(insults, 2, replace=False)]), 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity(table.drop("toxic"), table.drop("text"), F.col("doc_id").between(100, 2009))
    scored = table.where("doc_id < 100 or doc_id >= 2010").withColumn("score", score("text")).collect()
    assert len(scored) == 110 and all((r.score >= 0.7) == (r.toxic == 1) for r in scored)


def test_language_model_is_normalised_and_counts_are_exact(docs, none, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    learn = F.col("doc_id") % 3 != 0
    rows = language_model.score_texts(docs, learn).collect()
    tokens = {i: [*spaced_words(t), b"\n"] for i, t in TEXTS}
    counts = collections.Counter(w for i, t in TEXTS if i % 3 for w in tokens[i])
    total, floor = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / floor) for w in words), rel_tol=1e-6)
        assert r.score < 0
    assert len(rows) == len(TEXTS) and language_model.score_texts(none, learn).count() == 0
    shares = np.full(language_model.SYMBOLS, 1 / language_model.SYMBOLS)
    model = language_model.Model(shares)
    every, before = np.arange(language_model.SYMBOLS), np.tile([3, 400, 7], (language_model.SYMBOLS, 1))
    chances = model.log_probabilities(every, before)
    assert math.isclose(np.exp(chances).sum(), 1, rel_tol=1e-4)
    # The third word before counts too.
    before[:, 2] = 8
    assert not np.allclose(chances, model.log_probabilities(every, before))


def test_sums_over_contexts_keep_tiny_products(monkeypatch):
    """Most sums are taken in single precision, and those too small for it once more in double."""
    taken = []
    sums = language_model.sums_of_products
    monkeypatch.setattr(language_model, "sums_of_products", lambda f, rows: taken.append((f.dtype, len(rows))) or sums(f, rows))
    model = language_model.Model(np.full(language_model.SYMBOLS, 1 / language_model.SYMBOLS))
    model.input[:3] = np.eye(3, language_model.SIZE) * 200
    model.output[:] = 0
    model.output[:3, :3] = np.eye(3)
    every = np.arange(language_model.SYMBOLS)
    before = np.concatenate([np.tile(row, (language_model.SYMBOLS, 1)) for row in ([0, 1, 2], [300, 400, 500])])
    chances = np.exp(model.log_probabilities(np.tile(every, 2), before)).reshape(2, -1)
    assert np.allclose(chances.sum(1), 1, rtol=1e-4) and np.allclose(chances[0, :3], 1 / 3, rtol=1e-4)
    assert taken == [(np.float32, 2), (np.float64, 1)]


def test_search_matches_all_products(spark):
    random = np.random.default_rng(6)
    rows = [(int(i), [float(x) for x in random.normal(size=4)]) for i in range(300)]
    rows += [(0, rows[0][1]), (500, rows[1][1]), (501, None), (502, [1.0, None, 2.0, 3.0]), (503, [math.nan] * 4), (504, [math.inf] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, search(table, F.col("vec_id") % 100 == 0).collect()))
    known = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows[:302]]
    expected = []
    for at, (i, v) in enumerate(known):
        if i % 100 == 0:
            best = sorted((-int(v @ w), j) for other, (j, w) in enumerate(known) if other != at)[:10]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert got == sorted(expected)
    assert search(table.limit(0), F.lit(True)).count() == 0


def test_license_notices(spark, none):
    """Made-up documents around notices as projects write them."""
    texts = [(1, "Intro line.\nReleased under the MIT license\nmore"), (2, None), (3, ""), (4, "licensed"),
             (5, "LICENSED under CC BY-NC 4.0"), (6, "Released under the new plan of the city council")]
    found = license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.passage, r.license) for r in found) == [(1, 2, "MIT"), (5, 1, "CC-BY-NC-4.0")]
    assert license_notices(none).count() == 0


def test_license_notices_within_longer_texts(spark):
    """Made-up documents around the wording of well-known licences."""
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice.")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or any later version.")
    filler = "\n".join(f"Line {i} tells of something else." for i in range(40))
    texts = [(i, f"{filler}\n{textwrap.fill(text, 80)}\n{filler}") for i, text in enumerate([mit, bsd, gpl])]
    texts += [(3, mit), (4, "The tool is released under the MIT License. It was written in a week. Its pictures are licensed under CC BY 4.0."),
              (5, "The MIT license of the city was under review.")]
    found = license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.passage, r.license) for r in found) == [
        (0, 41, "MIT"), (1, 41, "BSD"), (2, 42, "GPL-3.0"), (3, 1, "MIT"), (4, 1, "CC-BY-4.0"), (4, 1, "MIT"),
    ]


GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
BSD_CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                  "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {}"
                  "This software is provided by the copyright holders and contributors \"as is\".")
THIRD_CONDITION = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission. ")


@pytest.mark.parametrize("text,licenses", [
    (GNU_HEADER.format("General", 2), ["GPL-2.0"]), (GNU_HEADER.format("General", 3), ["GPL-3.0"]),
    (GNU_HEADER.format("Lesser General", "2.1"), ["LGPL-2.1"]), (GNU_HEADER.format("Affero General", 3), ["AGPL-3.0"]),
    (GNU_HEADER.format("General", 1), ["GPL"]), (GNU_HEADER.split(" as published")[0].format("Affero General"), ["AGPL"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    (BSD_CONDITIONS.format(""), ["BSD", "BSD-2-Clause"]), (BSD_CONDITIONS.format(THIRD_CONDITION), ["BSD", "BSD-3-Clause"]),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", ["ISC"]),
    ("Licensed under CC BY 3.0", ["CC-BY-3.0"]), ("Licensed under CC BY-NC-SA 9.0", []),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
])
def test_notices_name_the_version_that_they_state(spark, text, licenses):
    """The wording of well-known licences; made-up versions are never taken for a real one."""
    found = license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted(r.license for r in found) == licenses


def test_license_notices_match_all_windows(spark):
    """Made-up texts of few words against every run of words."""
    draw = random.Random(8)
    templates = [("A-1.0", "a b c d 1 0"), ("A", "a b c d"), ("B", "b c a d b a c")]
    texts = [" ".join(draw.choice("abcd10") for _ in range(draw.randrange(14))) for _ in range(150)]
    pairs = lambda words: set(zip(words, words[1:]))
    want = {}
    for i, text in enumerate(texts):
        words = text.split()
        runs = []
        for name, template in templates:
            asked = pairs(template.split())
            version = {pair for pair in asked if "0" in pair or "1" in pair}
            for first, last in itertools.combinations(range(len(words)), 2):
                run = pairs(words[first:last + 1])
                dice = 2 * len(run & asked) / (len(run) + len(asked))
                if dice >= 0.8 and version <= run:
                    runs.append((name == "A", -dice, name))
        if runs:
            want[i] = min(runs)[1:]
    got = {}
    for r in license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates, 0.8).collect():
        got[r.doc_id] = min(got.get(r.doc_id, (0, "")), (-r.dice, r.license), key=lambda run: (run[1] in ("", "A"), run))
    assert got == want and len(want) > 5


def test_captures_are_judged_by_the_lists_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("spam", "bad.example", day(5), True), ("spam", "bad.example", day(9), False), ("spam", None, day(1), True)]
    captures = [(1, "http://Sub.Bad.example:80/a", day(4)), (2, "http://sub.bad.example/a", day(5)), (3, "https://u@bad.example", day(8)),
                (4, "http://bad.example", day(9)), (5, "http://notbad.example", day(6)), (6, None, day(6)), (7, "no url", None)]
    got = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz"),
        spark.createDataFrame(entries, "list string, domain string, changed_at timestamp_ntz, listed boolean"),
    )
    assert {r.page_id for r in got.collect() if r.blocked} == {2, 3} and got.count() == 7
