"""Runs of words, against a search of every period at every place."""

import hashlib

import numpy as np

from tempora.llm.repetitions import maximal_runs, repetition_report, repetitions, runs_of


def every_run(words):
    """(start, length, period) of all maximal runs, by trying every period."""
    out = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            past = start
            while past + period < len(words) and words[past] == words[past + period]:
                past += 1
            length = past + period - start
            if length >= max(6, 4 * period):
                part = words[start : start + length]
                if all(any(a != b for a, b in zip(part, part[q:])) for q in range(1, period)):
                    out.add((start, length, period))
            start = past + 1
    return out


def some_words(random):
    """Made-up sequences of few different words, some with planted repetitions."""
    words = random.integers(1, random.integers(2, 5), random.integers(0, 60)).tolist()
    for _ in range(random.integers(0, 3)):
        at = int(random.integers(0, len(words) + 1))
        words[at:at] = random.integers(1, 4, random.integers(1, 6)).tolist() * int(random.integers(2, 7))
    return words


def test_runs_match_every_period_at_every_place():
    random = np.random.default_rng(3)
    for _ in range(1500):
        words = some_words(random)
        expected = every_run(words)
        assert runs_of([b"%d" % w for w in words]) == sorted(expected, key=lambda r: (r[0], r[2]))
        if words:
            assert maximal_runs(words) == expected


def test_documents_with_runs(spark):
    """Made-up texts: nothing to read, no run, one run, two runs that overlap, and a very long one
    with a blank that is no ASCII one."""
    texts = [(1, None), (2, ""), (3, " \n "), (4, "one two three four five six seven"), (5, "so it goes " * 5 + "on"),
             (5, "so it goes " * 5 + "on"), (6, "a a a a a a b a b a b a b c"), (7, "x y\u00a0z\t" * 40_000), (None, "No no " * 9)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, runs string, period int")
    got = {r.doc_id: r for r in repetitions(table).collect()}
    assert [tuple(r) for r in got[5].runs] == [(0, 15, 3)] and got[5].collapsed == "so it goes on"
    assert [tuple(r) for r in got[6].runs] == [(0, 6, 1), (5, 8, 2)] and got[6].collapsed == "a b c"
    assert got[1].collapsed == got[3].collapsed == "" and got[4].collapsed == texts[3][1]
    report = {r.doc_id: r for r in repetition_report(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[6])[1:] == (2, 5, 8, 2, 4000, digest("0,6,1\n5,8,2\n"), digest("a b c"))
    assert tuple(report[1]) == (1, 0, None, None, None, None, digest(""), digest(""))
    assert report[7].length == 80_000 and report[7].period == 2 and report[None].n_runs == 1
    assert repetition_report(table).count() == len(texts) and repetition_report(table.limit(0)).count() == 0
