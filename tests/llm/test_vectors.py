"""Codes and near-duplicates of vectors, against plain numpy."""

import math

import numpy as np
import pyarrow as pa

from tempora.llm import near_vectors as near
from tempora.llm.vector_codes import compress

SCHEMA = "vec_id long, embedding array<float>, label int, node long, row string"
NONE, NAN, INF = None, math.nan, math.inf


def table(spark, rows):
    """Made-up vectors; ``node`` and ``row`` clash with names that the operators use."""
    return spark.createDataFrame([(i, v, label, 1, "x") for i, v, label in rows], SCHEMA)


def plain(vector):
    return [float(x) for x in np.asarray(vector, np.float32)]


def quantised(rows, parts, entries, rounds):
    """Codes, errors and books by comparing every part with every entry."""
    whole = np.array([np.floor(1024 * np.array(v)) for _, v, _ in rows], int).reshape(len(rows), parts, -1)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], whole[i].ravel().tolist()))
    books = whole[order[:entries]].transpose(1, 0, 2).copy()
    for i in range(rounds + 1):
        away = ((whole.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        codes = away.argmin(2)
        if i < rounds:
            for p in range(parts):
                for e in set(codes[p].tolist()):
                    members = whole[codes[p] == e, p]
                    books[p, e] = members.sum(0) // len(members)
    return codes.T.tolist(), away.min(2).sum(0).tolist(), books


def test_codes_match_plain_quantisation(spark):
    random = np.random.default_rng(5)
    rows = [(int(i), plain(random.normal(size=8)), int(i % 3)) for i in random.permutation(400)]
    rows += [rows[0], rows[1], (7, plain(random.normal(size=8)), NONE)] + [(1000 + i, rows[2][1], 1) for i in range(150)]
    codes, errors, books = quantised(rows, 4, 16, 3)
    odd = [(900, NONE, 1), (901, [1.0, NONE] * 4, 1), (902, [NAN] * 8, 1), (903, [INF] * 8, 1)]
    found, got = compress(table(spark, rows + odd + [(904, [1.0], 2)]), entries=16, rounds=3)
    assert (got == books).all()
    expected = [(i, label, tuple(c), e) for (i, _, label), c, e in zip(rows, codes, errors)] + [(904, 2, NONE, NONE)]
    order = lambda r: (r[0], str(r))
    assert sorted(((r.vec_id, r.label, r.code and tuple(r.code), r.error) for r in found.collect()), key=order) == sorted(expected, key=order)
    for empty in ([], odd, [(1, [], 1)]):
        found, got = compress(table(spark, empty))
        assert got.size == 0 and all(r.code is None for r in found.collect())


def test_large_components_are_exact(spark):
    found, _ = compress(table(spark, [(i, plain([2.0**18 + i, 5.0, 1.0, float(-i)]), 1) for i in range(5)]), entries=2, rounds=1)
    assert {r.vec_id: r.error for r in found.collect()}[4] > 0


def groups(rows, least):
    """(vec_id, links, smallest id reachable) of each row, by comparing all pairs."""
    size = len(rows)
    linked = np.zeros((size, size), bool)
    for i, (_, v, label) in enumerate(rows):
        for j, (_, w, other) in enumerate(rows):
            if i != j and label is not None and label == other and v and w and len(v) == len(w) and NONE not in v + w:
                product = math.sqrt(sum(x * x for x in v) * sum(x * x for x in w))
                linked[i, j] = 0 < product < INF and sum(x * y for x, y in zip(v, w)) / product >= least
    reach = [i for i, _, _ in rows]
    for _ in rows:
        reach = [min([reach[i], *(reach[j] for j in np.flatnonzero(linked[i]))]) for i in range(size)]
    return sorted((i, int(n), r, i == r) for (i, _, _), n, r in zip(rows, linked.sum(1), reach))


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    """Made-up vectors around a few centres, so that many cosines lie just beside the limit."""
    monkeypatch.setattr(near, "BUCKET", 16)
    monkeypatch.setattr(near, "BLOCK", 30)
    random = np.random.default_rng(9)
    centres = random.normal(size=(12, 24))
    rows = [(int(i), plain(centres[i % 12] + random.normal(size=24) * random.choice([0.05, 0.2, 0.3])), int(i % 3 // 2)) for i in random.permutation(500)]
    rows += [(600 + i, rows[0][1], rows[0][2]) for i in range(40)] + [rows[5], (3, plain(random.normal(size=24)), 1)]
    rows += [(700, NONE, 1), (701, [0.0] * 24, 1), (702, [0.0] * 24, 1), (703, [1.0, NONE], 1), (704, [NAN, 1.0], 1), (705, [INF, 1.0], 1),
             (706, [], 1), (707, [1.0, 2.0], 1), (708, [2.0, 4.0], 1), (709, [1.0, 2.0], NONE), (710, [1e-30, 2e-30], 1)]
    found = near.near_vectors(table(spark, rows))
    assert sorted(map(tuple, found.collect())) == groups(rows, 0.93)
    assert near.near_vectors(table(spark, [])).count() == 0
    alone = near.near_vectors(table(spark, [(NONE, [1.0], 1), (1, [1.0], 1)])).collect()
    assert sorted(map(str, map(tuple, alone))) == ["(1, 0, 1, True)", "(None, 0, None, True)"]


def test_estimates_are_unbiased_and_within_their_bounds():
    random = np.random.default_rng(4)
    rows = random.normal(size=(400, 64))
    rows[200:] = rows[:200] + random.normal(size=(200, 64)) * 0.3
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    codes = pa.table(near.encoded(rows))
    cosines = rows @ rows.T
    assert near.can_be(codes, codes, 0.93)[cosines >= 0.93].all()
    assert near.can_be(codes, codes, 0.93)[cosines < 0.5].mean() < 0.01
