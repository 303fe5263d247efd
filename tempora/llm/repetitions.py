"""Passages of a text that repeat themselves at once, found with suffix trees.

Every maximal repetition contains a Lyndon word as long as its period, in the order of the words or in
its reverse, that begins where no longer Lyndon word begins. So each position gives two candidates, and
the longest common extensions of a candidate and its successor to both sides tell the repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tempora.llm.words import map_texts, mixed, word_hashes

#: A repetition is at least so long in words, and so many times its period.
SHORTEST, TIMES = 6, 4


class SuffixTree:
    """Ukkonen's suffix tree of numbers from 1, closed by a 0, for common prefixes of its suffixes.

    ``ranks`` has the place of each suffix in sorted order.
    """

    def __init__(self, numbers: list[int]):
        text = [*numbers, 0]
        size, base = len(text), max(text) + 1
        starts, ends, links, steps = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, number in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * base + text[edge]
                child = steps.get(key)
                if child is None:
                    steps[key] = len(starts)
                    inner = node
                else:
                    start = starts[child]
                    width = ends[child] - start
                    if length >= width:
                        node, edge, length = child, edge + width, length - width
                        continue
                    if text[start + length] == number:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    inner = len(starts)
                    starts.append(start)
                    ends.append(start + length)
                    links.append(0)
                    starts[child] = start + length
                    steps[key] = inner
                    steps[inner * base + text[start + length]] = child
                    steps[inner * base + number] = len(starts)
                starts.append(i)
                ends.append(size)
                links.append(0)
                if unlinked:
                    links[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.tour(starts, ends, steps, base, size)

    def tour(self, starts: list[int], ends: list[int], steps: dict[int, int], base: int, size: int) -> None:
        """Walks the tree in order.

        The lowest common ancestor of two leaves is the lowest node that the tour passes between them. Of
        the tour only the lowest depth between neighbouring leaves is kept, with the minima of all
        stretches of 2, 4, 8 ... of them, so that two look-ups answer for any two leaves.
        """
        children: list[list[int]] = [[] for _ in starts]
        for key in sorted(steps, reverse=True):
            children[key // base].append(steps[key])
        order, lows, stack = [], [], [(0, 0, 0)]
        while stack:
            node, above, low = stack.pop()
            depth = above + ends[node] - starts[node]
            if below := children[node]:
                stack += [(child, depth, depth) for child in below[:-1]]
                stack.append((below[-1], depth, low))
            else:
                order.append(size - depth)
                lows.append(low)
        self.ranks = np.empty(size, np.int64)
        self.ranks[order] = np.arange(size)
        self.lows = [np.array(lows, np.int32)]
        while 2 << len(self.lows) - 1 <= size:
            last, half = self.lows[-1], 1 << len(self.lows) - 1
            self.lows.append(np.minimum(last[:-half], last[half:]))

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at two different places have in common, for arrays of places."""
        a, b = self.ranks[left], self.ranks[right]
        first, past = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((past - first).astype(float))[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.lows[k][first[at]], self.lows[k][past[at] - (1 << k)])
        return out


def next_smaller(ranks: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, or the end."""
    out, stack = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            out[stack.pop()] = i
        stack.append(i)
    return out


def maximal_runs(numbers: list[int]) -> set[tuple[int, int, int]]:
    """All (start, length, period) of at least ``SHORTEST`` numbers and ``TIMES`` periods.

    The period is the smallest one, and no neighbouring number extends the run.
    """
    size = len(numbers)
    tree, back = SuffixTree(numbers), SuffixTree(numbers[::-1])
    found = set()
    for ranks in (tree.ranks, -tree.ranks):
        past = np.array(next_smaller(ranks.tolist())[:size])
        first = np.flatnonzero(past <= size - 1)
        past = past[first]
        period = past - first
        start = first - back.common(size - first, size - past)
        length = past + tree.common(first, past) - start
        long = length >= np.maximum(SHORTEST, TIMES * period)
        found.update(zip(start[long].tolist(), length[long].tolist(), period[long].tolist()))
    return found


def repeated_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """The stretches, as (start, past), that can hold a run.

    Each three neighbouring words of a run occur in it at least three times, so a run lies between
    places where that is not so. Most texts have no such stretch and need no tree.
    """
    if len(words) < SHORTEST:
        return []
    hashes = word_hashes(words)
    triples = mixed(mixed(hashes[:-2]) + hashes[1:-1]) + mixed(hashes[2:])
    _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
    frequent = np.concatenate([[False], times[which] >= TIMES - 1, [False]])
    starts, pasts = np.flatnonzero(np.diff(frequent)).reshape(-1, 2).T
    long = pasts - starts >= SHORTEST - 2
    return list(zip(starts[long].tolist(), (pasts[long] + 2).tolist()))


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The maximal runs of words as (start, length, period), by start and then period."""
    found = []
    for start, past in repeated_stretches(words):
        known: dict[bytes, int] = {}
        numbers = [known.setdefault(word, len(known) + 1) for word in words[start:past]]
        found += [(start + at, length, period) for at, length, period in maximal_runs(numbers)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words, joined by blanks, with one period left of each run."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode("utf-8", "replace")


def repetitions(docs: DataFrame) -> DataFrame:
    """The runs of each document and its text without them: ``doc_id, runs, collapsed``.

    Words lie between ASCII white space; case counts. A run is a stretch of at least ``SHORTEST`` words
    and ``TIMES`` times its smallest period that no neighbouring word extends. ``runs`` holds ``start``
    (number of the first word, from 0), ``length`` and ``period``, by start and then period. ``collapsed``
    keeps of each run its first period. Null and empty texts have no runs and an empty text left; repeated
    rows give theirs each; other columns are ignored.
    """

    def find(ids: list, texts: list) -> dict:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            runs = runs_of(words)
            rows.append((runs, collapsed(words, runs)))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        named = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in rows]
        return {"doc_id": pa.array(ids, pa.int64()), "runs": pa.array(named, kind), "collapsed": pa.array([text for _, text in rows], pa.string())}

    return map_texts(docs, find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest run, and digests of all runs and of the text left.

    The longest run is the first one among equals; its ``exponent_milli`` says how many thousandths of a
    period it lasts. Documents without a run have nulls there.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = repetitions(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length = -F.col("best.less")
    return found.select(
        "doc_id", "n_runs", "best.start", length.alias("length"), "best.period",
        F.floor(1000 * length / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
