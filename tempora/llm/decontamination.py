"""Finding and removing passages of benchmark items in training documents."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tempora.llm.shared import kept
from tempora.llm.words import ALPHANUMERIC, plain_words

#: Words of items that one automaton holds (about 120 MB in a worker), which has one at a time.
AUTOMATON_WORDS = 200_000
#: Characters of items that the driver holds and sends out at a time; more items take further passes.
PASS_CHARS = 50_000_000

SPAN = StructType().add("start", "integer").add("past", "integer")
FOUND = StructType().add("n_words", "long").add("spans", ArrayType(SPAN)).add("items", ArrayType(StringType()))
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("past", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


class Automaton:
    """Generalised suffix automaton of word sequences.

    Reading a text keeps the state of the longest run of words, ending at the current one, that
    occurs in some item. ``windows`` has, for each state, the windows that end with such a run:
    (words, ids of the items with that window).
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.steps, self.links, self.lengths = [{}], [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self.extend(last, word)
        self.shortest = min((min(window, len(words)) for _, words in items if words), default=window)
        own: dict[int, dict[int, set]] = {}
        for item, words in items:
            state, length, size = 0, 0, min(window, len(words))
            for i, word in enumerate(words):
                state, length = self.steps[state][word], i + 1
                if length >= size:
                    end = state
                    while self.lengths[self.links[end]] >= size:
                        end = self.links[end]
                    own.setdefault(end, {}).setdefault(size, set()).add(item)
        self.windows: list[tuple] = [()] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.lengths.__getitem__):
            more = tuple((size, tuple(ids)) for size, ids in own.get(state, {}).items())
            self.windows[state] = more + self.windows[self.links[state]]

    def add(self, steps: dict, link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def split(self, state: int, after: int, word: bytes) -> int:
        """The state for the runs in ``after`` up to one word longer than those of ``state``."""
        if self.lengths[after] == self.lengths[state] + 1:
            return after
        copy = self.add(dict(self.steps[after]), self.links[after], self.lengths[state] + 1)
        self.links[after] = copy
        while state >= 0 and self.steps[state].get(word) == after:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def extend(self, last: int, word: bytes) -> int:
        if (known := self.steps[last].get(word)) is not None:
            return self.split(last, known, word)
        new, state = self.add({}, 0, self.lengths[last] + 1), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self.split(state, self.steps[state][word], word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside windows, joined where they touch, and the items of those windows."""
        steps, links, lengths, windows = self.steps, self.links, self.lengths, self.windows
        known, spans, items, i, size = steps[0], [], set(), 0, len(words)
        while i + self.shortest <= size:
            # A window lies between words that no item has: look for the last of those from the far end.
            far = i + self.shortest - 1
            while far >= i and words[far] in known:
                far -= 1
            if far >= i:
                i = far + 1
                continue
            state = length = 0
            while i < size and (word := words[i]) in known:
                while (after := steps[state].get(word)) is None:
                    state = links[state]
                    length = lengths[state]
                state, length, i = after, length + 1, i + 1
                for width, ids in windows[state]:
                    if width <= length:
                        spans.append((i - width, i))
                        items.update(ids)
        return joined(spans), items


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, past in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(past, out[-1][1]))
        else:
            out.append((start, past))
    return out


@lru_cache(1)
def automaton(items: tuple, window: int) -> Automaton:
    return Automaton([(item, plain_words(text)) for item, text in items], window)


def item_passes(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in passes of about ``PASS_CHARS`` characters, each in blocks for one automaton.

    A block is a tuple of (id, text) with at most ``AUTOMATON_WORDS`` words, or one longer item.
    """
    rows = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    rows = rows.where(F.length("text") > 0)
    passes = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    for i in range(passes):
        blocks, block, held = [], [], 0
        for item, text in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).toLocalIterator():
            size = len(plain_words(text))
            if block and held + size > AUTOMATON_WORDS:
                blocks.append(tuple(block))
                block, held = [], 0
            block.append((item, text))
            held += size
        yield [*blocks, tuple(block)]


def search(texts: list[str | None], blocks: list[tuple], window: int, earlier: list[dict] | None = None) -> list[dict]:
    """For each text its ``n_words``, the ``spans`` of words hit and the ``items`` found, added to ``earlier`` ones."""
    found = [(set(before["items"]), [(s["start"], s["past"]) for s in before["spans"]]) for before in earlier or []]
    found = found or [(set(), []) for _ in texts]
    sizes = [0] * len(texts)
    for block in blocks:
        known = automaton(block, window)
        for i, text in enumerate(texts):
            words = plain_words(text)
            spans, ids = known.find(words)
            found[i][0].update(ids)
            found[i][1].extend(spans)
            sizes[i] = len(words)
    return [
        {"n_words": size, "spans": [{"start": start, "past": past} for start, past in joined(spans)], "items": sorted(ids - {None})}
        for size, (ids, spans) in zip(sizes, found)
    ]


def with_passages(docs: DataFrame, items: DataFrame, window: int, finish: Callable, schema: str | StructType) -> DataFrame:
    """``finish(batch, found)`` gives the output for each Arrow batch of ``docs`` and what was found in its texts.

    One Python step does it all, however large the benchmark. Only if the items exceed one pass, what
    the passes before found is written beside the documents.
    """
    names, context = docs.columns, docs.sparkSession.sparkContext
    before = next(name for name in (f"found_{i}" for i in range(len(names) + 1)) if name not in names)
    def searched(batches: Iterator[pa.RecordBatch], blocks: list[tuple]) -> Iterator[tuple[pa.RecordBatch, list[dict]]]:
        for batch in batches:
            earlier = batch.column(before).to_pylist() if before in batch.schema.names else None
            found = search(batch.column("text").to_pylist(), blocks, window, earlier)
            yield batch.select(names), found

    passes = item_passes(items)
    held = context.broadcast(next(passes))
    for more in passes:
        def note(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch, found in searched(batches, held.value):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, FOUND_ARROW)], [*names, before])

        docs = kept(docs.mapInArrow(note, StructType([*docs.schema.fields[: len(names)]]).add(before, FOUND)))
        held = context.broadcast(more)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in searched(batches, held.value):
            yield finish(batch, found)

    return docs.mapInArrow(run, schema)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: its words, the words inside benchmark windows, and the items they come from.

    A window is ``window`` consecutive words of an item, or all words of a shorter one. Whole texts
    are read; null and empty texts have no words and no hits. Items without words are ignored; items
    without an id hit words but are not listed. ``spans`` has the stretches of words hit.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))

    def describe(batch: pa.RecordBatch, found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, FOUND_ARROW)], ["doc_id", "found"])

    found = with_passages(texts, items, window, describe, StructType([texts.schema["doc_id"]]).add("found", FOUND))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["start"])
    return found.select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )


def cut(text: str, spans: list[dict]) -> str:
    """The text without the words of the spans and what stands between them."""
    raw = text.encode("utf-8", "replace")
    at = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(ALPHANUMERIC))]
    keep, parts = 0, []
    for hit in spans:
        parts.append(raw[keep : at[hit["start"]][0]])
        keep = at[hit["past"] - 1][1]
    return b"".join([*parts, raw[keep:]]).decode("utf-8", "replace")


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_hit: float = 0.8) -> DataFrame:
    """``docs`` without benchmark passages; documents with over ``most_hit`` of their words hit are dropped.

    All columns stay; ``n_chars``, if there, follows the shortened text. Documents without a hit,
    among them null and empty texts, stay as they are.
    """

    def clean(batch: pa.RecordBatch, found: list[dict]) -> pa.RecordBatch:
        hits = [sum(s["past"] - s["start"] for s in each["spans"]) for each in found]
        stays = pa.array([hit <= most_hit * each["n_words"] for hit, each in zip(hits, found)], pa.bool_())
        columns = dict(zip(batch.schema.names, batch.columns))
        texts = [cut(text, each["spans"]) if hit else text for text, hit, each in zip(batch.column("text").to_pylist(), hits, found)]
        columns["text"] = pa.array(texts, batch.schema.field("text").type)
        if "n_chars" in columns:
            sizes = zip(texts, hits, batch.column("n_chars").to_pylist())
            columns["n_chars"] = pa.array([len(text) if hit else size for text, hit, size in sizes], batch.schema.field("n_chars").type)
        return pa.RecordBatch.from_pydict(columns).filter(stays)

    return with_passages(docs, items, window, clean, docs.schema)
