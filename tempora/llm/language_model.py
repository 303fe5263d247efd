"""Log-bilinear language model with noise-contrastive training, scoring whole texts.

The model predicts symbols: the most frequent words each have their own, and the other words share
one per word ending. A word within an ending has its smoothed share of that ending's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tempora.llm.shared import kept
from tempora.llm.words import Lookup, spaced_words

#: Own symbols, endings, size of a vector, words of context, noise words of a batch, tokens of a batch.
WORDS, ENDINGS, SIZE, CONTEXT, NOISE, BATCH = 256, 256, 24, 3, 64, 1024
SYMBOLS = WORDS + ENDINGS
#: Words whose counts every worker holds (16 bytes each); the others are looked up by a join.
FREQUENT = 500_000
#: Documents on which the driver trains the common starting point.
START_DOCUMENTS = 500
SMOOTHING = 0.1
#: Numbers of the vectors' elements.
CELLS = np.arange(SYMBOLS * SIZE).reshape(SYMBOLS, SIZE)


def token(word: bytes) -> int:
    """A hash of the word whose last eight bits name its ending."""
    return xxhash.xxh3_64_intdigest(word) >> 8 << 8 | xxhash.xxh3_64_intdigest(word[-2:]) & 0xFF


TOKENS = Lookup(token, 1_000_000)
#: Closes every text; a line break is never part of a word.
END = token(b"\n")


def tokens(text: str | None) -> np.ndarray:
    words = spaced_words(text)
    out = np.full(len(words) + 1, END, np.uint64)
    out[:-1] = np.fromiter(map(TOKENS.__getitem__, words), np.uint64, len(words))
    return out


def count_words(docs: DataFrame) -> DataFrame:
    """``token, n`` over all texts, summed within each task before the shuffle."""

    def summed(parts: list) -> tuple:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = np.concatenate([tokens(text) for text in batch.column(0).slice(start, 500).to_pylist()])
                held.append(np.unique(found, return_counts=True))
                size += len(held[-1][0])
                if size > 2_000_000:
                    held = [summed(held)]
                    size = len(held[0][0])
                    if size > 1_000_000:
                        yield pa.RecordBatch.from_pydict({"token": held[0][0].view(np.int64), "n": held[0][1]})
                        held, size = [], 0
        if held:
            keys, n = summed(held)
            yield pa.RecordBatch.from_pydict({"token": keys.view(np.int64), "n": n})

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of the frequent words, and the symbol of every word."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        top = np.lexsort((self.words, -self.counts))[:WORDS]
        self.own = np.full(len(words), -1)
        self.own[top] = np.arange(len(top))

    def find(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols, and counts (-1: not among the frequent words)."""
        at = np.minimum(np.searchsorted(self.words, found), max(len(self.words) - 1, 0))
        known = self.words[at] == found if len(self.words) else np.zeros(len(found), bool)
        ending = WORDS + (found & np.uint64(0xFF)).astype(np.int64)
        if not len(self.words):
            return ending, np.full(len(found), -1)
        own = np.where(known, self.own[at], -1)
        return np.where(own >= 0, own, ending), np.where(known, self.counts[at], -1)


class Model:
    """Scores a symbol as ``output . (sum of weight_i * input_i over the words before) + bias``."""

    def __init__(self, shares: np.ndarray, values: np.ndarray | None = None):
        self.shares = shares
        if values is None:
            random = np.random.default_rng(3).normal(0, 0.1, (2 * SYMBOLS + CONTEXT, SIZE))
            random[-CONTEXT:] = 1
            values = np.concatenate([random.ravel(), np.log(shares)])
        self.values = values.astype(np.float32)
        vectors = self.values[:-SYMBOLS].reshape(-1, SIZE)
        self.output, self.input, self.weights = vectors[:SYMBOLS], vectors[SYMBOLS:-CONTEXT], vectors[-CONTEXT:]
        self.bias = self.values[-SYMBOLS:]
        self.steps = np.full(len(self.values), 1e-2, np.float32)

    def train(self, symbols: np.ndarray, before: np.ndarray, random: np.random.Generator) -> None:
        """One pass over the tokens: tell each from noise words drawn by their overall shares."""
        chance = np.log(NOISE * self.shares).astype(np.float32)
        cumulative = np.cumsum(self.shares)
        places = np.ascontiguousarray(before.T)
        for start in range(0, len(symbols), BATCH):
            word, past = symbols[start : start + BATCH], places[:, start : start + BATCH]
            noise = np.minimum(np.searchsorted(cumulative, random.random(NOISE)), SYMBOLS - 1)
            inputs = [self.input.take(p, 0) for p in past]
            context = sum(weight * rows for weight, rows in zip(self.weights, inputs))
            right, wrong, bias = self.output.take(word, 0), self.output.take(noise, 0), self.bias - chance
            up = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", context, right) + bias[word], -30, 30)))
            # In place, as this is the largest array: minus the chance that a noise word is taken for real.
            down = context @ -wrong.T
            down -= bias[noise]
            np.exp(np.clip(down, -30, 30, out=down), out=down)
            down += 1
            np.divide(-1, down, out=down)

            change = np.empty_like(self.values)
            vectors, drawn = change[:-SYMBOLS].reshape(-1, SIZE), np.append(word, noise)
            vectors[:SYMBOLS] = summed(drawn, np.concatenate([up[:, None] * context, down.T @ context]))
            change[-SYMBOLS:] = np.bincount(drawn, np.append(up, np.ones(len(word), np.float32) @ down), SYMBOLS)
            pull = up[:, None] * right + down @ wrong
            vectors[SYMBOLS:-CONTEXT] = summed(past.ravel(), (self.weights[:, None] * pull).reshape(-1, SIZE))
            vectors[-CONTEXT:] = [np.einsum("ij,ij->j", pull, rows) for rows in inputs]
            change /= len(word)
            self.steps += change * change
            self.values += 0.1 * change / np.sqrt(self.steps)

    def log_probabilities(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probabilities, which add up to 1 after any context.

        A score is a sum of one term for each place of the context, so matrix products give the terms of all
        pairs of symbols, and their exponentials multiply to that of the score. The sum over all symbols is
        taken once for each distinct context.
        """
        terms = (self.weights[:, None] * self.input) @ self.output.T
        terms[0] += self.bias
        most = terms.max(2)
        powers = np.exp((terms - most[:, :, None]).astype(np.float64))
        keys = before @ SYMBOLS ** np.arange(CONTEXT)
        _, first, at = np.unique(keys, return_index=True, return_inverse=True)
        past = before[first]
        totals = sums_of_products(powers.astype(np.float32), past)
        # Products this small lose digits in single precision.
        small = totals < 1e-25
        totals[small] = sums_of_products(powers, past[small])
        totals = np.log(totals) + sum(most[i][past[:, i]] for i in range(CONTEXT))
        return sum(terms[i][before[:, i], symbols] for i in range(CONTEXT)) - totals[at]


def sums_of_products(factors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each of ``rows``, the product of the rows it names in each of the tables ``factors``, added up."""
    totals = np.empty(len(rows))
    for start in range(0, len(rows), 128):  # few enough to stay in the processor's cache
        *places, last = rows[start : start + 128].T
        product = factors[0].take(places[0], 0)
        for table, place in zip(factors[1:], places[1:]):
            product *= table.take(place, 0)
        totals[start : start + 128] = np.einsum("ij,ij->i", product, factors[-1].take(last, 0))
    return totals


def summed(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The vectors of each of the symbols ``rows``, added up."""
    return np.bincount(CELLS.take(rows, 0).ravel(), vectors.ravel(), SYMBOLS * SIZE).reshape(SYMBOLS, SIZE)


def with_past(vocabulary: Vocabulary, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, the symbols before each (the end symbol before a text) and counts, over texts in a row."""
    symbols, counts = vocabulary.find(np.concatenate(found))
    closing = vocabulary.find(np.array([END], np.uint64))[0][0]
    place = np.concatenate([np.arange(len(f)) for f in found])
    past = [np.where(place >= i, np.roll(symbols, i), closing) for i in range(1, CONTEXT + 1)]
    return symbols, np.stack(past, 1), counts


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of whole texts under a unigram and the log-bilinear model.

    Learns from the documents that ``learn`` admits: word counts from all of them, then vectors
    trained within each partition from a common start and averaged by tokens. Returns per row
    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Words are cut at ASCII white space
    with A-Z in lower case; every text ends with one more token, so null and empty texts have one.
    Unknown words count as 0.1 occurrences. Repeated rows are scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    training = docs.where(learn)
    counts = kept(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The smallest count with at most FREQUENT words at or above it.
    least, words = 1 << 62, 0
    for n, many in counts.where("n > 1").groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if words + many > FREQUENT:
            break
        least, words = n, words + many
    table = counts.where(F.col("n") >= least).toArrow()
    vocabulary = Vocabulary(table["token"].to_numpy().view(np.uint64), table["n"].to_numpy())

    # Tokens and distinct words of each ending, without the words that have their own symbol.
    endings = np.zeros((ENDINGS, 2))
    for ending, tokens_, words_ in counts.groupBy(F.col("token").bitwiseAND(0xFF)).agg(F.sum("n"), F.count("*")).collect():
        endings[ending] = tokens_, words_
    own = vocabulary.own >= 0
    np.subtract.at(endings, (vocabulary.words[own] & np.uint64(0xFF)).astype(int), np.stack([vocabulary.counts[own], np.ones(own.sum())], 1))
    below = endings[:, 0] + SMOOTHING * (endings[:, 1] + 1)
    shares = np.concatenate([np.zeros(WORDS), endings[:, 0]])
    shares[vocabulary.own[own]] = vocabulary.counts[own]
    shares = (shares + 1) / (shares + 1).sum()

    start = Model(shares)
    first = training.select(F.col("text").cast("string"), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(START_DOCUMENTS)
    if sample := [tokens(r["text"]) for r in first.collect()]:
        symbols, before, _ = with_past(vocabulary, sample)
        start.train(symbols, before, np.random.default_rng(5))
    held = spark.sparkContext.broadcast((vocabulary, shares, start.values))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shares, values = held.value
        model, random, seen = Model(shares, values.copy()), np.random.default_rng(5), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                symbols, before, _ = with_past(known, [tokens(t) for t in batch.column(0).slice(at, 500).to_pylist()])
                model.train(symbols, before, random)
                seen += len(symbols)
        if seen:
            values = np.append(model.values.astype(float), 1) * seen
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(values)), "value": values})

    cells = training.select(F.col("text").cast("string")).mapInArrow(fit, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    values = np.zeros(len(start.values) + 1)
    for cell, value in cells.collect():  # as many as the model has numbers
        values[cell] = value
    values = values[:-1] / values[-1] if values[-1] else start.values
    trained = spark.sparkContext.broadcast(values)
    floor = total + SMOOTHING * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shares, _ = held.value
        model = Model(shares, trained.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [tokens(text) for text in part.column("text").to_pylist()]
                symbols, before, counts = with_past(known, found)
                every, rare = np.concatenate(found), counts < 0
                # Rare words get their counts, and the terms that depend on them, from the join below.
                base = np.where(rare, 0, np.log10((np.maximum(counts, 0) + SMOOTHING) / floor))
                within = np.log10((np.where(rare, 1, counts) + 0.0 + SMOOTHING) / below[(every & np.uint64(0xFF)).astype(int)])
                full = model.log_probabilities(symbols, before) / np.log(10) + np.where((symbols >= WORDS) & ~rare, within, 0)
                ends = np.cumsum([len(f) for f in found])
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "row": part.column("row"), "doc_id": part.column("doc_id"), "n_tokens": ends - starts,
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(full, starts),
                    "rare": pa.array([every[a:b][rare[a:b]].view(np.int64) for a, b in zip(starts, ends)], pa.list_(pa.int64())),
                })

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = kept(numbered.mapInArrow(score, schema))
    rare = scored.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
    rare = rare.join(counts.where(F.col("n") < least), "token", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    ending = F.element_at(F.array(*map(F.lit, below.tolist())), (F.col("token").bitwiseAND(0xFF) + 1).cast("int"))
    more = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10((F.col("n") + SMOOTHING) / floor)).alias("base"),
        F.sum(F.col("times") * F.log10((F.col("n") + SMOOTHING) / ending)).alias("within"),
    )
    plus = lambda name, other: (F.col(name) + F.coalesce(other, F.lit(0))).alias(name)
    return scored.join(more, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "base"), plus("score", "within"),
    )
