"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all their terms: words, and the first letters of
longer words, which stand for their other forms. Document frequencies come from
the whole corpus. Each term's weight is multiplied by the strength of its
association with a label among the examples (the root of chi-square), so rare
telling words count and common ones that fit either label hardly do. A term of
no example has no evidence and no weight.

A text is compared by exact cosine with the labelled examples in an inverted
index. Terms of many examples lie in a matrix and are multiplied for several
texts at once. For the others, the index keeps the largest weight of each term
in each block of examples. These maxima bound what any example of a block can
score, so blocks that can't reach the best ones found so far are never opened,
and no neighbour is missed. The neighbours vote, nearer ones with more weight and
those at a right angle with none, and the share of votes becomes a probability by
a logistic fit on the examples themselves. No row votes on itself: examples with
its key are left out of its neighbours, in the fit and in every score.

There are at most ``MAX_EXAMPLES`` examples of either label, chosen by a hash of
their key, so the index has the size of their texts whatever the size of the
corpus; every text is scored, over its whole length.

Null and empty texts, and texts without a term of the examples, get the probability
that fits no votes. Labels that are null or have no text are ignored. Without
examples of both labels every score is the share of positive examples, or 0
without any example. Rows come back one for one, whatever their keys.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.llm.batches import small_steps, texts_of
from textledger.llm.memo import PieceMemo
from textledger.llm.storage import stored

MAX_EXAMPLES = 2_000
STEM = 4
NEIGHBOURS = 15
BLOCK = 64
#: Terms found in at least one of so many examples lie in the matrix.
COMMON = 16
#: Texts whose common terms are multiplied at once.
TEXTS_AT_ONCE = 64
THRESHOLD = 0.7

_LETTERS = re.compile(r"[^\W\d_]+")
_KEPT_WORDS = 300_000


def terms_of(token: str) -> list[str]:
    """The terms of a stretch of lower-case text without white space."""
    words = _LETTERS.findall(token)
    return words + [w[:STEM] + "*" for w in words if len(w) > STEM]


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first``, as many as its size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)


@dataclass
class ExampleIndex:
    """Block-max inverted index over unit vectors of labelled examples, with the fitted votes."""

    terms: dict[str, int]
    term_weights: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    row: np.ndarray  # of each term in the matrix, or -1
    matrix: np.ndarray  # weights of common terms by example
    first: np.ndarray  # of each other term, its place in the entries
    block: np.ndarray  # entries: the blocks with the term, their largest weight and their place in the postings
    block_max: np.ndarray
    posting: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    base_rate: float
    slope: float = 1.0
    shift: float = 0.0
    known: PieceMemo | None = None
    places: dict[int, list[int]] = field(default_factory=dict)  # of the examples with a key

    @classmethod
    def build(
        cls, terms: list[str], term_weights: np.ndarray, keys: list, labels: list, vectors: list, base_rate: float
    ) -> ExampleIndex:
        """``vectors`` has the (term numbers, weights) of each example."""
        example = np.repeat(np.arange(len(keys)), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors] or [[]]).astype(np.int64)
        weight = np.concatenate([w for _, w in vectors] or [[]]).astype(np.float64)
        common = np.flatnonzero(np.bincount(term, minlength=len(terms)) * COMMON >= max(1, len(keys)))
        row = np.full(len(terms), -1, np.int32)
        row[common] = np.arange(len(common))
        matrix = np.zeros((len(common), len(keys)))
        inside = row[term] >= 0
        matrix[row[term[inside]], example[inside]] = weight[inside]

        order = np.flatnonzero(~inside)
        order = order[np.argsort(term[order], kind="stable")]
        term, example, weight = term[order], example[order], weight[order]
        blocks = max(1, -(-len(keys) // BLOCK))
        entries, posting = np.unique(term * blocks + example // BLOCK, return_index=True)
        index = cls(
            dict(zip(terms, range(len(terms)), strict=True)), term_weights, np.array(keys, np.int64), np.array(labels, np.float64),
            row, matrix, np.searchsorted(entries, np.arange(len(terms) + 1) * blocks), entries % blocks,
            np.maximum.reduceat(weight, posting) if len(posting) else np.zeros(0), np.append(posting, len(term)),
            example.astype(np.int32), weight, base_rate,
        )
        for place, key in enumerate(keys):
            index.places.setdefault(key, []).append(place)
        index._calibrate(vectors)
        return index

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights of a text's unit vector."""
        if self.known is None:
            self.known = known_terms(self.terms)
        tokens = Counter(text.lower().split())
        found = list(self.known.results(tokens))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        all_terms = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        times = np.repeat(np.fromiter(tokens.values(), np.int64, len(found)), sizes)
        terms, place = np.unique(all_terms, return_inverse=True)
        return _weighed(terms, np.bincount(place, times, minlength=len(terms)), self.term_weights)

    def nearest_of_each(self, vectors: list, keys: Iterable[int | None] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for every vector, leaving out the examples with its key."""
        own = [self.places.get(k, []) for k in keys] if keys is not None else [[]] * len(vectors)
        for start in range(0, len(vectors), TEXTS_AT_ONCE):
            some = vectors[start : start + TEXTS_AT_ONCE]
            weights = np.zeros((len(some), len(self.matrix)))
            for i, (terms, by) in enumerate(some):
                rows = self.row[terms]
                weights[i, rows[rows >= 0]] = by[rows >= 0]
            for i, scores in enumerate(weights @ self.matrix):
                yield self._nearest(*some[i], scores, own[start + i])

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the highest positive cosines, ties by their order, and these cosines."""
        return next(self.nearest_of_each([(terms, weights)]))

    def _nearest(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, without: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """``scores`` has each example's share of the cosine from common terms."""
        others = self.row[terms] < 0
        first = self.first[terms[others]]
        sizes = self.first[terms[others] + 1] - first
        entries, by = _ranges(first, sizes), np.repeat(weights[others], sizes)
        block = self.block[entries]
        scores[without] = 0
        bounds = np.maximum.reduceat(scores, np.arange(0, len(scores), BLOCK))
        bounds += np.bincount(block, by * self.block_max[entries], minlength=len(bounds))
        order = np.argsort(-bounds, kind="stable")
        # Each round costs as much as opening many blocks, and few texts need less than half of them.
        least, at, step = 0.0, 0, max(8, len(order) // 2)
        while at < len(order) and bounds[order[at]] > 0 and bounds[order[at]] >= least - 1e-9:
            opened = np.zeros(len(bounds), bool)
            opened[order[at : at + step]] = True
            inside = opened[block]
            start = self.posting[entries[inside]]
            sizes = self.posting[entries[inside] + 1] - start
            postings = _ranges(start, sizes)
            scores += np.bincount(self.example[postings], np.repeat(by[inside], sizes) * self.weight[postings], minlength=len(scores))
            scores[without] = 0
            least = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS] if len(scores) > NEIGHBOURS else 0.0
            at, step = at + step, step * 2
        best = np.flatnonzero(scores >= max(least - 1e-9, 1e-12))
        # Sums of the same weights in another order differ in the last digits; rounded, they are ties.
        cosines = scores[best].round(9)
        order = np.argsort(-cosines, kind="stable")[:NEIGHBOURS]
        return best[order], np.minimum(cosines[order], 1.0)

    def votes(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """Log-odds of the neighbours' votes; the base rate counts as one vote, like that of a neighbour at a cosine of about a half."""
        weight = cosines / (1.05 - cosines)
        share = (weight @ self.labels[near] + self.base_rate) / (weight.sum() + 1)
        return math.log(share / (1 - share))

    def score(self, votes: float) -> float:
        """The calibrated probability of votes."""
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * votes + self.shift))))

    def _calibrate(self, vectors: list) -> None:
        """Logistic fit of labels to votes, weighted to the corpus's share of positive labels."""
        x = np.array([self.votes(*near) for near in self.nearest_of_each(vectors, self.keys.tolist())])
        positive = self.labels.sum()
        weight = np.where(self.labels == 1, self.base_rate / positive, (1 - self.base_rate) / (len(x) - positive)) * len(x)
        # Targets short of 0 and 1 and a small penalty keep the fit finite when votes separate the labels.
        target = np.where(self.labels == 1, 1 - 1 / (positive + 2), 1 / (len(x) - positive + 2))
        design, fit = np.stack([x, np.ones(len(x))], axis=1), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
            slope = design.T @ (weight * (target - p)) - 1e-3 * fit
            curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
            move = np.clip(np.linalg.solve(curve, slope), -2, 2)
            fit = fit + move
            if abs(move).max() < 1e-8:
                break
        self.slope, self.shift = max(float(fit[0]), 1e-3), float(fit[1])


def known_terms(numbers: dict[str, int]) -> PieceMemo:
    """A table from tokens to the numbers of their terms."""
    return PieceMemo(lambda token: tuple(numbers[t] for t in terms_of(token) if t in numbers), most=_KEPT_WORDS)


def unit_vector(counts: dict[int, int], term_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers in order, and log-scaled counts times the terms' weights, scaled to length one."""
    terms = np.fromiter(counts.keys(), np.int64, len(counts))
    order = np.argsort(terms)
    return _weighed(terms[order], np.fromiter(counts.values(), np.float64, len(counts))[order], term_weights)


def _weighed(terms: np.ndarray, counts: np.ndarray, term_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = (1 + np.log(counts)) * term_weights[terms]
    return terms, weights / (np.linalg.norm(weights) or 1.0)


def document_frequencies(documents: DataFrame, terms: list[str], *, text: str) -> tuple[int, np.ndarray]:
    """The number of all documents, and of those with each term."""
    shared = documents.sparkSession.sparkContext.broadcast(dict(zip(terms, range(len(terms)), strict=True)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        known = known_terms(numbers)
        # The last place counts the documents.
        found = np.zeros(len(numbers) + 1, np.int64)
        for batch in small_steps(batches, "text"):
            for t in texts_of(batch):
                # A term that several words share is added once: repeated places in an index count as one.
                found[np.fromiter(chain.from_iterable(known.results(set(t.lower().split()))), np.int64)] += 1
                found[-1] += 1
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], ["term", "n"])

    counts = documents.select(F.col(text).alias("text")).mapInArrow(count, "term long, n long")
    total = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(terms) + 1, np.int64)
    frequencies[total["term"].to_numpy()] = total["n"].to_numpy()
    return int(frequencies[-1]), frequencies[:-1]


def learn(documents: DataFrame, labels: DataFrame, *, key: str, text: str, label: str) -> ExampleIndex | float:
    """The index of labelled examples, or the constant score where one label is missing."""
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    chosen = [marks.where(F.col("label") == v).orderBy(F.xxhash64("key"), "key").limit(MAX_EXAMPLES) for v in (0, 1)]
    # At most twice MAX_EXAMPLES rows.
    sample = F.broadcast(stored(chosen[0].unionByName(chosen[1]), "examples"))

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            found = [Counter(term for token in t.lower().split() for term in terms_of(token)) for t in texts_of(batch)]
            counts = pa.array([list(c.items()) for c in found], pa.map_(pa.string(), pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), counts], ["key", "label", "counts"])

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key")
    examples = texts.select(F.col("key").cast("long"), "label", "text").mapInArrow(
        count_terms, "key long, label int, counts map<string, long>"
    )
    examples = stored(examples, "example-terms")
    rows = examples.orderBy("label", "key").toArrow().combine_chunks()
    marked = rows["label"].to_numpy()
    n, positive = len(marked), int(marked.sum())
    if positive in (0, n):
        return rate if n else 0.0

    counts = rows["counts"].chunk(0)
    named = counts.keys.dictionary_encode()
    terms, numbers, times = named.dictionary.to_pylist(), named.indices.to_numpy(), counts.items.to_numpy()
    ends = counts.offsets.to_numpy()
    df = np.bincount(numbers, minlength=len(terms)).astype(np.float64)
    df_1 = np.bincount(numbers, np.repeat(marked, np.diff(ends)), minlength=len(terms))
    # A term of every example tells nothing.
    chi_square = n * (df_1 * n - df * positive) ** 2 / (np.maximum(df * (n - df), 1) * positive * (n - positive))
    size, frequencies = document_frequencies(documents, terms, text=text)
    term_weights = (np.log((1 + size) / (1 + frequencies)) + 1) * np.sqrt(chi_square)
    vectors = [
        unit_vector(dict(zip(numbers[a:b].tolist(), times[a:b].tolist(), strict=True)), term_weights)
        for a, b in zip(ends, ends[1:], strict=False)
    ]
    return ExampleIndex.build(terms, term_weights, [k or 0 for k in rows["key"].to_pylist()], marked.tolist(), vectors, rate)


def score_texts(documents: DataFrame, model: ExampleIndex | float, *, key: str, text: str) -> DataFrame:
    """``(key, score, evidence)`` per row: the probability of label 1, and the nearest examples behind it."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            results = _score_all(shared.value, texts_of(batch), batch.column("key").to_pylist())
            columns = [batch.column("key"), pa.array([s for s, _ in results], pa.float64()), pa.array([e for _, e in results], _EVIDENCE)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "score", "evidence"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"key long, score double, {EVIDENCE}")


def drop_toxic(documents: DataFrame, model: ExampleIndex | float, *, key: str, text: str, threshold: float = THRESHOLD) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, text):
            scores = _score_all(shared.value, texts_of(batch, text), batch.column(key).to_pylist())
            yield batch.filter(pa.array([s < threshold for s, _ in scores], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


EVIDENCE = "evidence array<struct<key: long, cosine: double, label: int>>"
_EVIDENCE = pa.list_(pa.struct([("key", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())]))


def _score_all(model: ExampleIndex | float, texts: list[str], keys: list[int | None]) -> list[tuple[float, list[dict]]]:
    if isinstance(model, float):
        return [(model, []) for _ in texts]
    results = []
    for near, cosines in model.nearest_of_each([model.vector(t) for t in texts], keys):
        evidence = [
            {"key": int(model.keys[i]), "cosine": float(c), "label": int(model.labels[i])} for i, c in zip(near[:3], cosines, strict=False)
        ]
        results.append((model.score(model.votes(near, cosines)), evidence))
    return results
