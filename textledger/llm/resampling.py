"""Draws the documents of a corpus that read most like a target collection, by importance resampling.

Texts are described by hashed word n-grams. A bucket's gain is the logarithm of
how much more frequent it is in the target than in the corpus; a document's
weight is the mean gain of its n-grams. Gumbel noise, fixed by the document's
key, turns the highest scores into a random draw in proportion to the weights.

A batch of texts is worked on as one: the texts are joined with a separator, one
pass of a regular expression finds all words, and n-grams that reach over a
document's end are masked before all buckets are counted at once. Corpus and
target count as wholes; only one number per bucket reaches Spark's driver.

A null text has no words. A document without n-grams weighs nothing, and one with
fewer than ``min_words`` words is scored but never drawn. A null key counts as the
empty text in the noise and comes first among equals. Rows with equal keys have
equal noise and are drawn one by one. Long texts count whole. An empty corpus gives
an empty result; with an empty target, frequent n-grams lower the weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textledger.llm.batches import small_steps
from textledger.llm.memo import PieceMemo
from textledger.llm.storage import stored
from textledger.operators.ranking import with_position

#: A byte that UTF-8 never uses.
_SEPARATOR = b"\xff"
#: ASCII digits and letters and all characters beyond ASCII, in UTF-8; or the separator.
_WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


@lru_cache(maxsize=2)
def _word_buckets(buckets: int) -> PieceMemo:
    return PieceMemo(lambda word: crc32(word) % buckets, {_SEPARATOR: -1})


def hashed_ngrams(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, bucket)`` of every n-gram of up to ``longest`` words, and the number of words per document."""
    tokens = _WORDS.findall(_SEPARATOR.join([*[t or b"" for t in texts], b""]).lower())
    bucket = np.fromiter(_word_buckets(buckets).results(tokens), np.int64, len(tokens))
    ends = np.flatnonzero(bucket < 0)
    document = np.searchsorted(ends, np.arange(len(tokens)))
    is_word = bucket >= 0
    found = [(document[is_word], bucket[is_word])]
    for n in range(2, longest + 1):
        # The n-gram stays within a document if no separator stands at its end or before.
        whole = np.flatnonzero(is_word[: 1 - n] & is_word[n - 1 :] & (document[: 1 - n] == document[n - 1 :]))
        grams = (crc32(b" ".join(tokens[i : i + n])) % buckets for i in whole.tolist())
        found.append((document[whole], np.fromiter(grams, np.int64, len(whole))))
    words = np.bincount(found[0][0], minlength=len(texts))
    return np.concatenate([d for d, _ in found]), np.concatenate([b for _, b in found]), words


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all ``texts`` fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in small_steps(batches, "text"):
            total += np.bincount(hashed_ngrams(batch.column("text").to_pylist(), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's frequencies, with one n-gram added to every bucket."""
    size = len(corpus)
    ratio = (target + 1) * float(corpus.sum() + size) / ((corpus + 1) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(
    documents: DataFrame,
    target: DataFrame,
    *,
    key: str,
    text: str,
    target_text: str,
    percent: int,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """``(key, n_features, weight, score, rank)`` per document; ``rank`` is null for those not drawn.

    Drawn are ``percent`` of the documents with ``min_words`` words or more, rounded down.
    """
    gains = bucket_gains(
        bucket_counts(documents, text, longest, buckets), bucket_counts(target, target_text, longest, buckets)
    )

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            document, bucket, words = hashed_ngrams(batch.column("text").to_pylist(), longest, buckets)
            n = np.bincount(document, minlength=batch.num_rows)
            # Sums of integers stay exact in floating point up to 2 ** 53.
            total = np.bincount(document, weights=gains[bucket], minlength=batch.num_rows).astype(np.int64)
            columns = [batch.column("key"), *map(pa.array, (n, words, total // np.maximum(n, 1)))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_features", "n_words", "weight"])

    key_type = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    weighed = rows.mapInArrow(weigh, f"key {key_type}, n_features long, n_words long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed)), "scores")

    can_be_drawn = F.col("n_words") >= min_words
    drawn = scored.where(can_be_drawn).count() * percent // 100
    order = [can_be_drawn.desc(), F.col("score").desc(), F.col("key").asc_nulls_first()]
    return with_position(scored, order, "place").select(
        "key", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
