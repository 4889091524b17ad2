"""Fingerprints of texts that can be updated paragraph by paragraph and compared for likeness.

A text is taken as a multiset of paragraphs. Each paragraph is hashed to a wide
vector, and the text's fingerprint is the sum of these vectors, lane by lane,
modulo 2 ** 32. So the order of paragraphs doesn't matter, and inserting or
deleting one adds or subtracts its vector without reading the rest.

The first ``EXACT_LANES`` lanes are hashes of the whole paragraph: they agree only
for equal multisets. In the other lanes each different run of ``RUN_WORDS`` words in
a paragraph adds or subtracts one at a place drawn by its hash, so that texts that
share most of their wording have vectors that point the same way.

Everything is built-in expressions within a row, without any shuffle. A null text is
the empty one, a single empty paragraph. Very long texts are hashed whole. The hashes
are fast, not cryptographic: they don't withstand someone who builds collisions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_LANES = 8
LIKENESS_LANES = 128
RUN_WORDS = 2
_LANE = 0xFFFFFFFF


def _wrapped(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LANE).cast("long"))


def _hashes_of_runs(paragraph: Column) -> Column:
    """The different hashes of each word and the words after it, up to ``RUN_WORDS`` in all."""
    words = F.filter(F.split(paragraph, r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def run(words: Column) -> Column:
        hashes = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, RUN_WORDS)]))
        return F.array_distinct(hashes)

    # A one-element array binds the words to a name, so that they are split once.
    return F.transform(F.array(words), run)[0]


def _signed_counts(hashes: Column) -> Column:
    """For each lane, how many hashes add to it less how many subtract from it.

    Hashes fall into two slots per lane. Sorted together with one mark per slot, the marks' places tell how many
    hashes each slot has.
    """
    slots = 2 * LIKENESS_LANES
    places = F.transform(hashes, lambda h: (2 * F.pmod(h, F.lit(slots))).cast("int"))
    marks = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda slot: 2 * slot + 1)
    ordered = F.transform(F.sort_array(F.concat(places, marks)), lambda x, i: F.when(x % 2 == 1, i))

    def counts(ends: Column) -> Column:
        def lane(i: Column) -> Column:
            before = F.coalesce(F.get(ends, 2 * i - 1), F.lit(-1))
            return (2 * F.get(ends, 2 * i) - before - F.get(ends, 2 * i + 1)).cast("long")

        return F.transform(F.sequence(F.lit(0), F.lit(LIKENESS_LANES - 1)), lane)

    return F.transform(F.array(F.filter(ordered, lambda i: i.isNotNull())), counts)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of lanes; lines are its paragraphs."""

    def vector(paragraphs: Column) -> Column:
        def exact(lane: int) -> Column:
            # The lane's number comes first and seeds the hash, so lanes don't collide together.
            return F.aggregate(
                paragraphs, F.lit(0).cast("long"), lambda total, p: total + _wrapped(F.xxhash64(F.lit(lane), p)), _wrapped
            )

        likeness = _signed_counts(F.flatten(F.transform(paragraphs, _hashes_of_runs)))
        return F.concat(F.array(*map(exact, range(EXACT_LANES))), F.transform(likeness, _wrapped))

    return F.transform(F.array(F.split(F.coalesce(text, F.lit("")), "\n", -1)), vector)[0]


def with_paragraphs(lanes: Column, added: Column) -> Column:
    """The fingerprint ``lanes`` after inserting the paragraphs of the fingerprint ``added``."""
    return F.zip_with(lanes, added, lambda a, b: _wrapped(a + b))


def without_paragraphs(lanes: Column, removed: Column) -> Column:
    """The fingerprint ``lanes`` after deleting the paragraphs of the fingerprint ``removed``."""
    return F.zip_with(lanes, removed, lambda a, b: _wrapped(a - b))


def likeness(a: Column, b: Column) -> Column:
    """About the share of wording that two texts have in common, from 0 to 1; texts without words are alike."""

    def signed(lanes: Column) -> Column:
        counts = F.slice(lanes, EXACT_LANES + 1, LIKENESS_LANES)
        return F.transform(counts, lambda v: F.when(v > _LANE // 2, v - (_LANE + 1)).otherwise(v).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, v: so_far + v)

    pairs = F.arrays_zip(signed(a).alias("x"), signed(b).alias("y"))

    def compare(pairs: Column) -> Column:
        size = total(F.transform(pairs, lambda p: p["x"] * p["x"] + p["y"] * p["y"]))
        shared = total(F.transform(pairs, lambda p: 2 * p["x"] * p["y"]))
        return F.when(size == 0, 1.0).otherwise(F.greatest(shared / size, F.lit(0.0)))

    return F.transform(F.array(pairs), compare)[0]


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight per lane."""
    return F.array_join(F.transform(lanes, lambda v: F.lower(F.lpad(F.hex(v), 8, "0"))), "")
