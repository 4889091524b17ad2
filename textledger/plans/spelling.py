"""Rare words that are probably misspellings of a far more frequent word.

Two words within an edit or two of each other become equal once each has lost the
letters in question. So words are joined on what remains after deleting up to two
letters, and only words that meet there are compared in full. The number of such
remainders grows with the square of a word's length; long words are instead cut into
three parts, of which two edits always leave one as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textledger.operators.joins import spread_join
from textledger.plans import corpus
from textledger.sources.tables import kept_table

#: How many times more frequent the likely word is.
FREQUENCY_RATIO = 50
#: Letters from which on one edit, and two, still leave a word recognisable.
ONE_EDIT_LENGTH, TWO_EDITS_LENGTH = 5, 8
#: Longer words are found by their parts.
LONG_WORD = 30
_PARTS = 3
Keys = Callable[[Column, Column], Column]


def spelling_variants(lines: DataFrame) -> DataFrame:
    """``(word, cnt, likely, likely_cnt, edits)`` per word that is a variant of a far more frequent one.

    Only words of letters and combining marks take part. Of several likely words the nearest counts, then the most
    frequent, then the first by code point.
    """
    words = corpus.word_counts(lines).where(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    words = words.withColumn("length", F.length("word")).where(F.col("length") >= ONE_EDIT_LENGTH)
    words = kept_table(words, "letter-words")
    highest = words.agg(F.max("cnt")).head()[0] or 0
    rare = words.where(F.col("cnt") <= highest // FREQUENCY_RATIO)
    # A likely word is at least FREQUENCY_RATIO times as frequent as a word that occurs once.
    frequent = words.where(F.col("cnt") >= FREQUENCY_RATIO).select(
        F.col("word").alias("likely"), F.col("cnt").alias("likely_cnt"), F.col("length").alias("likely_length")
    )
    meet = _met(rare, frequent, _remainders, _remainders).unionByName(_met(rare, frequent, _moved_parts, _own_parts))
    far_more = meet.where(F.col("likely_cnt") >= FREQUENCY_RATIO * F.col("cnt")).distinct()
    shorter = F.least("length", "likely_length")
    allowed = F.when(shorter >= TWO_EDITS_LENGTH, 2).otherwise(1)
    near = far_more.withColumn("edits", F.levenshtein("word", "likely")).where(F.col("edits").between(1, allowed))
    best = F.min(F.struct("edits", (-F.col("likely_cnt")).alias("_rank"), "likely")).alias("best")
    return near.groupBy("word", "cnt").agg(best).select(
        "word", "cnt", "best.likely", (-F.col("best._rank")).alias("likely_cnt"), "best.edits"
    )


def _met(rare: DataFrame, frequent: DataFrame, rare_keys: Keys, frequent_keys: Keys) -> DataFrame:
    """Pairs of a rare and a frequent word with a key in common."""
    rare = rare.select("*", F.explode(rare_keys(F.col("word"), F.col("length"))).alias("key"))
    frequent = frequent.select("*", F.explode(frequent_keys(F.col("likely"), F.col("likely_length"))).alias("key"))
    # A key that many rare words share is dealt over a few tasks. A frequent word has up to hundreds of keys, each repeated for every task.
    return spread_join(rare, frequent, "key", "word", salts=2).drop("key")


def _remainders(word: Column, length: Column) -> Column:
    """What is left of a word after deleting up to two letters, or one in short words; none for long words."""

    def one_less(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(text))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    once = F.concat(F.array(word), one_less(word))
    # A word of one letter less may be too short for two edits itself.
    twice = F.when(length >= TWO_EDITS_LENGTH, F.flatten(F.transform(once, one_less))).otherwise(F.array().cast("array<string>"))
    # A word just beyond the limit can still be near one just below it.
    return F.when(length <= LONG_WORD + 2, F.array_distinct(F.concat(once, twice))).otherwise(F.array().cast("array<string>"))


def _own_parts(word: Column, length: Column) -> Column:
    """A long word's three parts, each with its number and the word's length."""
    return _only_long(length, _parts_at(word, length, [0]))


def _moved_parts(word: Column, length: Column) -> Column:
    """What a long word has where a word of about its length has its parts, give or take two letters."""
    lengths = F.sequence(length - 2, length + 2)
    return _only_long(length, F.flatten(F.transform(lengths, lambda n: _parts_at(word, n, range(-2, 3)))))


def _only_long(length: Column, keys: Column) -> Column:
    return F.when(length > LONG_WORD, F.array_distinct(keys)).otherwise(F.array().cast("array<string>"))


def _parts_at(word: Column, length: Column, moves: Iterable[int]) -> Column:
    """The parts of a word of ``length`` letters, read from ``word`` at their places moved by each of ``moves``."""
    start = [F.floor(length * number / _PARTS).cast("int") for number in range(_PARTS + 1)]
    keys = [
        F.concat_ws(" ", length.cast("string"), F.lit(str(n)), F.substring(word, F.greatest(start[n] + move, F.lit(0)) + 1, start[n + 1] - start[n]))
        for n in range(_PARTS)
        for move in moves
    ]
    return F.array(*keys)
