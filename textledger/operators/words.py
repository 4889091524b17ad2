"""Corpus tables built from distinct prose lines.

``line_word_lists`` keeps one row per line with the ordered array of its
surviving words; ``normalised_words`` keeps one row per surviving word. Both
are narrow (no shuffle) on top of the deduplicated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.functions.words import line_words, normalised_tokens
from textledger.operators.aggregates import count_by_key


def line_word_lists(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """``(*keep, words array<struct<tok,word>>, n_words int)`` for each line."""
    with_words = lines.select(*keep, "line", line_words(F.col("line")).alias("words"))
    return with_words.select(*keep, "line", "words", F.size("words").alias("n_words"))


def normalised_words(lines: DataFrame) -> DataFrame:
    """``(path, line_no, tok, word)``: one row per surviving word of each line."""
    tokens = lines.select("path", "line_no", F.posexplode(normalised_tokens(F.col("line"))).alias("tok", "word"))
    return tokens.where(F.col("word") != F.lit(""))


def word_counts(words: DataFrame, keys: tuple[str, ...] = ("word",), name: str = "cnt") -> DataFrame:
    """Occurrences per key, combined map-side before the shuffle."""
    return count_by_key(words, keys, name)
