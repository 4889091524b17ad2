"""Set phrases: sequences of words of any length that occur often.

Every part of a frequent phrase is itself frequent. So phrases grow only where
frequent ones stand, from pairs of frequent words on: two phrases of ``n`` words that overlap or touch make one of up
to ``2 n``. Each round doubles the length and works on the places that are left, which
soon are few. A phrase is known by a hash until its words are looked up in the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textledger.operators import sequence
from textledger.operators.joins import spread_join
from textledger.sources.tables import kept_table

#: A phrase is frequent if it starts at so many places, and at one in so many words.
LEAST_COUNT, WORDS_PER_PLACE = 5, 20_000
#: Frequent phrases that every task may hold at once, of about 100 bytes each.
MOST_IN_MEMORY = 100_000


def _phrase(length: Column, *parts: Column) -> Column:
    """A phrase's length and 128 bits that stand for its words."""
    return F.struct(length.cast("int").alias("length"), F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2"))


def frequent_phrases(lines: DataFrame) -> DataFrame:
    """``(phrase, words, cnt, files)`` per frequent phrase of two or more words.

    Phrases that always stand within the same longer one are left out.
    """
    words = kept_table(_words_and_next(lines), "words")
    least = max(LEAST_COUNT, -(-words.count() // WORDS_PER_PLACE))
    found = _frequent(_word_pairs(words, least), least, 1)
    length, rounds = 2, [found]
    while not found.isEmpty():
        longer = _frequent(_grown(found, length), least, length)
        rounds.append(longer)
        length *= 2
        found = longer.where(F.col("phrase.length") == length)

    places = reduce(DataFrame.unionByName, rounds)
    phrases = places.groupBy("phrase").agg(
        F.first("cnt").alias("cnt"), F.count_distinct("path").alias("files"), F.min(F.struct("path", "at")).alias("place")
    )
    phrases = kept_table(phrases, "phrases")
    whole = phrases.join(_always_within_longer(phrases, places), "phrase", "left_anti")
    return _spelled_out(whole, words)


def _words_and_next(lines: DataFrame) -> DataFrame:
    """``(path, at, word, next)``: every word with its place in the file and the word after it, null at the file's end."""
    size = sequence.BLOCK_WORDS
    both = F.arrays_zip(F.slice("words", 1, size).alias("word"), F.slice("words", 2, size).alias("next"))
    placed = sequence.word_blocks(lines, overlap=1).select("path", "block", F.posexplode(both).alias("i", "both"))
    # The word that only overlaps belongs to the next block.
    return placed.where(F.col("i") < size).select("path", (F.col("block") * size + F.col("i")).alias("at"), "both.word", "both.next")


def _word_pairs(words: DataFrame, least: int) -> DataFrame:
    """``(path, at, phrase)`` for all phrases of two frequent words."""
    # At most WORDS_PER_PLACE words are frequent, so they fit every task and the places needn't move.
    common = kept_table(words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") >= least).select("word"), "common")
    pairs = words.join(F.broadcast(common), "word").join(F.broadcast(common.withColumnRenamed("word", "next")), "next")
    return pairs.select("path", "at", _phrase(F.lit(2), F.col("word"), F.col("next")).alias("phrase"))


def _frequent(places: DataFrame, least: int, lengths: int) -> DataFrame:
    """``(path, at, phrase, cnt)`` for the places of phrases that occur ``least`` times or more; they have ``lengths`` lengths."""
    counts = places.groupBy("phrase").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") >= least)
    # At most WORDS_PER_PLACE phrases of each length are frequent.
    few = lengths * WORDS_PER_PLACE <= MOST_IN_MEMORY
    joined = places.join(F.broadcast(counts), "phrase") if few else spread_join(places, counts, "phrase", "at")
    return kept_table(joined.select("path", "at", "phrase", "cnt"), "frequent")


def _grown(found: DataFrame, length: int) -> DataFrame:
    """Phrases of ``length + 1`` to ``2 * length`` words, made of two of ``length`` words."""
    starts = found.select("path", F.col("at").alias("start"), F.col("phrase").alias("head"), F.explode(F.sequence(F.lit(1), F.lit(length))).alias("more"))
    starts = starts.withColumn("at", F.col("start") + F.col("more"))
    return starts.join(found, ["path", "at"]).select(
        "path", F.col("start").alias("at"), _phrase(length + F.col("more"), F.col("head"), F.col("phrase")).alias("phrase")
    )


def _always_within_longer(phrases: DataFrame, places: DataFrame) -> DataFrame:
    """Phrases for which one more word before or after gives a phrase that occurs as often."""
    # Both parts of a longer phrase stand wherever it does, so one of its places is enough to find them.
    starts = F.array("place.at", F.col("place.at") + 1)
    parts = phrases.where("phrase.length > 2").select(
        "place.path", F.explode(starts).alias("at"), (F.col("phrase.length") - 1).alias("length"), "cnt"
    )
    standing = places.select("path", "at", F.col("phrase.length").alias("length"), "cnt", "phrase")
    return standing.join(parts, ["path", "at", "length", "cnt"]).select("phrase").distinct()


def _spelled_out(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The words of each phrase, read at one of its places."""
    each = phrases.select(
        "phrase", "cnt", "files", "place.path", F.explode(F.sequence("place.at", F.col("place.at") + F.col("phrase.length") - 1)).alias("at")
    )
    read = each.join(words, ["path", "at"]).groupBy("phrase", "cnt", "files")
    ordered = read.agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("read"))
    return ordered.select(F.array_join("read.word", " ").alias("phrase"), F.col("phrase.length").alias("words"), "cnt", "files")
