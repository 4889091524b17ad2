"""A stored index of where every word stands, which finds phrases without reading the text again.

The index has one row per word of every file: its place among the file's words, its
line and its position there. Rows are stored in buckets by word, so a search reads
the buckets of its words only. A word at place ``p`` that is number ``i`` of a phrase
speaks for an occurrence starting at ``p - i``; a start that all words of the phrase
speak for is one. Case and the marks that word counts remove don't matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.functions.words import line_words
from textledger.operators import sequence
from textledger.operators.joins import spread_join
from textledger.sources.tables import kept_table
from textledger.streaming.keyed_table import KeyedTable

POSTING_SCHEMA = "word string, path string, at bigint, line_no bigint, tok int"
BUCKETS = 64
#: Tasks that write a bucket, so that a very common word isn't written by one alone.
WRITERS = 4


def words_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(word, path, at, line_no, tok)`` for every word of the listed files."""
    placed = sequence.placed_line_words(spread_join(lines, files.select("path"), "path", "line_no"))
    words = placed.select("path", "line_no", "first", F.posexplode("words").alias("i", "entry"))
    return words.select("entry.word", "path", (F.col("first") + F.col("i")).alias("at"), "line_no", "entry.tok")


class PhraseIndex:
    """The index under ``root``. A file is taken in whole, once, and known by its path from then on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.postings = KeyedTable(spark, root + "/postings", ["word", "path", "at"], bucket_by="word", buckets=BUCKETS)
        self.files = KeyedTable(spark, root + "/files", ["path"])

    def take_in(self, lines: DataFrame) -> bool:
        """Index the files that the index doesn't hold yet; False if there are none.

        A run that stops before it has listed its files is repeated by the next one, with the same result.
        """
        paths = lines.select("path").where("path IS NOT NULL").distinct()
        known = self.files.read("path string, indexed boolean")
        new = kept_table(paths.join(known, "path", "left_anti").withColumn("indexed", F.lit(True)), "new-files")
        if new.isEmpty():
            return False
        postings = words_of_files(lines, new)
        dealt = postings.repartition(self.postings.bucket("word"), F.pmod(F.xxhash64("path", "line_no"), F.lit(WRITERS)))
        for table, rows in ((self.postings, dealt), (self.files, new)):
            last = table.last_committed()
            table.upsert(0 if last is None else last + 1, rows)
        return True

    def find(self, phrases: Iterable[str]) -> DataFrame:
        """``(phrase, path, line_no, tok)`` per occurrence, at its first word; occurrences may overlap and cross lines.

        A phrase without a word has none.
        """
        given = self.spark.createDataFrame([(p,) for p in set(phrases)], "phrase string")
        entries = given.select("phrase", line_words(F.col("phrase")).alias("words"))
        terms = entries.select("phrase", F.size("words").alias("length"), F.posexplode("words.word").alias("i", "word"))
        # As many rows as the phrases have words.
        wanted = terms.select("word", self.postings.bucket("word").alias("bucket")).distinct().collect()
        stored = self.postings.read(POSTING_SCHEMA, buckets=sorted({r["bucket"] for r in wanted}))
        places = stored.where(F.col("word").isin([r["word"] for r in wanted])).join(F.broadcast(terms), "word")
        starts = places.groupBy("phrase", "length", "path", (F.col("at") - F.col("i")).alias("start")).agg(
            F.count(F.lit(1)).alias("present"), F.min_by(F.struct("line_no", "tok"), "i").alias("first")
        )
        return starts.where("present = length").select("phrase", "path", "first.line_no", "first.tok")
