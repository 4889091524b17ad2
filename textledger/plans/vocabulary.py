"""The vocabularies of any two periods compared from small daily summaries, without the text.

One sketch per landing day keeps a sample of the hashes of that day's words.
Sketches can be united, intersected and subtracted like the sets they stand for,
so any two periods of whole days are compared by reading their days' sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.operators.joins import spread_join
from textledger.plans import corpus
from textledger.sources.tables import distinct_lines
from textledger.operators.words import normalised_words

#: A sketch keeps 2 ** 16 hashes at most: an error of about 0.4 % of all words compared.
SKETCH_BITS = 16


def daily_sketches(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(day, words)``: a sketch of the words of all files that first landed on each day."""
    words = normalised_words(distinct_lines(lines)).select("path", "word").distinct()
    dated = spread_join(words, corpus.corpus_landing_days(manifest), "path", "word").where("day IS NOT NULL")
    return dated.groupBy("day").agg(F.theta_sketch_agg("word", SKETCH_BITS).alias("words"))


def write_daily_sketches(lines: DataFrame, manifest: DataFrame, path: str) -> None:
    """Store the daily sketches at ``path``."""
    daily_sketches(lines, manifest).write.parquet(path)


class VocabularySketches:
    """Answers about any periods from the daily sketches stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.days = spark.read.schema("day date, words binary").parquet(path)

    def of_periods(self, period: Column) -> DataFrame:
        """``(period, words)``: one sketch per value of ``period``, an expression of ``day``."""
        return self.days.groupBy(period.alias("period")).agg(F.theta_union_agg("words", SKETCH_BITS).alias("words"))

    def compare(self, earlier: DataFrame, later: DataFrame) -> DataFrame:
        """``(earlier, later, earlier_words, later_words, shared_words, new_words)`` for all later periods of each period.

        Both tables come from ``of_periods``; their rows are periods, never words.
        """
        a = earlier.select(F.col("period").alias("earlier"), F.col("words").alias("a"))
        b = later.select(F.col("period").alias("later"), F.col("words").alias("b"))
        size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
        return a.join(b, F.col("earlier") < F.col("later")).select(
            "earlier",
            "later",
            size(F.col("a")).alias("earlier_words"),
            size(F.col("b")).alias("later_words"),
            size(F.theta_intersection("a", "b")).alias("shared_words"),
            size(F.theta_difference("b", "a")).alias("new_words"),
        )


def vocabulary_between_months(spark: SparkSession, lines: DataFrame, manifest: DataFrame, path: str) -> DataFrame:
    """Store the daily sketches at ``path`` and compare every month with every later one."""
    write_daily_sketches(lines, manifest, path)
    sketches = VocabularySketches(spark, path)
    months = sketches.of_periods(F.trunc("day", "month"))
    return sketches.compare(months, months)
