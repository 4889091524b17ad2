"""Cheap estimates over the corpus and the return files.

Distinct counts do not depend on repeated copies of a line, so the distinct
estimates skip the deduplicating shuffle altogether: one scan, one sketch per
task, one tiny merge. Heavy hitters and quantiles count occurrences, so they
work on deduplicated lines; their sketches replace the vocabulary-sized
shuffle of an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.functions.words import line_words
from textledger.operators import records, sketches
from textledger.operators.sequence import DEFAULT_CHUNK_LINES
from textledger.plans import corpus, tax, voters



TOP_N = 100


def _words_with_copies(lines: DataFrame) -> DataFrame:
    """Words of every stored line, copies included: fine wherever copies cannot change the answer."""
    return lines.select("path", F.explode_outer(line_words(F.col("line"))).alias("w")).select(
        "path", F.col("w.word").alias("word")
    )


def approx_distinct_words(lines: DataFrame) -> DataFrame:
    """``(distinct_words double)``: estimated vocabulary size of the corpus."""
    return _words_with_copies(lines).agg(sketches.approx_distinct("word").alias("distinct_words"))


def approx_distinct_words_per_file(lines: DataFrame) -> DataFrame:
    """``(path, distinct_words double)`` for every file; 0 for files without words."""
    per_file = _words_with_copies(lines).groupBy("path").agg(
        F.coalesce(sketches.theta_distinct("word"), F.lit(0.0)).alias("distinct_words")
    )
    return per_file


def approx_distinct_word_pairs(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``(distinct_pairs double)``: estimated number of distinct adjacent pairs."""
    occurrences = corpus.pair_occurrences(lines, True, chunk_lines)
    return occurrences.agg(sketches.approx_distinct("pair").alias("distinct_pairs"))


def approx_top_words(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """``(word, est_cnt double)``: the ``n`` most frequent words."""
    return sketches.heavy_hitters(corpus.normalised_tokens(lines).select("word"), "word", n)


def approx_top_word_pairs(lines: DataFrame, n: int = TOP_N, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``(pair, est_cnt double)``: the ``n`` most frequent adjacent pairs."""
    occurrences = corpus.pair_occurrences(lines, True, chunk_lines).select("pair")
    return sketches.heavy_hitters(occurrences, "pair", n)


def approx_distinct_districts(voter_lines: DataFrame) -> DataFrame:
    """``(districts double)``: estimated number of distinct district codes among valid records."""
    recs = records.voter_records(voter_lines.select("path", "line_no", "line"))
    return recs.agg(sketches.theta_distinct("district").alias("districts"))


def approx_voter_quantiles_per_district(voter_lines: DataFrame) -> DataFrame:
    """``(district, records, p50, p90, p99)`` of voters per record."""
    recs = voters.valid_votes(voter_lines)
    q = recs.groupBy("district").agg(
        F.count(F.lit(1)).alias("records"),
        sketches.approx_quantiles("voters", [0.5, 0.9, 0.99]).alias("_q"),
    )
    return q.select("district", "records", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_n1_quantiles_per_state(tax_lines: DataFrame) -> DataFrame:
    """``(state, lines, q25, q50, q75)`` of truncated returns per line."""
    recs = tax.valid_returns(tax_lines)
    q = recs.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"),
        sketches.approx_quantiles("n1", [0.25, 0.5, 0.75]).alias("_q"),
    )
    return q.select("state", "lines", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))])
