"""Publishes the ten text reports of one set of landed files together, with control figures.

The reports are written to a staging folder and moved to their places once all
are complete. If any place is taken, nothing is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.plans import corpus, rendering, tax, voters
from textledger.session import ensure_checkpoint_dir
from textledger.sources.text_files import move_together, refuse_existing, write_ordered_lines

#: Reports that grow with the text. Their checkpointed counts are in order, so they are written without sorting them again;
#: the others are small, and sorting merges them into few files.
RANKED_REPORTS = ("word_frequency_tab_text", "word_frequency_tuple_text", "word_pair_tab_text", "word_pair_tuple_text")


def _single(line: DataFrame) -> DataFrame:
    return line.select(F.lit(0).alias("pos"), "line")


def report_lines(text: DataFrame, voter_lines: DataFrame, tax_lines: DataFrame) -> dict[str, DataFrame]:
    """``(pos, line)`` of each report by name. Counts that two reports share are computed once."""
    ensure_checkpoint_dir(text.sparkSession)
    words = corpus.word_frequency(text).checkpoint()
    pairs = corpus.word_pair_frequency(text).checkpoint()
    small = {
        "district_totals_tab_text": rendering.district_tab_lines(voters.district_voter_totals(voter_lines)),
        "district_totals_tuple_text": rendering.district_tuples(voters.district_voter_totals_code_filter(voter_lines)),
        "mean_per_record_tab_text": _single(rendering.labelled_mean_line(voters.mean_voters_per_record(voter_lines))),
        "mean_per_district_value_text": _single(rendering.bare_value_line(voters.mean_voters_per_district(voter_lines))),
        "state_bracket_tab_text": rendering.state_bracket_tab_lines(tax.state_bracket_totals_field_header(tax_lines)),
        "state_bracket_tuple_text": rendering.state_bracket_tuples(tax.state_bracket_totals(tax_lines)),
    }
    return {
        "word_frequency_tab_text": rendering.count_first_lines(words, "word"),
        "word_frequency_tuple_text": rendering.key_count_tuples(words, "word"),
        "word_pair_tab_text": rendering.count_first_lines(pairs, "pair"),
        "word_pair_tuple_text": rendering.key_count_tuples(pairs, "pair"),
        **{name: lines.checkpoint() for name, lines in small.items()},
    }


def control_figures(name: str, lines: DataFrame) -> DataFrame:
    """``(report, lines, bytes)``: size of a report as UTF-8 text with a newline after every line."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.octet_length("line") + F.lit(1).cast("long")), F.lit(0)).alias("bytes"),
    ).select(F.lit(name).alias("report"), "lines", "bytes")


def publish_reports(
    spark: SparkSession, text: DataFrame, voter_lines: DataFrame, tax_lines: DataFrame, folder: str
) -> DataFrame:
    """Write each report as ordered text files into ``folder/<report>``; returns ``(report, lines, bytes)``."""
    folder = folder.rstrip("/")
    refuse_existing(spark, *[f"{folder}/{name}" for name in REPORTS])
    reports = report_lines(text, voter_lines, tax_lines)
    with move_together(spark, folder) as staging:
        for name, lines in reports.items():
            ranked = name in RANKED_REPORTS
            write_ordered_lines(spark, lines, f"{staging}/{name}", single_file=False, already_ordered=ranked)
    return reduce(DataFrame.unionByName, [control_figures(name, lines) for name, lines in reports.items()])


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPORTS = {
    "word_frequency_tab_text": rendering.WORD_FREQUENCY_TAB_TEXT_SQL,
    "word_frequency_tuple_text": rendering.WORD_FREQUENCY_TUPLE_TEXT_SQL,
    "word_pair_tab_text": rendering.WORD_PAIR_TAB_TEXT_SQL,
    "word_pair_tuple_text": rendering.WORD_PAIR_TUPLE_TEXT_SQL,
    "district_totals_tab_text": rendering.DISTRICT_TOTALS_TAB_TEXT_SQL,
    "district_totals_tuple_text": rendering.DISTRICT_TOTALS_TUPLE_TEXT_SQL,
    "mean_per_record_tab_text": rendering.MEAN_PER_RECORD_TAB_TEXT_SQL,
    "mean_per_district_value_text": rendering.MEAN_PER_DISTRICT_VALUE_TEXT_SQL,
    "state_bracket_tab_text": rendering.STATE_BRACKET_TAB_TEXT_SQL,
    "state_bracket_tuple_text": rendering.STATE_BRACKET_TUPLE_TEXT_SQL,
}

PUBLISHED_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS lines, CAST(coalesce(sum(strlen(line) + 1), 0) AS BIGINT) AS bytes FROM ({sql})"
    for name, sql in REPORTS.items()
)
