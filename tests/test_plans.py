"""Plan checks: reports stay on the JVM and read only the columns they use."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from conftest import data_dir
from textledger import reports
from textledger.plans import corpus

BATCH_REPORTS = [
    name
    for name in dir(reports)
    if not name.startswith("_")
    and callable(getattr(reports, name))
    and getattr(getattr(reports, name), "__module__", "") == reports.__name__
    and not name.startswith("streaming_")
    and name not in ("text_file_round_trip", "incremental_word_frequency")
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_manifest_reports_prune_columns(spark):
    plan = _plan(reports.late_deliveries(spark, data_dir("sf0.001")))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("checksum" not in line and "sender" not in line for line in schema)


def test_top_words_limit_per_file_before_shuffle(spark):
    plan = _plan(reports.top_words_per_file(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name",
    [
        "word_pair_frequency",
        "skipped_leading_lines",
        "corpus_ordered_lines",
        "file_statistics",
        "word_frequency",
        "district_voter_totals",
        "state_bracket_totals",
        "suspect_voter_counts",
    ],
)
def test_reports_read_the_text_once(spark, name):
    # Every branch (lines, chunk table, ranking offsets) must reuse one scan and
    # shuffle of the lines; a condition pushed into one branch, or a column
    # pruned from one, would add another.
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


REPEATED_ROWS = {
    "word_frequency_by_landing_day": reports.word_frequency_by_landing_day,
}


@pytest.mark.parametrize("name", REPEATED_ROWS)
def test_file_lists_are_not_broadcast_in_copies(spark, name):
    # A list of files grows with the corpus, and these joins repeat each of its rows for several tasks.
    assert "BroadcastHashJoin" not in _plan(REPEATED_ROWS[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "word_document_frequency",
        "word_pair_frequency_per_file",
        "top_words_per_file",
        "file_statistics",
        "corpus_statistics",
        "word_pair_frequency",
        "word_pair_frequency_all_lines",
        "word_pair_tab_text",
        "word_pair_tuple_text",
    ],
)
def test_tasks_that_cut_text_into_words_are_not_merged(spark, name):
    # Spark would merge the partitions of a corpus as small as this one.
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    shuffles = re.findall(r"hashpartitioning\(path#\d+, (?:line_no|chunk)#.*", df._jdf.queryExecution().executedPlan().toString())
    assert any("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles)


def test_pair_counts_shuffle_chunks_once(spark):
    # The facts of chunks serve two branches; worked out for each, the text is normalised once more.
    df = corpus.pair_counts(reports._text(spark, data_dir("sf0.001")))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange.*REPARTITION_BY_COL", final)


def test_association_counts_pairs_and_words_once(spark):
    plan = _plan(reports.word_pair_association(spark, data_dir("sf0.001")))
    assert "text_lines" not in plan
