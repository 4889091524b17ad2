"""Order-aware operators: chunk boundaries, hand-derived pair cases and the odd sample tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir, data_root
from textledger import reports
from textledger.plans import audits, corpus, tax, voters

LINE_SCHEMA = "path string, line_no bigint, line string"


def _lines(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _pairs(df):
    return {r.pair: r.cnt for r in df.collect()}


@pytest.mark.parametrize("chunk", [1, 3, 7, 64])
def test_pairs_across_chunk_boundaries_match_sql(spark, chunk):
    base = data_dir("sf0.001")
    lines = spark.read.parquet(os.path.join(base, "text_lines.parquet"))
    cases = [
        (corpus.word_pair_frequency(lines, True, chunk), corpus.WORD_PAIR_FREQUENCY_SQL),
        (corpus.word_pair_frequency(lines, False, chunk), corpus.WORD_PAIR_FREQUENCY_ALL_LINES_SQL),
        (corpus.adjacent_word_pairs(lines, chunk), corpus.ADJACENT_WORD_PAIRS_SQL),
        (corpus.skipped_leading_lines(lines, chunk), corpus.SKIPPED_LEADING_LINES_SQL),
        (corpus.corpus_ordered_lines(lines, chunk), corpus.CORPUS_ORDERED_LINES_SQL),
    ]
    for df, sql in cases:
        cols, rows = duckdb_rows(sql, base)
        assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows)


@pytest.mark.parametrize("chunk", [1, 2, 4096])
def test_hand_derived_pair_cases(spark, chunk):
    first = {"f": ["The cat walked", "", "the cat, walking", "cat"]}
    got = _pairs(corpus.pair_counts(_lines(spark, first), True, chunk))
    assert got == {"cat walk": 3, "cat the": 2, "the walk": 1}
    assert _pairs(corpus.pair_counts(_lines(spark, first), False, chunk)) == got

    titled = {"f": ["title", "one", "b a", "c"]}
    assert _pairs(corpus.pair_counts(_lines(spark, titled), True, chunk)) == {"a b": 1, "a c": 1}
    assert _pairs(corpus.pair_counts(_lines(spark, titled), False, chunk)) == {
        "a b": 1, "a c": 1, "b one": 1, "one title": 1,
    }

    single = {"f": ["x", "y", "z"]}
    assert _pairs(corpus.pair_counts(_lines(spark, single), True, chunk)) == {}
    assert _pairs(corpus.pair_counts(_lines(spark, single), False, chunk)) == {"x y": 1, "y z": 1}

    dashes = {"f": ["a -- b b"]}
    assert _pairs(corpus.pair_counts(_lines(spark, dashes), True, chunk)) == {"a b": 1, "b b": 1}

    two_files = {"f1": ["a b"], "f2": ["c d"]}
    assert _pairs(corpus.pair_counts(_lines(spark, two_files), True, chunk)) == {"a b": 1, "c d": 1}


def test_normalisation_cases(spark):
    # Tokens from the word rules, one per line; a tab and a no-break space stay inside tokens.
    cases = {
        "Walking": "walk", "kindness": "kind", "jumped": "jump", "John's": "john", "quickly": "quick",
        "dogs'": "dogs", "wait--": "wait", "co-": "co", "a;": "a", "why?": "why", "no!": "no",
        "yes,": "yes", "note:": "note", "(hello)": "hello", "_it_": "it", "'tis": "tis",
        "walking,": "walking", "lovingly": "loving", "((a": "(a", "---": "-", "king": "k", "only": "on",
        "end.": "end.", '"hi"': 'hi"', "ÉTÉ": "été", "a\tb": "a\tb", "x y": "x y",
        "İstanbul": "i̇stanbul", "ΣΑΣ": "σας",
    }
    gone = ["'s", "ing", "--", "("]
    lines = _lines(spark, {"f": list(cases) + gone})
    got = {r.line_no: r.word for r in corpus.normalised_tokens(lines).collect()}
    assert [got.get(i) for i in range(len(cases))] == list(cases.values())
    assert all(i not in got for i in range(len(cases), len(cases) + len(gone)))


def test_word_counts_sum_to_surviving_tokens(spark):
    files = {"a": ["a  b ", "", "  ", "c"], "b": ["x", "x x"]}
    lines = _lines(spark, files)
    counts = {r.word: r.cnt for r in corpus.word_frequency(lines).collect()}
    assert counts == {"a": 1, "b": 1, "c": 1, "x": 3}
    positions = sorted(r.pos for r in corpus.word_frequency(lines).collect())
    assert positions == list(range(4))


def test_repeated_lines_count_once(spark):
    rows = [("a", 0, "one two"), ("a", 0, "one two"), ("a", 1, "three"), ("a", 1, "three")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    assert {r.word: r.cnt for r in corpus.word_counts(lines).collect()} == {"one": 1, "two": 1, "three": 1}
    assert _pairs(corpus.pair_counts(lines, True, 1)) == {"one two": 1, "three two": 1}


ODD_CASES = {
    "word_frequency": corpus.WORD_FREQUENCY_SQL,
    "word_pair_frequency": corpus.WORD_PAIR_FREQUENCY_SQL,
    "skipped_leading_lines": corpus.SKIPPED_LEADING_LINES_SQL,
    "file_statistics": corpus.FILE_STATISTICS_SQL,
    "district_voter_totals": voters.DISTRICT_VOTER_TOTALS_SQL,
    "voter_line_rejects": voters.VOTER_LINE_REJECTS_SQL,
    "voter_totals_by_file": voters.VOTER_TOTALS_BY_FILE_SQL,
    "district_code_variants": voters.DISTRICT_CODE_VARIANTS_SQL,
    "state_bracket_totals": tax.STATE_BRACKET_TOTALS_SQL,
    "tax_line_rejects": tax.TAX_LINE_REJECTS_SQL,
    "n1_truncation_loss": tax.N1_TRUNCATION_LOSS_SQL,
    "copied_file_groups": audits.COPIED_FILE_GROUPS_SQL,
}


@pytest.mark.parametrize("name", sorted(ODD_CASES))
def test_odd_tables(spark, name):
    base = os.path.join(data_root(), "odd")
    df = getattr(reports, name)(spark, base)
    cols, rows = duckdb_rows(ODD_CASES[name], base)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows, rel_tol=1e-6)


def test_two_level_chunk_context_matches_one_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from textledger.operators import sequence

    rows = []
    for f in range(3):
        for chunk in range(0, 40, 1 + f):
            multi = chunk * 10 + 3 if (chunk + f) % 7 == 0 else None
            rows.append((f"f{f}", chunk, chunk * 10, f"w{f}_{chunk}", multi))
    summaries = spark.createDataFrame(
        rows, "path string, chunk long, head_line long, last_word string, multi_line long"
    )
    got = sorted(tuple(r) for r in sequence.chunk_context(summaries, chunks_per_group=3).collect())
    by_chunk = Window.partitionBy("path").orderBy("chunk")
    direct = summaries.select(
        "path",
        "chunk",
        F.lag("last_word").over(by_chunk).alias("prev_chunk_last"),
        F.min("multi_line").over(Window.partitionBy("path")).alias("first_multi"),
    )
    assert got == sorted(tuple(r) for r in direct.collect())


def test_two_level_dense_index(spark):
    from textledger.operators import sequence

    rows = [("a", n, f"l{n}") for n in range(0, 200, 3)] + [("b", n, "x") for n in (5, 1, 900, 44)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    chunked = sequence.chunked_lines(lines, chunk_lines=2)
    got = {(r.path, r.line_no): r.idx for r in sequence.dense_line_index(chunked, chunks_per_group=3).collect()}
    expected = {}
    for path in ("a", "b"):
        nos = sorted(n for p, n, _ in rows if p == path)
        expected.update({(path, n): i for i, n in enumerate(nos)})
    assert got == expected
