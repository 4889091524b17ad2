"""Estimates must stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from compare import duckdb_rows
from conftest import data_dir
from textledger import reports
from textledger.plans import corpus, tax, voters

SCALES = ["sf0.01", "sf0.1"]


def _exact(sql, base):
    return duckdb_rows(sql, base)[1]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_words_within_three_percent(spark, scale):
    base = data_dir(scale)
    est = reports.approx_distinct_words(spark, base).collect()[0][0]
    exact = _exact(corpus.WORDS_SQL_PRELUDE + "SELECT count(DISTINCT word) FROM words", base)[0][0]
    assert abs(est - exact) <= 0.03 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_words_per_file_within_five_percent(spark, scale):
    base = data_dir(scale)
    est = {r.path: r.distinct_words for r in reports.approx_distinct_words_per_file(spark, base).collect()}
    rows = duckdb_rows(corpus.FILE_STATISTICS_SQL, base)[1]
    exact = {r[0]: r[4] for r in rows}
    assert set(est) == set(exact)
    for path, n in exact.items():
        if n == 0:
            assert est[path] == 0
        else:
            assert abs(est[path] - n) <= 0.05 * n, (path, est[path], n)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_pairs_within_three_percent(spark, scale):
    base = data_dir(scale)
    est = reports.approx_distinct_word_pairs(spark, base).collect()[0][0]
    exact = _exact(corpus.WORDS_SQL_PRELUDE + "SELECT count(DISTINCT pair) FROM pair_rows", base)[0][0]
    assert abs(est - exact) <= 0.03 * exact


def _check_top(est_rows, exact_counts, n=100):
    ranked = sorted(exact_counts.items(), key=lambda kv: (-kv[1], kv[0]))
    threshold = ranked[min(n, len(ranked)) - 1][1]
    est = dict(est_rows)
    assert len(est) == len(est_rows) <= n
    for key, value in est.items():
        exact = exact_counts[key]
        assert abs(value - exact) <= 0.01 * exact
        assert exact >= 0.98 * threshold
    for key, exact in ranked:
        if exact >= 1.02 * threshold:
            assert key in est


@pytest.mark.parametrize("scale", SCALES)
def test_top_words(spark, scale):
    base = data_dir(scale)
    est = [tuple(r) for r in reports.approx_top_words(spark, base).collect()]
    exact = dict(_exact(corpus.WORDS_SQL_PRELUDE + "SELECT word, count(*) FROM words GROUP BY word", base))
    _check_top(est, exact)


@pytest.mark.parametrize("scale", SCALES)
def test_top_pairs(spark, scale):
    base = data_dir(scale)
    est = [tuple(r) for r in reports.approx_top_word_pairs(spark, base).collect()]
    exact = dict(_exact(corpus.WORDS_SQL_PRELUDE + "SELECT pair, count(*) FROM pair_rows GROUP BY pair", base))
    _check_top(est, exact)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_districts_within_two_percent(spark, scale):
    base = data_dir(scale)
    est = reports.approx_distinct_districts(spark, base).collect()[0][0]
    exact = _exact(voters.VOTER_SQL_PRELUDE + "SELECT count(DISTINCT district) FROM rec", base)[0][0]
    assert abs(est - exact) <= 0.02 * exact


def _check_quantiles(rows, values_by_key, qs):
    assert set(rows) == set(values_by_key)
    for key, (n, *estimates) in rows.items():
        values = sorted(values_by_key[key])
        assert n == len(values)
        slack = math.ceil(0.01 * n)
        for q, est in zip(qs, estimates):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (key, est)
            assert any(abs(r - target) <= slack for r in ranks), (key, q, est)


@pytest.mark.parametrize("scale", SCALES)
def test_voter_quantiles(spark, scale):
    base = data_dir(scale)
    rows = {r[0]: tuple(r[1:]) for r in reports.approx_voter_quantiles_per_district(spark, base).collect()}
    values = {}
    for district, v in _exact(voters.VOTER_SQL_PRELUDE + "SELECT district, voters FROM rec", base):
        values.setdefault(district, []).append(v)
    _check_quantiles(rows, values, [0.5, 0.9, 0.99])


@pytest.mark.parametrize("scale", SCALES)
def test_n1_quantiles(spark, scale):
    base = data_dir(scale)
    rows = {r[0]: tuple(r[1:]) for r in reports.approx_n1_quantiles_per_state(spark, base).collect()}
    values = {}
    for state, v in _exact(tax.TAX_SQL_PRELUDE + "SELECT state, n1 FROM rec", base):
        values.setdefault(state, []).append(v)
    _check_quantiles(rows, values, [0.25, 0.5, 0.75])
