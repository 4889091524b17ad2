"""Frequent phrases and vocabularies of periods against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from compare import duckdb_rows
from conftest import data_dir
from test_passages import LINES, file_words
from textledger import reports
from textledger.plans import corpus, phrases
from textledger.sources.tables import read_lines


def brute_force(files: dict[str, list[str]]) -> set[tuple]:
    least = max(5, -(-sum(map(len, files.values())) // 20_000))
    counts, holders, length = Counter(), {}, 1
    while True:
        length += 1
        found = Counter()
        for path, words in files.items():
            for at in range(len(words) - length + 1):
                phrase = tuple(words[at : at + length])
                found[phrase] += 1
                holders.setdefault(phrase, set()).add(path)
        frequent = {p: n for p, n in found.items() if n >= least}
        if not frequent:
            break
        counts.update(frequent)
    within = {part for p, n in counts.items() for part in (p[1:], p[:-1]) if counts.get(part) == n}
    return {(" ".join(p), len(p), n, len(holders[p])) for p, n in counts.items() if p not in within}


def test_phrases_of_made_up_files_equal_brute_force(spark):
    draw = random.Random(3)
    notice = [f"n{i}" for i in range(21)]
    files = {}
    for n in range(12):
        plain = draw.choices("abcdefghij", k=60)
        files[f"f{n}"] = plain + (notice if n % 2 else notice[: 5 + n]) + ["x"] * (n % 7)
    rows = []
    for path, words in files.items():
        cuts = [0, *sorted(draw.sample(range(1, len(words)), 8)), len(words)]
        rows += [(path, i, " ".join(words[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    lines = spark.createDataFrame(rows + rows[::5], LINES)
    got = [tuple(r) for r in phrases.frequent_phrases(lines).collect()]
    assert sorted(got) == sorted(brute_force(file_words(lines)))
    assert phrases.frequent_phrases(lines.limit(0)).count() == 0


def test_places_of_words_stay_where_they_are(spark):
    # Only counts may move: there are as many places as words.
    words = spark.createDataFrame([("f", 0, "a", "b")], "path string, at long, word string, next string")
    plan = phrases._word_pairs(words, 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_phrases_of_essays_equal_brute_force(spark, scale):
    lines = read_lines(spark, data_dir(scale), "essay_lines")
    expected = brute_force(file_words(lines))
    assert len(expected) > 10 and sorted(map(tuple, phrases.frequent_phrases(lines).collect())) == sorted(expected)


def test_vocabularies_of_months_are_close_to_the_true_sizes(spark):
    base = data_dir("sf0.01")
    sql = corpus.WORDS_SQL_PRELUDE + corpus.LANDING_DAYS_SQL + "SELECT DISTINCT date_trunc('month', day)::DATE, word FROM words JOIN days USING (path)"
    months = {}
    for month, word in duckdb_rows(sql, base)[1]:
        months.setdefault(month, set()).add(word)
    got = {(r.earlier, r.later): tuple(r)[2:] for r in reports.vocabulary_between_dates(spark, base).collect()}
    assert set(got) == set(combinations(sorted(months), 2))
    for (a, b), sizes in got.items():
        a, b = months[a], months[b]
        for size, true, whole in zip(sizes, (a, b, a & b, b - a), (a, b, a | b, a | b), strict=True):
            assert size >= 0 and abs(size - len(true)) <= 0.05 * len(whole)
