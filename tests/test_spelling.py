"""Spelling variants against brute force, on words made up for the test and on the sample corpus."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest

from conftest import data_dir
from textledger.plans import corpus, spelling
from textledger.sources.tables import read_lines


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def brute_force(counts: dict[str, int]) -> set[tuple]:
    plain = {w: n for w, n in counts.items() if len(w) >= 5 and all(unicodedata.category(c)[0] in "LM" for c in w)}
    frequent = [(w, n) for w, n in plain.items() if n >= 50]
    found = set()
    for word, cnt in plain.items():
        near = []
        for likely, likely_cnt in frequent:
            if likely_cnt >= 50 * cnt and abs(len(word) - len(likely)) <= 2:
                distance = edits(word, likely)
                if distance == 1 or (distance == 2 and min(len(word), len(likely)) >= 8):
                    near.append((distance, -likely_cnt, likely))
        if near:
            distance, likely_cnt, likely = min(near)
            found.add((word, cnt, likely, -likely_cnt, distance))
    return found


def test_variants_of_made_up_words_equal_brute_force(spark):
    draw = random.Random(1)
    letters = "abcdeéß́"
    known = ["".join(draw.choices(letters, k=k)) + "b" for k in [4, 5, 6, 7, 8, 9, 12, 28, 29, 30, 31, 32, 33, 34, 60, 90] for _ in range(2)]
    counts = Counter({w: draw.choice([49, 50, 120]) for w in known})
    for word in known * 12:
        for _ in range(draw.randrange(1, 4)):
            at, kind = draw.randrange(len(word)), draw.randrange(3)
            word = word[:at] + ("" if kind == 0 else draw.choice(letters)) + word[at + (kind < 2) :]
        counts[word] += draw.choice([1, 1, 2])
    rows = [("f", i, word) for i, word in enumerate(counts.elements())]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    kept = {r.word: r.cnt for r in corpus.word_counts(lines).collect()}
    expected = brute_force(kept)
    assert {len(e[0]) > 30 for e in expected} == {True, False} and {e[4] for e in expected} == {1, 2}
    got = [tuple(r) for r in spelling.spelling_variants(lines).collect()]
    assert sorted(got) == sorted(expected)
    assert spelling.spelling_variants(lines.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_variants_of_the_corpus_equal_brute_force(spark, scale):
    lines = read_lines(spark, data_dir(scale), "text_lines")
    expected = brute_force({r.word: r.cnt for r in corpus.word_counts(lines).collect()})
    assert expected and sorted(map(tuple, spelling.spelling_variants(lines).collect())) == sorted(expected)


def test_letter_keys_are_not_broadcast(spark):
    # A frequent word has many keys, so its table is far larger than Spark expects from the words.
    rare = spark.createDataFrame([("beleive", 1, 7)], "word string, cnt bigint, length int")
    frequent = spark.createDataFrame([("believe", 90, 7)], "likely string, likely_cnt bigint, likely_length int")
    met = spelling._met(rare, frequent, spelling._remainders, spelling._remainders)
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
