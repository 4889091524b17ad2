"""Shared passages against brute force, on lines made up for the tests and on the sample essays."""

from __future__ import annotations

import random

import pytest

from conftest import data_dir
from textledger.operators import sequence
from textledger.operators.words import normalised_words
from textledger.plans import passages
from textledger.sources.tables import distinct_lines, read_lines

LINES = "path string, line_no bigint, line string"


def file_words(lines) -> dict[str, list[str]]:
    """The words of every file in order."""
    words = {}
    for row in sorted(normalised_words(distinct_lines(lines)).collect(), key=lambda r: (r.path, r.line_no, r.tok)):
        words.setdefault(row.path, []).append(row.word)
    return words


def brute_force(files: dict[str, list[str]], length: int) -> set[tuple]:
    holders = {}
    for path, words in files.items():
        for at in range(len(words) - length + 1):
            holders.setdefault(tuple(words[at : at + length]), set()).add(path)
    found = set()
    for path, words in files.items():
        runs = []
        for at in range(len(words) - length + 1):
            others = holders[tuple(words[at : at + length])] - {path}
            if others and runs and at <= runs[-1][1]:
                runs[-1] = (runs[-1][0], at + length, runs[-1][2] | others)
            elif others:
                runs.append((at, at + length, others))
        found |= {(path, start, end - start, len(others), min(others)) for start, end, others in runs}
    return found


def test_blocks_hold_every_run_of_words(spark):
    draw = random.Random(2)
    rows = [("a", n * 700, " ".join(f"w{draw.randrange(99)}" for _ in range(draw.choice([0, 1, 3, 50])))) for n in range(60)]
    rows += [("b", 0, " ".join(f"v{n}" for n in range(300))), ("c", 5, " "), ("a", 0, rows[0][2])]
    lines = spark.createDataFrame(rows, LINES)
    expected = set()
    for path, words in file_words(lines).items():
        for first in range(0, len(words), 40):
            expected.add((path, first // 40, tuple(words[first : first + 47])))
        if len(words) % 40 == 0:
            assert path != "c"
    got = {(r.path, r.block, tuple(r.words)) for r in sequence.word_blocks(lines, overlap=7, block_words=40).collect()}
    assert got == expected


def test_passages_of_made_up_files_equal_brute_force(spark):
    draw = random.Random(4)
    plain = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    notice, passage, long = plain(45), plain(25), plain(2500)
    files = {f"file {n:02}": plain(draw.randrange(80)) + (notice if n % 2 else notice[:30]) + plain(n % 3) for n in range(20)}
    files |= {"next": [*passage, *notice], "within": [*passage, "x", *passage], "once": [*notice, *notice], "short": notice[:19]}
    files |= {"long": long, "copy": ["x", *long, *plain(30)], "own": plain(25) * 2, "joined": [*notice[:20], *passage[:20]]}
    rows = []
    for path, words in files.items():
        at = 0
        while at < len(words):
            n = draw.randrange(1, 30)
            rows.append((path, at, " ".join(words[at : at + n])))
            at += n
    lines = spark.createDataFrame(rows + rows[::7], LINES)
    got = passages.repeated_passages(lines).collect()
    assert {tuple(r) for r in got} == brute_force(files, 20) and len(got) == len(set(got))
    assert passages.repeated_passages(lines.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_passages_of_essays_equal_brute_force(spark, scale):
    lines = read_lines(spark, data_dir(scale), "essay_lines")
    got = [tuple(r) for r in passages.repeated_passages(lines).collect()]
    expected = brute_force(file_words(lines), 20)
    assert len(expected) > 10 and sorted(got) == sorted(expected)


def test_a_notice_of_many_files_is_united_once(spark, monkeypatch):
    draw = random.Random(8)
    plain = lambda n: [f"w{draw.randrange(9000)}" for _ in range(n)]
    # Made-up files in pairs: both hold a passage of their own right before a notice, which some files end early.
    notice = plain(30)
    files = {}
    for n in range(60):
        passage = plain(22)
        files |= {f"{n:02} {side}": plain(3) + passage + notice[: 30 - n % 3] + plain(2) for side in "ab"}
    lines = spark.createDataFrame([(path, 0, " ".join(words)) for path, words in files.items()], LINES)
    kept = {}

    def keep(rows, name, kept_table=passages.kept_table):
        kept[name] = kept_table(rows, name)
        return kept[name]

    monkeypatch.setattr(passages, "kept_table", keep)
    assert {tuple(r) for r in passages.repeated_passages(lines).collect()} == brute_force(files, 20)
    # 60 passages run into the notice, but its files are listed for the few ways it ends only.
    assert kept["union-cores"].count() == 60
    assert kept["core-files"].count() <= 3 * len(files)
