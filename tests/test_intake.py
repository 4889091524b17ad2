"""Loading, precinct history and publication: repeated runs, late files and refusals, on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from textledger.plans import corpus, precincts, publishing
from textledger.plans.loading import CORPUS, TAX, VOTERS, DeliveryLoader

LINES = "path string, line_no bigint, line string"
MANIFEST = "delivery_id bigint, dataset string, path string, landed_at timestamp"
HEADER = "Code for district,Precinct,County,Registered voters"


def _day(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def _file(path: str, *lines: str) -> list[tuple]:
    return [(path, number, line) for number, line in enumerate(lines)]


def test_each_file_loads_once_over_several_runs(spark, scratch):
    tables = {
        CORPUS: spark.createDataFrame(_file("a.txt", "one", "") + _file("a.txt", "one"), LINES),
        VOTERS: spark.createDataFrame(_file("v.csv", HEADER, "7,P,C,12", "7,P,C,n/a"), LINES),
        TAX: spark.createDataFrame([], LINES),
    }
    first = [(1, "corpus", "a.txt", _day(2)), (2, "corpus", "a.txt", _day(1)), (3, "tax", "gone.csv", _day(1))]
    later = [(4, "voters", "v.csv", _day(3)), (5, "corpus", "a.txt", _day(4)), (6, "notes", "a.txt", _day(4))]
    loader = DeliveryLoader(spark, scratch + "/loaded")
    for manifest in (first, first + later, first + later):
        loader.run(tables, spark.createDataFrame(manifest, MANIFEST))

    log = sorted(tuple(row) for row in loader.log().collect())
    assert log == [
        (1, "corpus", "a.txt", "repeat", 0, 0, 0),
        (2, "corpus", "a.txt", "loaded", 2, 2, 0),
        (3, "tax", "gone.csv", "empty", 0, 0, 0),
        (4, "voters", "v.csv", "loaded", 3, 1, 1),
        (5, "corpus", "a.txt", "repeat", 0, 0, 0),
        (6, "notes", "a.txt", "empty", 0, 0, 0),
    ]
    assert sorted(tuple(r) for r in loader.records(CORPUS).collect()) == [("a.txt", 0, "one"), ("a.txt", 1, "")]
    assert [tuple(r) for r in loader.records(VOTERS).collect()] == [("v.csv", 1, "7", "P", "C", 12)]
    assert [tuple(r) for r in loader.rejects().collect()] == [("voters", "v.csv", 2, "7,P,C,n/a", "bad_number")]


def test_a_load_that_never_reached_the_log_is_ignored(spark, scratch):
    tables = {
        CORPUS: spark.createDataFrame(_file("a.txt", "one"), LINES),
        VOTERS: spark.createDataFrame([], LINES),
        TAX: spark.createDataFrame([], LINES),
    }
    manifest = spark.createDataFrame([(1, "corpus", "a.txt", _day(1))], MANIFEST)
    loader = DeliveryLoader(spark, scratch + "/loaded")
    loader._load(CORPUS, tables[CORPUS], manifest, "interrupted")
    loader.run(tables, manifest)
    assert loader.records(CORPUS).count() == 1


def test_history_taken_in_file_by_file_equals_one_run(spark, scratch):
    lines = spark.createDataFrame(
        _file("1.csv", HEADER, "7,P,C,10", "7,P,C,12", "8,Q,C,5")
        + _file("2.csv", "7,P,C,12", "9,Q,C,5")
        + _file("3.csv", "7,P,C,10", "bad")
        + _file("never.csv", "1,P,C,1"),
        LINES,
    )
    manifest = [(n, "voters", f"{n}.csv", _day(n)) for n in (1, 2, 3)]
    whole = precincts.precinct_history(spark, lines, spark.createDataFrame(manifest, MANIFEST), scratch + "/whole")
    expected = [
        ("C", "P", "7", 10, _day(3), None),
        ("C", "P", "7", 12, _day(1), _day(3)),
        ("C", "Q", "8", 5, _day(1), _day(2)),
        ("C", "Q", "9", 5, _day(2), None),
    ]
    assert sorted(tuple(r) for r in whole.collect()) == expected

    history = precincts.PrecinctHistory(spark, scratch + "/steps")
    for known in (1, 2, 3):
        assert history.take_in(lines, spark.createDataFrame(manifest[:known], MANIFEST))
    assert not history.take_in(lines, spark.createDataFrame(manifest, MANIFEST))
    assert sorted(tuple(r) for r in history.read().collect()) == expected


@pytest.fixture()
def small_tables(spark):
    return (
        spark.createDataFrame(_file("a.txt", "b é b"), LINES),
        spark.createDataFrame(_file("v.csv", HEADER, "7,P,C,12"), LINES),
        spark.createDataFrame([], LINES),
    )


def _report_text(folder: str) -> bytes:
    parts = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    return b"".join(open(os.path.join(folder, name), "rb").read() for name in parts)


def test_published_files_match_their_control_figures(spark, scratch, small_tables):
    folder = scratch + "/reports"
    figures = publishing.publish_reports(spark, *small_tables, folder).collect()
    assert sorted(os.listdir(folder)) == sorted(publishing.REPORTS)
    for row in figures:
        text = _report_text(f"{folder}/{row.report}")
        assert (row.lines, row.bytes) == (text.count(b"\n"), len(text)), row.report
    assert _report_text(folder + "/word_frequency_tab_text").decode() == "2\tb\n1\té\n"
    assert _report_text(folder + "/state_bracket_tab_text") == b""


def test_long_reports_are_written_in_order(spark, scratch, small_tables):
    text = spark.createDataFrame(_file("a.txt", *(f"w{n % 97} w{n % 89} w{n % 7}" for n in range(600))), LINES)
    publishing.publish_reports(spark, text, *small_tables[1:], scratch + "/reports")
    for name, ranked in (("word_frequency_tab_text", corpus.word_frequency), ("word_pair_tab_text", corpus.word_pair_frequency)):
        counts = sorted(ranked(text).collect(), key=lambda row: row.pos)
        assert _report_text(f"{scratch}/reports/{name}").decode() == "".join(f"{cnt}\t{key}\n" for key, cnt, _ in counts)


def test_nothing_is_published_if_one_report_exists(spark, scratch, small_tables):
    folder = scratch + "/reports"
    os.makedirs(folder + "/word_pair_tab_text")
    with pytest.raises(FileExistsError):
        publishing.publish_reports(spark, *small_tables, folder)
    assert os.listdir(folder) == ["word_pair_tab_text"]
