"""Record reviews, keywords and topics at their edges, on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from textledger.plans import  precincts, tax, voters

LINES = "path string, line_no bigint, line string"


def _lines(spark, *lines: str):
    return spark.createDataFrame([("f", number, line) for number, line in enumerate(lines)], LINES)


def test_amounts_of_any_other_form_are_skipped(spark):
    amounts = ["0.1", "0.2", "-0.3", "+5", "1e3", ".5", " 1", "", "5."]
    rows = [f"1,AL,00501,1,2.9,0,{amount}" for amount in amounts] + ["1,AL,00501,1,2", "1,AK,9,1,0.5,0,7"]
    found = {r.state: tuple(r)[1:] for r in tax.zipcode_amounts(_lines(spark, *rows)).collect()}
    assert found == {"AL": ("00501", 8, 5.0, 0.625, 6), "AK": ("9", 0, 7.0, None, 0)}


def test_amounts_of_any_length_add_up_exactly(spark):
    amounts = {
        "a": ["123456789012345678901", "-123456789012345678900"],
        "b": ["99999999999999999999.5"] * 2,
        "c": ["0." + "0" * 30 + "1", "-0." + "0" * 30 + "4", "+2", "-2"],
        "d": ["-0.5", "-00012.25"],
        "e": ["9" * 400],
        "f": ["0.1"] * 10 + ["1e3"],
        "g": ["x"],
        "h": ["0", "-0.0"],
    }
    rows = [f"1,AL,{code},1,1,0,{amount}" for code, values in amounts.items() for amount in values]
    found = {r.zipcode: (r.amount, r.returns, r.skipped) for r in tax.zipcode_amounts(_lines(spark, *rows)).collect()}
    wanted = {"a": 1.0, "b": 2e20 - 1, "c": -3e-31, "d": -12.75, "e": float("inf"), "f": 1.0, "g": 0.0, "h": 0.0}
    assert {code: f[0] for code, f in found.items()} == wanted
    assert (found["f"][1:], found["g"][1:]) == ((10, 1), (0, 1))


def test_history_takes_in_files_whenever_they_landed(spark, scratch):
    days = [dt.datetime(2026, 1, day) for day in range(1, 5)]
    files = {"a": (days[0], "7,P,C,1"), "d": (days[3], "7,P,C,1"), "b": (days[3], "7,P,C,9"), "c": (days[1], "7,P,C,2")}
    lines = spark.createDataFrame([(path, 1, line) for path, (_, line) in files.items()], LINES)
    history = precincts.PrecinctHistory(spark, scratch)
    announced, found = [], []
    for path, (landed, _) in files.items():
        announced.append((path, landed, "voters"))
        manifest = spark.createDataFrame(announced, "path string, landed_at timestamp, dataset string")
        assert history.take_in(lines, manifest) and not history.take_in(lines, manifest)
        found.append(sorted((r.valid_from.day, r.voters, r.valid_to and r.valid_to.day) for r in history.read().collect()))
    # "b" landed with "d" but comes first by path; "c" parts two equal states.
    assert found == [[(1, 1, None)], [(1, 1, None)], [(1, 1, None)], [(1, 1, 2), (2, 2, 4), (4, 1, None)]]


def test_counts_are_suspect_beyond_three_quartile_distances(spark):
    counts = [100] * 3 + [200] * 3 + [500, 501, -1, 2**63 - 1, -(2**63)]
    rows = [f"7,P,C,{n}" for n in counts] + ["8,P,C,-5", "9,P,C,1"]
    found = {(r.district, r.voters): (r.q1, r.q3, r.reason) for r in voters.suspect_voter_counts(_lines(spark, *rows)).collect()}
    assert found == {
        ("7", -1): (100, 500, "negative"),
        ("7", 2**63 - 1): (100, 500, "high"),
        ("7", -(2**63)): (100, 500, "negative"),
        ("8", -5): (-5, -5, "negative"),
    }


def test_quartiles_match_sorting(spark):
    draw = random.Random(3)
    counts = {str(d): [draw.randrange(-10, 10**draw.randrange(1, 12)) for _ in range(d * 7 + 1)] for d in range(9)}
    rows = [(d, n) for d, values in counts.items() for n in values]
    found = voters.district_quartiles(spark.createDataFrame(rows, "district string, voters bigint"))
    for district, q1, q3 in found.collect():
        values = sorted(counts[district])
        assert (q1, q3) == (values[-(-len(values) // 4) - 1], values[-(-3 * len(values) // 4) - 1])
