"""Hand-built cases for the copy audits: groups of files with equal content."""

from __future__ import annotations

import datetime as dt

from textledger.plans import audits

LINE_SCHEMA = "path string, line_no bigint, line string"
MANIFEST_SCHEMA = "path string, dataset string, landed_at timestamp"


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def test_copied_file_groups(spark):
    rows = [
        # a, b and c hold the same two lines; b stores one line twice.
        ("a", 0, "x y"), ("a", 1, "z"),
        ("b", 0, "x y"), ("b", 0, "x y"), ("b", 1, "z"),
        ("c", 0, "x y"), ("c", 1, "z"),
        # d has the same lines in another order, so it is no copy.
        ("d", 0, "z"), ("d", 1, "x y"),
        # e and f are equal but never delivered as corpus files.
        ("e", 5, ""), ("e", 9, "q"),
        ("f", 2, ""), ("f", 3, "q"),
        # g and h are equal and landed at the same instant.
        ("g", 0, "same"), ("h", 0, "same"),
        # i stands alone.
        ("i", 0, "only"),
    ]
    manifest = [
        ("a", "corpus", _ts(5)),
        ("b", "corpus", _ts(3)),
        ("b", "corpus", _ts(7)),
        # An earlier delivery under another dataset does not count.
        ("c", "voters", _ts(1)),
        ("e", "tax", _ts(1)),
        ("g", "corpus", _ts(2, 6)),
        ("h", "corpus", _ts(2, 6)),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    deliveries = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    got = {tuple(r) for r in audits.copied_file_groups(lines, deliveries).collect()}
    assert got == {
        ("a", 3, 2, _ts(3), "b"),
        ("e", 2, 2, None, None),
        ("g", 2, 1, _ts(2, 6), "g"),
    }
