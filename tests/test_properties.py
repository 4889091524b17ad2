"""Properties: pair counts equal a brute-force walk of each file, for any line layout and chunk size."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textledger.plans import corpus

ENDING = re.compile(r"(?:ing|ness|ed|'s|ly|'|--|-|\)|_|;|\?|!|,|:)\Z")
LEADING = re.compile(r"\A['\"(_]")


def _norm(token):
    return LEADING.sub("", ENDING.sub("", token.lower(), count=1), count=1)


def _brute_pairs(files, skip_leading):
    counts = Counter()
    for lines in files.values():
        per_line = [[w for w in (_norm(t) for t in line.split(" ")) if w] for line in lines]
        if skip_leading:
            first = next((i for i, ws in enumerate(per_line) if len(ws) >= 2), None)
            if first is None:
                continue
            per_line = per_line[first:]
        seq = [w for ws in per_line for w in ws]
        for a, b in zip(seq, seq[1:]):
            counts[f"{min(a, b)} {max(a, b)}"] += 1
    return dict(counts)


WORDS = st.sampled_from(["a", "b", "cat", "walking", "The", "--", "'s", "ing", "x,", "(y", "", "É"])
LINE = st.lists(WORDS, max_size=5).map(" ".join)
FILES = st.dictionaries(st.sampled_from(["f1", "f2", "f 3"]), st.lists(LINE, min_size=1, max_size=9), min_size=1)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=FILES, chunk=st.sampled_from([1, 2, 5, 4096]), skip=st.booleans())
def test_pairs_match_brute_force(spark, files, chunk, skip):
    rows = [(path, i * 3, line) for path, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = {r.pair: r.cnt for r in corpus.pair_counts(lines, skip, chunk).collect()}
    assert got == _brute_pairs(files, skip)
    if not skip:
        words = sum(len([w for w in (_norm(t) for t in l.split(" ")) if w]) for ls in files.values() for l in ls)
        nonempty_files = sum(
            1 for ls in files.values() if any(_norm(t) for l in ls for t in l.split(" "))
        )
        assert sum(got.values()) == words - nonempty_files
