"""Places of phrases against a search through the words in order."""

from __future__ import annotations

from collections import defaultdict

from conftest import data_dir
from textledger import reports
from textledger.plans import corpus, phrase_index
from textledger.sources.tables import read_lines

LINES = "path string, line_no long, line string"


def searched(lines, phrases: dict[str, list[str]]) -> list[tuple]:
    """All places of phrases, given with their normalised words."""
    files = defaultdict(list)
    for r in corpus.normalised_tokens(lines).collect():
        files[r.path].append((r.line_no, r.tok, r.word))
    found = []
    for path, words in files.items():
        words.sort()
        for i, (line_no, tok, _) in enumerate(words):
            found += [(p, path, line_no, tok) for p, parts in phrases.items() if [w for *_, w in words[i : i + len(parts)]] == parts]
    return sorted(found)


def test_sample_phrases(spark):
    folder = data_dir("sf0.01")
    phrases = {
        "of the": ["of", "the"],
        "It was not": ["it", "was", "not"],
        "she, and he": ["she", "and", "he"],
        "from this": ["from", "this"],
        "the the": ["the", "the"],
        "smørbrød": ["smørbrød"],
    }
    found = sorted(tuple(r) for r in reports.phrase_places(spark, folder).collect())
    assert found and found == searched(read_lines(spark, folder, "text_lines"), phrases)


def test_overlaps_line_breaks_and_later_files(spark, scratch):
    rows = [("a", 1, "The  the, the"), ("a", 5, ""), ("a", 7, "the end"), ("b", 1, "the"), ("c", 1, "end"), ("c", 2, None)]
    early = spark.createDataFrame(rows + rows[:1], LINES)
    index = phrase_index.PhraseIndex(spark, scratch + "/index")
    assert index.take_in(early) and not index.take_in(early) and not index.take_in(early.limit(0))
    places = lambda *phrases: sorted(tuple(r) for r in index.find(phrases).collect())
    assert places("the the", "--", "missing") == [("the the", "a", 1, 0), ("the the", "a", 1, 2), ("the the", "a", 1, 3)]
    assert places("the end") == [("the end", "a", 7, 0)]

    # A known file isn't read again, so its changed line has no effect.
    later = spark.createDataFrame([("a", 1, "changed"), ("d", 3, "see the"), ("d", 4, "end")], LINES)
    assert index.take_in(later)
    assert places("the end", "changed") == [("the end", "a", 7, 0), ("the end", "d", 3, 1)]
    assert places() == []


def test_index_of_no_files(spark, scratch):
    index = phrase_index.PhraseIndex(spark, scratch + "/index")
    assert not index.take_in(spark.createDataFrame([], LINES)) and index.find(["the"]).count() == 0
