"""Column expressions that turn raw prose tokens into normalised words.

A line is split at every U+0020 space (tabs and no-break spaces stay inside
tokens). Each token is lower-cased with Spark's full Unicode mapping, loses the
longest of a fixed list of endings, then one leading mark. Tokens that end up
empty are not words. The rules are deliberately crude and must not be improved:
``king`` becomes ``k`` and ``walking,`` stays ``walking``.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with each regular expression compiled once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word endings removed from a lower-cased token; only the longest that fits is cut.
WORD_ENDINGS = ("ing", "ness", "ed", "'s", "ly", "'", "--", "-", ")", "_", ";", "?", "!", ",", ":")

# Opening characters removed from the start of a token, at most one.
LEADING_MARKS = ("'", '"', "(", "_")

TOKEN_SEPARATOR = " "


def _quote(text: str) -> str:
    """Escape every non-alphanumeric character for a Java regular expression."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def ending_pattern(endings: tuple[str, ...] = WORD_ENDINGS) -> str:
    """Regex removing the longest listed ending.

    An alternation anchored at the end matches at the leftmost position that
    reaches the end, which is the longest listed ending, whatever the order of
    the list. ``\\z`` is the true end of the token (Java's ``$`` would also
    match before a trailing line terminator).
    """
    return "(?:" + "|".join(_quote(e) for e in endings) + ")\\z"


def leading_pattern(marks: tuple[str, ...] = LEADING_MARKS) -> str:
    """Regex removing one leading mark."""
    return "\\A[" + "".join(_quote(m) for m in marks) + "]"


ENDING_PATTERN = ending_pattern()
LEADING_PATTERN = leading_pattern()

# Both cuts at once, for all tokens of a line. A token that is nothing but an ending is matched as one, so trying
# endings first gives what cutting them first gives. Single characters share a class: a line is scanned much faster.
_LONG_ENDINGS = "|".join(_quote(e) for e in WORD_ENDINGS if len(e) > 1)
_SHORT_ENDINGS = "".join(_quote(e) for e in WORD_ENDINGS if len(e) == 1)
_MARKS = "".join(_quote(m) for m in LEADING_MARKS)
# Most characters can't start a match. Testing that first halves the time.
_FIRST_CHARACTERS = "".join(_quote(e[0]) for e in WORD_ENDINGS) + _MARKS
LINE_PATTERN = (
    f"(?=[{_FIRST_CHARACTERS}])"
    f"(?:(?:{_LONG_ENDINGS}|[{_SHORT_ENDINGS}])(?={TOKEN_SEPARATOR}|\\z)|(?<![^{TOKEN_SEPARATOR}])[{_MARKS}])"
)


def lowercase(token: Column) -> Column:
    """Full Unicode lower-casing, independent of any locale."""
    return F.lower(token)


def strip_suffixes(token: Column, endings: tuple[str, ...] = WORD_ENDINGS) -> Column:
    """Remove at most one ending from the token: the longest listed one that fits."""
    pattern = ENDING_PATTERN if endings == WORD_ENDINGS else ending_pattern(endings)
    return F.regexp_replace(token, F.lit(pattern), F.lit(""))


def strip_prefixes(token: Column, marks: tuple[str, ...] = LEADING_MARKS) -> Column:
    """Remove at most one listed opening character from the token."""
    pattern = LEADING_PATTERN if marks == LEADING_MARKS else leading_pattern(marks)
    return F.regexp_replace(token, F.lit(pattern), F.lit(""))


def normalise(token: Column) -> Column:
    """Lower-case a token, cut its longest listed ending, then one leading mark."""
    return strip_prefixes(strip_suffixes(lowercase(token)))


def split_tokens(line: Column) -> Column:
    """Split a line at each U+0020, keeping empty pieces so positions are stable."""
    return F.split(line, TOKEN_SEPARATOR, -1)


def normalised_tokens(line: Column) -> Column:
    """The tokens of a line, each as :func:`normalise` gives it, vanished ones as empty strings.

    The line is normalised as a whole, at less than half the cost of one call per token.
    """
    return split_tokens(F.regexp_replace(lowercase(line), F.lit(LINE_PATTERN), F.lit("")))


def line_words(line: Column) -> Column:
    """Array of ``struct(tok int, word string)`` for the surviving words of a line.

    ``tok`` is the 0-based index of the token among the line's space-separated
    pieces, so it may skip values where tokens were empty or vanished.
    """
    indexed = F.transform(normalised_tokens(line), lambda word, i: F.struct(i.alias("tok"), word.alias("word")))
    return F.filter(indexed, lambda s: s["word"] != F.lit(""))


def canonical_pair(a: Column, b: Column) -> Column:
    """Unordered pair text: the smaller word, one space, the larger (code point order)."""
    return F.concat(F.least(a, b), F.lit(" "), F.greatest(a, b))


def plain_words(line: Column) -> Column:
    """Array of the surviving words of a line, without their token indexes.

    Unlike :func:`line_words` it needs no lambda function, which Spark can't compile and runs many times slower.
    """
    return F.array_remove(normalised_tokens(line), "")
