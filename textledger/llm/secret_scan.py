"""Secrets in texts: known forms, and random strings found by their token efficiency.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings. Beyond these, a tokenizer tells random strings from words:
its vocabulary covers language with long tokens, so a run of letters, digits and
signs that takes a token for every two characters or fewer is random. Readable
text joined to a random string, as in a path or before ``=``, would hide it. So
known forms are cut out of a run first, and where the rest isn't random as a
whole, its stretches between words and numbers are tested. Digests of the common
lengths, UUIDs and plain numbers or names are not secrets by themselves and are
left out of this test.

A null text is an empty one and has no secrets; a long one is scanned whole. Only the key and the text are
read; rows come back one for one, so null or repeated keys do no harm.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.llm.batches import small_steps, texts_of

#: Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
#: Random strings have at least so many characters, and at most so many characters per token.
MIN_RANDOM = 20
MAX_CHARS_PER_TOKEN = 2.0
PLACEHOLDER = "[secret]"

_NAMES = "password|passwd|secret|token|api_?key"
_NAMES_IN_EITHER_CASE = re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", _NAMES)
_ASSIGN = re.compile(rf"({_NAMES_IN_EITHER_CASE})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
# Hexadecimal digests (MD5 to SHA-512), UUIDs.
_IDS = (
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})"
)
_KNOWN = re.compile(rf"{_IDS}\Z")
_PIECE = re.compile(rf"(?P<id>(?<![A-Za-z0-9]){_IDS}(?![A-Za-z0-9]))|[A-Za-z0-9]+")
#: Shorter pieces of random strings can be as token-efficient as words; they count as words only if all letters.
_MIXED_WORD = 8
#: A letter and a digit, or enough letters in a row: single letters between signs are a list.
_MAY_BE_RANDOM = re.compile(rf"[A-Za-z](?=.*[0-9])|[0-9](?=.*[A-Za-z])|[A-Za-z]{{{_MIXED_WORD}}}")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "spans array<struct<kind: string, start: int, end: int, value_start: int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())])


class Span(NamedTuple):
    """A secret in a text, in code points; the value to hide begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("secret-scan", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_spans(text: str, ranks: str) -> list[Span]:
    """All secrets of one text by start, then kind."""
    found = [Span(ASSIGN, *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [Span(ACCESS, *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    found += [Span(HEX, *m.span(), m.start()) for m in _HEX.finditer(text)]
    known = sorted((s.start, s.end) for s in found)
    for m in _RUN.finditer(text):
        for start, end in _outside(known, *m.span()):
            found += [Span(RANDOM, start + a, start + b, start + a) for a, b in _random_parts(text[start:end], ranks)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _outside(spans: list[tuple[int, int]], start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts from ``start`` to ``end`` that no span (in order) covers."""
    for first, last in spans:
        if last > start and first < end:
            if first > start:
                yield start, first
            start = last
    if start < end:
        yield start, end


def _random_parts(run: str, ranks: str) -> list[tuple[int, int]]:
    """Where a run is random: all of it, or else stretches between its words, numbers and known ids."""
    if len(run) < MIN_RANDOM:
        return []
    if _is_random(run, ranks):
        return [(0, len(run))]
    stretches, is_open = [], False
    for piece in _PIECE.finditer(run):
        if piece["id"] or _is_plain(piece[0], ranks):
            is_open = False
        else:
            start = stretches.pop()[0] if is_open else piece.start()
            stretches.append((start, piece.end()))
            is_open = True
    return [(a, b) for a, b in stretches if b - a >= MIN_RANDOM and _is_random(run[a:b], ranks)]


def _is_plain(piece: str, ranks: str) -> bool:
    """Whether a piece without signs is a number or made of words."""
    if piece.isdigit():
        return True
    if not piece.isalpha() and len(piece) < _MIXED_WORD:
        return False
    tokens = len(_encoding(ranks).encode_ordinary(piece))
    return tokens == 1 or len(piece) > MAX_CHARS_PER_TOKEN * tokens


def _is_random(run: str, ranks: str) -> bool:
    if _KNOWN.match(run) or not _MAY_BE_RANDOM.search(run):
        return False
    return len(run) <= MAX_CHARS_PER_TOKEN * len(_encoding(ranks).encode_ordinary(run))


def find_secrets(documents: DataFrame, ranks: str, *, key: str, text: str) -> DataFrame:
    """``(key, spans)`` per row; ``ranks`` is a tiktoken vocabulary file."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            spans = [[s._asdict() for s in find_spans(t, ranks)] for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, pa.list_(_SPAN))], ["key", "spans"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, f"key long, {SPANS}")


def hide_secrets(documents: DataFrame, ranks: str, *, text: str) -> DataFrame:
    """The same rows and columns with every secret's value replaced by ``PLACEHOLDER``."""

    def hide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, text):
            at = batch.schema.get_field_index(text)
            clean = [t and _without(t, find_spans(t, ranks)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return documents.mapInArrow(hide, documents.schema)


def _without(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for span in spans:
        if span.end > at:
            parts += [text[at : max(at, span.value_start)], PLACEHOLDER if span.value_start >= at else ""]
            at = span.end
    return "".join([*parts, text[at:]])
