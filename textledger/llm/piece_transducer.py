"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The model file is compiled into a transducer that reads normalised text and
writes piece ids: a trie of the pieces, one arc from character to character, with
an exit wherever a piece is complete, and a byte for byte exit for characters
without a piece. An input is composed with it position by position, and the best
path in the tropical semiring (weights add up along a path, the least sum wins) is
its encoding.

For unigram models an exit weighs the negative log-probability of its piece. BPE
models have no such sums: their pieces result from merges in a fixed order. But
merging a text gives a sequence exactly if merging each two neighbours of it, by
themselves, gives these two. So pieces weigh nothing, and going from one piece to
the next weighs nothing if they pass this test and infinity if not: one path is
left, the one that merging finds. The tests are made when first needed and kept.

Two characters that stand side by side in no piece are never in one piece, so
texts fall apart there; each distinct stretch goes through the transducer once.

Null texts are empty ones and have no pieces. Unknown characters become bytes, or
the unknown piece in models without bytes. Like the library, decoding can't tell
the sign for a space (U+2581) from a space.
"""

from __future__ import annotations

import codecs
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from textledger.llm.batches import small_steps, texts_of
from textledger.llm.memo import PieceMemo

SPACE = "▁"
# A character without a piece weighs this much more than the rarest piece, as in the library.
_UNKNOWN_COST = 10.0

codecs.register_error("textledger-bytes", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTransducer:
    """Encodes and decodes with one SentencePiece model (BPE or unigram)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            content = file.read()
        model = ModelProto.FromString(content)
        kinds, spec = ModelProto.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type not in (1, 2) or any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError("only BPE and unigram models without user-defined pieces are known")
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put spaces behind words aren't known")
        self._is_bpe = model.trainer_spec.model_type == 2
        self._library = SentencePieceProcessor(model_proto=content)
        self._is_plain = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.escape_whitespaces
        self._has_prefix = spec.add_dummy_prefix

        normal = {i: p for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self._ids = {p.piece: i for i, p in normal.items()}
        self._text = [normal[i].piece if i in normal else "" for i in range(len(model.pieces))]
        self._score = [p.score for p in model.pieces]
        self._weights = [0.0 if self._is_bpe else -p.score for p in model.pieces]
        least = min((p.score for p in normal.values()), default=0.0)
        self._unknown_cost = 0.0 if self._is_bpe else _UNKNOWN_COST - least
        self._unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self._bytes = [self._library.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if model.trainer_spec.byte_fallback else []
        self._trie = self._compile()
        self._inside = {(a, b) for text in self._ids for a, b in zip(text, text[1:], strict=False)}
        # Spaces begin pieces only: texts may be cut before each word.
        self._cuts_at_spaces = all(a == SPACE for a, b in self._inside if b == SPACE)
        self._fits: dict[tuple[int, int], bool] = {}
        self._stretches = PieceMemo(lambda text: np.array(self._best_path(text), dtype="<u4").tobytes())
        self._words = PieceMemo(lambda word: self._encode_normalised(SPACE + word))

        plain = {i: t.replace(SPACE, " ").encode() for i, t in enumerate(self._text)}
        unknown = {self._unknown: model.trainer_spec.unk_surface.encode()}
        surface = plain | unknown | {i: bytes([b]) for b, i in enumerate(self._bytes)}
        self._surface = [surface[i] for i in range(len(model.pieces))]

    def _compile(self) -> dict:
        """Nested tables: each character leads to the piece that ends with it, if any, and the next table."""
        start: dict = {}
        for text, piece in self._ids.items():
            state = start
            for c in text:
                arc = state.setdefault(c, [None, {}])
                state = arc[1]
            arc[0] = piece
        return start

    def normalise(self, text: str) -> str:
        """The text that pieces are made of."""
        if not self._is_plain:
            return self._library.normalize(text)
        return (" " * self._has_prefix + text if text else "").replace(" ", SPACE)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text as little-endian unsigned 32-bit integers."""
        return [
            b"".join(self._words.results(t.split(" "))) if self._has_single_spaces(t) else self._encode_normalised(self.normalise(t))
            for t in texts
        ]

    def _has_single_spaces(self, text: str) -> bool:
        """Whether each space begins a word, so that words can be encoded one by one."""
        simple = self._is_plain and self._has_prefix and self._cuts_at_spaces and text and SPACE not in text
        return bool(simple) and "  " not in text and text[0] != " " and text[-1] != " "

    def _encode_normalised(self, text: str) -> bytes:
        inside, start, parts = self._inside, 0, []
        for at, pair in enumerate(zip(text, text[1:], strict=False), 1):
            if pair not in inside:
                parts.append(text[start:at])
                start = at
        return b"".join(self._stretches.results([*parts, text[start:]])) if text else b""

    def _best_path(self, text: str) -> list[int]:
        """Shortest path: ``cost`` is the least weight up to each position, ``last`` the piece that ends there."""
        cost = [0.0] + [math.inf] * len(text)
        last: list[tuple[int, int]] = [(-1, 0)] * (len(text) + 1)
        weights, fits = self._weights, self._fits
        for start in range(len(text)):
            if cost[start] == math.inf:
                continue
            before, state = last[start][0], self._trie
            for end in range(start + 1, len(text) + 1):
                arc = state.get(text[end - 1])
                if arc is None:
                    break
                piece, state = arc
                if piece is not None:
                    reached = cost[start] + weights[piece]
                    if reached < cost[end] and (fits.get((before, piece)) or self._may_follow(before, piece)):
                        cost[end], last[end] = reached, (piece, start)
            if text[start] not in self._ids and cost[start] + self._unknown_cost < cost[start + 1]:
                cost[start + 1], last[start + 1] = cost[start] + self._unknown_cost, (-1, start)
        path, at = [], len(text)
        while at:
            piece, start = last[at]
            path.append([piece] if piece >= 0 else self._fallback(text[start]))
            at = start
        return [i for part in reversed(path) for i in part]

    def _fallback(self, character: str) -> list[int]:
        return [self._bytes[b] for b in character.encode()] if self._bytes else [self._unknown]

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether two pieces stay apart when their joined text is merged; for a first piece, whether merging finds it."""
        if not self._is_bpe:
            return True
        fits = self._fits.get((before, piece))
        if fits is None:
            pieces = [self._text[p] for p in (before, piece) if p >= 0]
            fits = self._fits[before, piece] = self._merge("".join(pieces)) == pieces
        return fits

    def _merge(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, while any two make a piece."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self._ids.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            scores = [-math.inf if i is None else self._score[i] for i in joined]
            if (best := max(scores)) == -math.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def decode(self, ids: bytes) -> str:
        """The text of piece ids; control pieces have none, bytes that aren't UTF-8 become U+FFFD."""
        surface = self._surface
        text = b"".join(map(surface.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "textledger-bytes")
        return text[1:] if self._has_prefix and text[:1] == " " else text


@lru_cache(maxsize=2)
def piece_transducer(path: str) -> PieceTransducer:
    """The transducer of a model file, compiled once in each Python worker."""
    return PieceTransducer(path)


def encode_texts(documents: DataFrame, model: str, *, key: str, text: str) -> DataFrame:
    """``(key, ids, n_pieces, ids_crc32, is_restored)`` per row.

    ``ids`` is binary (little-endian unsigned 32-bit integers); ``is_restored`` tells whether decoding them gives the text.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = piece_transducer(model)
        for batch in small_steps(batches, "text"):
            texts = texts_of(batch)
            ids = transducer.encode(texts)
            columns = [
                batch.column("key"),
                pa.array(ids, pa.binary()),
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                pa.array([transducer.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "n_pieces", "ids_crc32", "is_restored"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "key long, ids binary, n_pieces long, ids_crc32 long, is_restored boolean")
