"""Token ids of whole texts, as the ``tokenizers`` library gives them.

The library splits a text into short stretches and merges each on its own, and
most stretches come back again and again. Where a tokenizer's configuration
shows that a space always is a safe place to cut, texts are cut at spaces, each
distinct piece is encoded once by the library, and a text's ids are the joined
ids of its pieces. Pieces of plain Latin text are first split as the tokenizer does, so that the
library's model merges each distinct word once, whatever stands next to it. All
other tokenizers and texts go to the library whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from textledger.llm.memo import PieceMemo

KEEPS_SPACES, DROPS_SPACES, UNKNOWN = "keeps spaces", "drops spaces", "unknown"

#: The split pattern of tokenizers that drop spaces; no other is taken to be safe.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# ASCII and the accented letters of Latin-1: here the split patterns need no Unicode tables.
_LATIN = re.compile(r"[\x00-\x7FÀ-ÖØ-öø-ÿ]*")
_PARTS = {
    KEEPS_SPACES: re.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÿ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÿ0-9]+|\s+(?!\S)|\s+", re.ASCII
    ),
    DROPS_SPACES: re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-ÿ]+|[0-9]|[^\sa-zß-ÿ0-9]+", re.ASCII),
}
# Byte-level models write bytes that don't print as the characters from U+0100 on.
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_SPACE_SIGN = chr(_BYTE_SIGNS[ord(" ")])

# A space between white space and white space (or the end) belongs to a longer run.
_WITHIN_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")


def space_rule(config: dict) -> str:
    """What cutting a text at a space means for a tokenizer with this JSON configuration."""
    for token in config.get("added_tokens") or []:
        if token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"] or " " in token["content"]:
            return UNKNOWN
    splitter, normalizer = config.get("pre_tokenizer") or {}, config.get("normalizer") or {}
    if config["model"].get("dropout"):
        return UNKNOWN
    if splitter.get("type") == "ByteLevel" and not normalizer:
        return KEEPS_SPACES if splitter["use_regex"] and not splitter["add_prefix_space"] else UNKNOWN
    steps = splitter.get("pretokenizers") or []
    words_only = (
        len(steps) == 2
        and steps[0]["type"] == "Split"
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and steps[0]["pattern"] == {"Regex": WORDS}
        and steps[1]["type"] == "ByteLevel"
        and not steps[1]["add_prefix_space"]
        and not steps[1]["use_regex"]
    )
    known = {"NFC", "Lowercase", "Replace"}
    plain = all(
        n["type"] in known and (n["type"] != "Replace" or (n["pattern"], n["content"]) == ({"Regex": r"\s+"}, " "))
        for n in normalizer.get("normalizers", [normalizer] if normalizer else [])
    )
    return DROPS_SPACES if words_only and plain else UNKNOWN


class TextEncoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            content = file.read()
        self._library = Tokenizer.from_str(content)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(content)
        self._rule = space_rule(config)
        self._lead = " " if self._rule == KEEPS_SPACES else ""
        specials = [re.escape(t["content"]) for t in config.get("added_tokens") or []]
        self._special = re.compile("|".join(specials) or r"(?!)")
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self._library.get_vocab_size())]
        self._model = self._library.model
        self._pieces, self._parts = PieceMemo(self._encode_piece, most=550_000), PieceMemo(self.merge, most=100_000)
        # A text's first piece has no space before it.
        self._heads = PieceMemo(lambda piece: self.whole([piece])[0], most=50_000)

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, by the library alone."""
        return [
            np.array(e.ids, dtype="<u4").tobytes()
            for e in self._library.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def split(self, piece: str) -> list[str] | None:
        """The stretches of a piece that are merged on their own, or None if only the library can tell."""
        if self._rule == UNKNOWN or self._special.search(piece):
            return None
        if piece.isascii() and piece.isalpha():
            return [piece.lower() if self._rule == DROPS_SPACES else self._lead + piece]
        if not _LATIN.fullmatch(piece):
            return None
        return _PARTS[self._rule].findall(piece.lower() if self._rule == DROPS_SPACES else self._lead + piece)

    def merge(self, part: str) -> bytes:
        """Ids of a stretch from ``split``, by the library's model alone."""
        if part.isascii() and part.lstrip(" ").isalnum():
            signs = part.replace(" ", _SPACE_SIGN)
        else:
            signs = part.encode().decode("latin-1").translate(_BYTE_SIGNS)
        known = self._id_bytes
        return b"".join([known[t.id] for t in self._model.tokenize(signs)])

    def _encode_piece(self, piece: str) -> bytes:
        parts, lead = self.split(piece), self._lead
        if parts is None:
            return self.whole([lead + piece])[0]
        if len(parts) == 1:
            return self.merge(parts[0])
        ids = []
        for part in parts:
            word = part[len(lead) :]
            # A word before a comma is the same as the word alone, which the table of pieces holds.
            is_piece = part.startswith(lead) and word.isascii() and word.isalpha()
            ids.append(self._pieces[word] if is_piece else self._parts[part])
        return b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; the same as ``whole``, but each distinct piece is merged once."""
        if self._rule == UNKNOWN:
            return self.whole(texts)
        self._parts.make_room()
        if self._rule == DROPS_SPACES:
            return [b"".join(self._pieces.results(t.split(" "))) for t in texts]
        return [self.whole([t])[0] if _WITHIN_RUN.search(t) else self._after_head(*t.split(" ")) for t in texts]

    def _after_head(self, head: str, *pieces: str) -> bytes:
        return b"".join([*self._heads.results([head]), *self._pieces.results(pieces)])


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return TextEncoder(path)
