"""Canonical length-limited Huffman codes over integer ids, coded and decoded with numpy.

Code lengths come from global counts by package-merge, the exact method for a
longest allowed code. Codes are canonical: the lengths alone restore them.

A run of ids becomes one bit stream with a checkpoint, the bit offset of every
``CHECKPOINT``-th id. Decoding starts at all checkpoints at once and looks up
the next ``limit`` bits of each in a table, so it takes ``CHECKPOINT`` vector
steps however long the run is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHECKPOINT = 128
MAX_BITS = 24


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each id's code: least total size with no code over ``limit``; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    row, levels = leaves, [np.ones(len(leaves), dtype=bool)]
    for _ in range(limit - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        place = np.argsort(both, kind="stable")
        row = both[place]
        levels.append(place < len(leaves))
    take, bits = 2 * len(leaves) - 2, np.zeros(len(leaves), dtype=np.int64)
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        bits[:chosen] += 1
        take = 2 * (take - chosen)
    lengths[order] = bits
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Codes and decoding table that follow from the code lengths."""

    lengths: np.ndarray
    codes: np.ndarray
    limit: int
    table_id: np.ndarray
    table_bits: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> Codebook:
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        limit = max(1, int(lengths.max(initial=0)))
        spans = np.int64(1) << (limit - lengths[order].astype(np.int64))
        starts = np.cumsum(spans) - spans
        codes = np.zeros(len(lengths), dtype=np.uint64)
        codes[order] = starts >> (limit - lengths[order].astype(np.int64))
        rest = (1 << limit) - int(spans.sum())
        table_id = np.concatenate([np.repeat(order, spans), np.zeros(rest, dtype=np.int64)]).astype(np.uint32)
        table_bits = np.concatenate([np.repeat(lengths[order], spans), np.ones(rest, dtype=np.uint8)]).astype(np.uint8)
        return cls(lengths, codes, limit, table_id, table_bits)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids``, and the bit offset of every ``CHECKPOINT``-th id."""
        if not len(ids):
            return b"", np.zeros(0, dtype=np.uint64)
        bits = self.lengths[ids].astype(np.uint64)
        if not bits.all():
            raise ValueError("an id has no code")
        ends = np.cumsum(bits)
        starts = ends - bits
        # A code begins in one 32-bit word and ends in it or the next.
        placed = self.codes[ids] << (np.uint64(64) - bits - (starts & np.uint64(31)))
        word = (starts >> np.uint64(5)).astype(np.int64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.bitwise_or.reduceat(placed, first)
        out = np.zeros(int(ends[-1] >> np.uint64(5)) + 2, dtype=np.uint32)
        out[word[first]] |= (sums >> np.uint64(32)).astype(np.uint32)
        out[word[first] + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return out[: (int(ends[-1]) + 31) // 32].astype(">u4").tobytes(), starts[::CHECKPOINT]

    def decode(self, stream: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a stream."""
        words = np.concatenate([np.frombuffer(stream, dtype=">u4"), [0, 0]]).astype(np.uint64)
        wide = (words[:-1] << np.uint64(32)) | words[1:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((CHECKPOINT, len(at)), dtype=np.uint32)
        last = len(wide) - 1
        for step in range(min(CHECKPOINT, n)):
            shift = (64 - self.limit - (at & 31)).astype(np.uint64)
            peek = ((wide[np.minimum(at >> 5, last)] >> shift) & np.uint64((1 << self.limit) - 1)).astype(np.int64)
            out[step] = self.table_id[peek]
            at = at + self.table_bits[peek]
        return out.T.reshape(-1)[:n]
