"""Token ids, counts, files and packed sequences against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from textledger.llm import huffman, packing, token_files
from textledger.llm.piece_transducer import PieceTransducer, encode_texts
from textledger.llm.queries import tokenizer_file
from textledger.llm.text_encoder import TextEncoder
from textledger.llm.token_counts import TokenCounter, count_tokens, whole_tokens

BYTES, WORDS, PIECES = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
# Made-up rows: a null, an empty text, runs of spaces, repeated keys, a null key.
ROWS = [(3, "the cat  sat"), (1, None), (2, ""), (2, "the   "), (None, "x\n y"), (7, "word " * 3000)]


def odd_texts(n: int, seed: int = 5) -> list[str]:
    """Random short texts made for the test, with white space, accents and special strings in all places."""
    pick = random.Random(seed)
    parts = [" ", " ", "  ", "\n", "\t", "\x1c", "\x00", "\x7f", "the", "The", "ing", "'s", "'", ",", "12", "é", "é", "漢", "𝕏", "▁", "Σ"]
    parts += [" ", "\u0085", "<|endoftext|>", "<|startoftext|>", "İ", "can't", "&&&", "Äö", "ß", "ñ", "×", "µ", "Éa"]
    return ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(n)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pieces_give_the_ids_of_the_whole_text(name):
    texts = odd_texts(8000)
    encoder, library = TextEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert [(t, g, e) for t, g, e in zip(texts, got, expected, strict=True) if g != e] == []


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_counts_equal_the_library(name):
    texts, path = odd_texts(5000, 6), tokenizer_file(name)
    library = Tokenizer.from_file(path)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(path, whole_tokens(path)).count(texts) == expected


def test_count_tokens_keeps_every_row(spark):
    rows = count_tokens(spark.createDataFrame(ROWS, "id long, text string"), tokenizer_file(WORDS), key="id", text="text", limit=100)
    got = sorted((r.key is None, r.key or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in rows.collect())
    assert got == [
        (False, 1, 0, 0, False), (False, 2, 0, 0, False), (False, 2, 6, 1, False), (False, 3, 12, 3, False),
        (False, 7, 15000, 3000, True), (True, 0, 4, 2, False),
    ]


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 0])
    free = huffman.code_lengths(counts, 16)
    assert (free * counts).sum() == 220  # the cost of the unlimited Huffman code
    short = huffman.code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -int(b) for b in short if b) <= 1


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 50_000])
def test_huffman_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 60_000).astype(np.uint32)
    book = huffman.Codebook.of(huffman.code_lengths(np.bincount(ids, minlength=60_001), 17))
    stream, checkpoints = book.encode(ids)
    assert (book.decode(stream, checkpoints, n) == ids).all() and len(checkpoints) == -(-n // huffman.CHECKPOINT)


@pytest.mark.parametrize("rows", [ROWS, []])
def test_token_files_round_trip(spark, scratch, monkeypatch, rows):
    monkeypatch.setattr(token_files, "FILE_IDS", 1000)
    folder = os.path.join(scratch, "tokens")
    table = spark.createDataFrame(rows, "id long, text string")
    token_files.write_token_files(table, folder, tokenizer_file(BYTES), key="id", text="text", end_id=0)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    library, at = Tokenizer.from_file(tokenizer_file(BYTES)), 0
    for row in got:
        assert row.start == at
        at += len(row.ids) // 4
    of = lambda t: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    assert [r.key for r in got] == sorted((k for k, _ in rows), key=lambda k: -1 if k is None else k)
    assert sorted((r.key or 0, bytes(r.ids)) for r in got) == sorted((k or 0, of(t)) for k, t in rows)


def test_packing_over_several_levels_is_whole_and_tight(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 400)
    sizes = np.random.default_rng(3).integers(1, 65, 8000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 7) for i, n in enumerate(sizes)], packing._PIECES)
    rows = packing.pack_pieces(pieces, 64).collect()
    assert sorted((r.key, r.length) for r in rows) == list(enumerate(sizes))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    in_one_task = len(packing.best_fit(np.array(sizes), 64)[2])
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * in_one_task


def test_only_long_documents_are_cut(spark):
    table = spark.createDataFrame(ROWS, "id long, text string")
    cut = packing.document_pieces(table, tokenizer_file(WORDS), key="id", text="text", end_id=1, sequence_length=1000)
    rows = packing.pack_pieces(cut, 1000).collect()
    assert sorted((r.piece, r.start, r.length) for r in rows if r.key == 7) == [(0, 0, 1000), (1, 1000, 1000), (2, 2000, 1000), (3, 3000, 1)]
    assert [(r.length, r.ids_crc32) for r in rows if r.key == 1] == [(1, zlib.crc32(b"\1\0\0\0"))]
    assert packing.pack_pieces(cut.limit(0), 1000).count() == 0


def test_transducer_equals_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    texts = [t for t in odd_texts(8000, 8) if "\x00" not in t] + [" " * n + "the" + " " * m for n in range(20) for m in range(20)]
    transducer = PieceTransducer(tokenizer_file(PIECES))
    ids = transducer.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == library.encode(texts)
    assert [transducer.decode(i) for i in ids] == library.decode(library.encode(texts))


@pytest.mark.parametrize(
    ("kind", "pieces"),
    [
        # Unigram: "ab" + "c" is likelier than "a" + "bc".
        (1, {"▁": -2, "a": -3, "b": -4, "c": -3, "ab": -4, "bc": -5}),
        # BPE: no merges lead to "abca", as neither "abc" nor "bca" is a piece.
        (2, {"bc": -1, "abca": -2, "▁": -3, "a": -4, "b": -5, "c": -6}),
    ],
)
def test_small_vocabularies_equal_the_library(scratch, kind, pieces):
    model = ModelProto()
    model.trainer_spec.model_type = kind
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.add_dummy_prefix = False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for piece, score in pieces.items():
        model.pieces.add(piece=piece, score=score, type=1)
    path = os.path.join(scratch, "small.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), PieceTransducer(path)
    texts = ["abc", "abcabc", "bcb a", "xa", "", "cab x", "xabca"]
    assert [np.frombuffer(i, "<u4").tolist() for i in transducer.encode(texts)] == library.encode(texts)


def test_encoded_texts_keep_every_row(spark):
    rows = encode_texts(spark.createDataFrame(ROWS, "id long, text string"), tokenizer_file(PIECES), key="id", text="text").collect()
    assert len(rows) == len(ROWS) and all(r.is_restored for r in rows)
