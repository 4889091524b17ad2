"""Every query on the corpus tables against brute force, and on tables without rows."""

from __future__ import annotations

import base64
import hashlib
import inspect
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from textledger.llm import queries, secret_scan
from textledger.sources.tables import read_table

QUERIES = [
    f
    for name, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__ and list(inspect.signature(f).parameters) == ["spark", "data_dir"] and name != "toxicity_model"
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def base() -> str:
    return data_dir("odd")


@pytest.fixture(scope="module")
def documents(spark, base) -> dict:
    return {r.doc_id: r.text or "" for r in read_table(spark, base, "documents").collect()}


def encoder(name: str):
    library = Tokenizer.from_file(queries.tokenizer_file(name))
    library.no_truncation()
    return lambda text: library.encode(text, add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_tables_without_rows_give_no_rows(spark, base, scratch, query):
    for name in ("documents", "pages", "embeddings", "labels", "benchmark"):
        read_table(spark, base, name).limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert query(spark, scratch).count() == 0


def test_archived_pages(spark, base):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, base, "pages").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    expected = set()
    for page, body in pages.items():
        digest, original = base64.b32encode(hashlib.sha1(body).digest()).decode(), first[body]
        kind = ("response", None) if original == page else ("revisit", original)
        expected.add((page, len(body), digest, *kind))
    rows = queries.archived_pages(spark, base).collect()
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(pages)


def test_copies_of_a_common_payload_fill_several_archives(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "'u' AS url", "if(id % 2 = 0, 'same', string(id)) AS body")
    folder = os.path.join(scratch, "archives")
    args = {"record_id": F.col("id"), "target_uri": F.col("url"), "payload": F.encode("body", "UTF-8")}
    # Small tables would be broadcast, and small partitions merged into one.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        queries.warc.write_archives(rows.repartition(4), folder, **args)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".warc.gz")]
    revisits = [queries.warc.read_archives(spark, f).where("record_type = 'revisit'").count() for f in files]
    assert sum(revisits) == 1999 and max(revisits) < 1500


def test_stored_token_ids(spark, base, documents):
    encode, start, expected = encoder("byte_bpe_50k.json"), 0, []
    for key in sorted(documents):
        ids = [*encode(documents[key]), 0]
        expected.append((key, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(tuple(r)[:4] for r in queries.stored_token_ids(spark, base).collect()) == expected


def test_packed_sequences(spark, base, documents):
    encode, expected = encoder("word_bpe_49k.json"), []
    for key, text in documents.items():
        ids = [*encode(text), 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            expected.append((key, piece, at, len(part), crc(part)))
    rows = queries.packed_sequences(spark, base).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 4096 and [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
    assert len(places) <= 1.02 * sum(e[3] for e in expected) / 4096 + 1


def test_document_token_counts(spark, base, documents):
    encode = encoder("word_bpe_49k.json")
    expected = []
    for key, text in documents.items():
        n = len(encode(text))
        expected.append((key, len(text.encode()), n, n > 2048))
    assert sorted(tuple(r)[:4] for r in queries.document_token_counts(spark, base).collect()) == sorted(expected)


def test_near_duplicate_embeddings(spark, base):
    rows = read_table(spark, base, "embeddings").collect()
    units, labels = {}, {r.vec_id: r.label for r in rows}
    for r in rows:
        vector = np.array([np.nan if v is None else v for v in r.embedding or []], dtype=float)
        if r.label is not None and len(vector) and np.isfinite(vector).all() and vector.any():
            units[r.vec_id] = vector / np.linalg.norm(vector)
    ids = sorted(units)
    matrix = np.array([units[i] for i in ids])
    links = {i: set() for i in labels}
    for a, b in np.argwhere(matrix @ matrix.T >= 0.98):
        if a != b and labels[ids[a]] == labels[ids[b]]:
            links[ids[a]].add(ids[b])
    component = {}
    for i in sorted(labels):
        reached = [i] if i not in component else []
        while reached:
            at = reached.pop()
            if at not in component:
                component[at] = i
                reached += links[at]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in queries.near_duplicate_embeddings(spark, base).collect()}
    assert got == {i: (len(links[i]), component[i], component[i] == i) for i in labels}


def test_toxicity_scores(spark, base, documents):
    rows = queries.toxicity_scores(spark, base).collect()
    assert {r.doc_id for r in rows} == set(documents) and len(rows) == len(documents)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_secrets_in_documents(spark, base, documents):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in queries.secrets_in_documents(spark, base).collect():
        text = documents[r.doc_id]
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))
        kinds = Counter(f[2] for f in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_document_quality(spark, base, documents):
    for r in queries.document_quality(spark, base).collect():
        words = WORD.findall(documents[r.doc_id])
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_random_strings_of_letters_alone_are_secrets():
    find = lambda t: [t[s.start : s.end] for s in secret_scan.find_spans(t, queries.tokenizer_file("byte_bpe_50k.tiktoken"))]
    # Made-up credentials.
    assert find("use QxVbTzKwLpRnGhJdYcFm now") == ["QxVbTzKwLpRnGhJdYcFm"]
    assert find("internationalization-of-electroencephalography a-b-c-d-e-f-g-h-i-j-k-l-m-n") == []


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Repeated rows, repeated ids and missing ids, with three different texts.
    texts = ["the first of these texts has words", "a second one reads quite differently here", "and nothing like the third of them"]
    rows = [(1, 0), (1, 0), (1, 1), (None, 1), (None, 1), (2, 2), (None, 0), (2, 2)]
    docs = spark.createDataFrame([(i, texts[t], "x") for i, t in rows], "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts) and kept[0].row == "x"
