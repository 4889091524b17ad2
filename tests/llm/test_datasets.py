"""Manifests, resampling and fingerprints against brute force on small rows built here."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from textledger.llm import merkle, multiset_hash, resampling


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_force_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each node the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append((nodes[i - i % 8 : i], nodes[i + 1 : i - i % 8 + 8]))
        at = [i // 8 for i in at]
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"b": 4097, None: 1, "a": 70}, {"a": 1}, {None: 9}])
def test_proofs_equal_brute_force(spark, sizes):
    # The largest group has two superblocks, the second with a single leaf. Every fifth claim is false.
    keys = {g: [None, *range(10**17, 10**17 + n - 1)] for g, n in sizes.items()}
    leaf = {(g, k): sha(str(g), str(k)) for g, ks in keys.items() for k in ks}
    claimed = {x: sha(d) if int(d[:8], 16) % 5 == 0 else d for x, d in leaf.items()}
    rows = [(g, k, leaf[g, k], claimed[g, k], 1, 2) for g, k in leaf]
    table = spark.createDataFrame(rows, "g string, k long, l string, c string, tree int, at int")
    proofs = merkle.prove_rows(table, key=F.col("k"), group=F.col("g"), leaf=F.col("l"), claimed=F.col("c")).collect()
    groups = sorted(sizes, key=lambda g: (g is not None, g or ""))
    trees = {g: brute_force_tree([leaf[g, k] for k in keys[g]]) for g in groups}
    root, tops = brute_force_tree([trees[g][0] for g in groups])
    expected = []
    for g, top in zip(groups, tops, strict=True):
        subroot, paths = trees[g]
        for k, path in zip(keys[g], paths, strict=True):
            folded = claimed[g, k]
            for before, after in path + top:
                folded = sha(*before, folded, *after)
            proof = sha(*[s for before, after in path + top for s in before + after])
            expected.append((k, leaf[g, k], subroot, root, proof, folded, claimed[g, k] == leaf[g, k]))
    assert sorted(map(tuple, proofs), key=str) == sorted(expected, key=str)


def test_repeated_rows_have_leaves_of_their_own_and_no_rows_no_proofs(spark):
    table = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (1, None, "a")], "k int, v string, g string")
    leaf = merkle.leaf_digest([F.col("k"), F.col("v")])
    args = {"key": F.col("k"), "group": F.col("g"), "leaf": leaf, "claimed": leaf}
    proofs = merkle.prove_rows(table, **args).collect()
    assert sorted(r.leaf for r in proofs) == sorted([sha("1:11:x"), sha("1:11:x"), sha("1:1-")])
    assert all(r.verified for r in proofs) and {r.root for r in proofs} == {sha(*sorted(r.leaf for r in proofs))}
    assert merkle.prove_rows(table.limit(0), **args).count() == 0


def test_drawn_documents_equal_brute_force(spark):
    texts = [f"The é{i % 7} cat-sat ON the mat{i}\x00x" for i in range(200)] + [None, "", "...", "Ab " * 50_000, "Ab"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (0, texts[0], "x")]
    table = spark.createDataFrame(rows, "id long, t string, weight string")
    goal = ["the cat sat", None, "é1 cat"]
    target = spark.createDataFrame([(t,) for t in goal], "text string")
    args = {"key": "id", "text": "t", "target_text": "text", "percent": 30, "min_words": 2, "longest": 2, "buckets": 50, "seed": 7}
    got = resampling.resample(table, target, **args).collect()

    def buckets(text: str | None) -> tuple[list[int], int]:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return [zlib.crc32(g.encode()) % 50 for g in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)

    held = [buckets(t) for _, t, _ in rows]
    s, t = ([sum(b.count(i) for b in bs) for i in range(50)] for bs in ([b for b, _ in held], [buckets(g)[0] for g in goal]))
    gain = [math.floor(1000 * math.log((t[i] + 1) * (sum(s) + 50) / ((s[i] + 1) * (sum(t) + 50)))) for i in range(50)]
    scored = []
    for (key, _, _), (found, words) in zip(rows, held, strict=True):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha(f"7:{'' if key is None else key}")[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((words < 2, -weight - noise, key is not None, key or 0, key, len(found), weight))
    scored.sort()
    drawn = sum(not row[0] for row in scored) * 30 // 100
    expected = [(key, n, w, -score, i + 1 if i < drawn else None) for i, (_, score, _, _, key, n, w) in enumerate(scored)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert resampling.resample(table.limit(0), target, **args).count() == 0


def test_fingerprints_follow_their_paragraphs(spark):
    one, two, three = "The first line of this text", "and a second\tone  with é", "the last"
    long = " ".join(f"w{i}" for i in range(30_000))
    pairs = [
        (f"{one}\n{two}", f"{two}\n{one}"),
        (one, f"{one}\n"),
        (None, ""),
        ("", "word"),
        (long, long + " more"),
        (long, long[: len(long) // 2]),
        (f"{one}\n{two}\n{three}", f"{one}\n{three}"),
    ]
    table = spark.createDataFrame(pairs, "a string, b string").select(
        multiset_hash.fingerprint(F.col("a")).alias("a"), multiset_hash.fingerprint(F.col("b")).alias("b"),
        multiset_hash.fingerprint(F.lit(two)).alias("two"),
    )
    rows = table.select(
        "a", "b", multiset_hash.likeness(F.col("a"), F.col("b")).alias("likeness"),
        multiset_hash.without_paragraphs(F.col("a"), F.col("two")).alias("less"),
        multiset_hash.with_paragraphs(F.col("b"), F.col("two")).alias("more"),
        multiset_hash.as_text(F.col("a")).alias("text"),
    ).collect()
    assert [r.a == r.b for r in rows] == [True, False, True, False, False, False, False]
    assert rows[6].less == rows[6].b and rows[6].more == rows[6].a
    near = [r.likeness for r in rows]
    assert near[:4] == [1, 1, 1, 0] and near[4] > 0.99 and 0.5 < near[5] < 0.85
    assert all(r.text == "".join(f"{lane:08x}" for lane in r.a) for r in rows)
