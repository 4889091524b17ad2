"""Near duplicates of texts and embeddings, and connected components, against brute force."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from textledger.llm import embeddings, simhash
from textledger.llm.components import connected_components


def groups_of(nodes, links) -> dict:
    """Smallest node reachable from each node."""
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 100)] + [(5000, 4000 + i) for i in range(50)]
    odd = [(7000, 7000), (8001, 8000), (8000, 8001), (None, 5), (9, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()}
    links = [*chain, *star, (8001, 8000)]
    assert got == groups_of({n for link in links for n in link}, links)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_pair_of_positions(radius):
    masks, pick = simhash.covering_masks(radius), random.Random(radius)
    for _ in range(2000):
        flips = sum(1 << b for b in pick.sample(range(64), radius))
        assert any(mask & flips == 0 for mask in masks)


@pytest.mark.parametrize("radius", [1, 2])
def test_links_connect_all_fingerprints_within_the_radius(spark, radius):
    pick = random.Random(4)
    prints = {pick.getrandbits(64) for _ in range(200)}
    # A crowd around one fingerprint fills buckets beyond the size that is compared pair by pair.
    centre = pick.getrandbits(64)
    prints |= {centre ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5))) for _ in range(400)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = [(r.a, r.b) for r in simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), radius).collect()]
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius
    assert all(near(a, b) for a, b in links)
    assert groups_of(signed, links) == groups_of(signed, [(a, b) for a in signed for b in signed if a < b and near(a, b)])


def test_fingerprints_and_groups_of_texts(spark):
    long = " ".join(f"w{i}" for i in range(500))
    texts = [None, "", " \n ", "One", "one", "A b C d", "a b c d", long, long + " end", "É b c", "é b c"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, long), (None, long)]
    table = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "1 AS print", "'x' AS component")
    got = simhash.near_duplicates(table, key="id", text="text", shingle=3, radius=2).collect()
    assert len(got) == len(rows)
    found = {r.key: (r.fingerprint, r.component) for r in got}

    def expected(text: str | None) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(run), 42) for run in runs]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    assert {k: v[0] for k, v in found.items() if k is not None} == {i: expected(t) for i, t in enumerate(texts)}
    assert [found[i][1] for i in (0, 1, 2, 3, 4, 5, 6, 7, 9, 10)] == [0, 0, 0, 3, 3, 5, 5, 7, 9, 10] and found[None][1] == 7
    assert simhash.near_duplicates(table.limit(0), key="id", text="text", shingle=3, radius=2).count() == 0


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(12, 8))
    vectors = [(centres[i % 12] + pick.normal(size=8) * 0.12).tolist() for i in range(600)]
    rows = [(i, v, i % 3 % 2) for i, v in enumerate(vectors)] + [(600 + i, vectors[0], 0) for i in range(30)]
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0], vectors[0]]
    rows += [(700 + i, v, None if i == 8 else 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "id long, v array<double>, label int").selectExpr("*", "1 AS n", "2 AS vector")
    got = {r.key: r for r in embeddings.near_duplicates(table, key="id", vector="v", label="label", threshold=0.98).collect()}

    usable = {i: (label, np.array(v) / np.linalg.norm(v)) for i, v, label in rows[:630] + [(706, [1.0, 2.0], 0), (707, [2.0, 4.0], 0)]}
    links = [
        (a, b) for a, (la, va) in usable.items() for b, (lb, vb) in usable.items()
        if a < b and la == lb and len(va) == len(vb) and va @ vb >= 0.98
    ]
    component = groups_of([r[0] for r in rows], links)
    assert {i: r.component for i, r in got.items()} == component
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in component}
    assert all(r.kept == (i == r.component) for i, r in got.items())
    assert embeddings.near_duplicates(table.limit(0), key="id", vector="v", label="label", threshold=0.98).count() == 0


def test_unit_vectors_of_parts_of_an_arrow_column():
    column = pa.array([[9.0, 9.0], [3.0, -4.0], [0.0, 1e300], [5e-324, 0.0]], pa.list_(pa.float64()))
    expected = [[0.6, -0.8], [0.0, 1.0], [1.0, 0.0]]
    for part in (column[1:], column.filter(pa.array([False, True, True, True])), pa.chunked_array([column[1:2], column[2:]])):
        assert np.allclose(embeddings._unit(part), expected, rtol=1e-15)
