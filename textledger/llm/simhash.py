"""Near-duplicate texts by SimHash, with covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. Texts link if their fingerprints differ in ``radius`` bits or
fewer, and groups are the connected components of these links.

Covering masks: every bit position gets a non-zero vector of ``radius + 1`` bits,
and every non-zero vector ``v`` gives a table whose mask keeps the positions with
an odd inner product with ``v``. For any ``radius`` positions some ``v`` has an
even product with all of them. So two fingerprints within the radius agree under
at least one mask: no link is missed, and no candidate outside the tables needs
a look.

Distinct fingerprints alone enter the tables, so copies cost nothing. Buckets of
up to ``BUCKET`` fingerprints are compared pair by pair. In larger ones, where
that would grow with the square, fingerprints meet at the points between them:
each is sent to all points within half the radius (rounded up) among the bits
the mask leaves free. Those at a point are linked to the smallest one that is
within half the radius rounded down. All such links are within the radius, and a
point is reached by few fingerprints, as these are distinct.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.llm.batches import small_steps, texts_of
from textledger.llm.components import connected_components
from textledger.llm.storage import stored

BITS = 64
BUCKET = 32
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of one text; a text without words has fingerprint zero."""
    # On bytes, lower() and split() know ASCII letters and ASCII white space only.
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def covering_masks(radius: int) -> list[int]:
    """Masks under one of which any two fingerprints within ``radius`` bits agree."""
    vectors = range(1, 1 << (radius + 1))
    of_bit = [1 + bit % len(vectors) for bit in range(BITS)]
    return [sum(1 << bit for bit in range(BITS) if (of_bit[bit] & v).bit_count() % 2) for v in vectors]


def near_duplicates(documents: DataFrame, *, key: str, text: str, shingle: int, radius: int) -> DataFrame:
    """``(key, fingerprint, component)`` per row; ``component`` is the smallest key of the row's group.

    ``fingerprint`` has 16 hexadecimal digits. Null texts count as empty ones. Rows with a null key take part, but a
    group is named by its smallest key that isn't null. Repeated keys give repeated rows.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_steps(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in texts_of(batch)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints)], ["key", "print"])

    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = stored(texts.mapInArrow(hashed, "key long, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("key").alias("first")), "distinct-fingerprints")
    links = near_links(prints.select("print"), radius)
    groups = connected_components(links).withColumnRenamed("node", "print")
    # Components are named by a fingerprint; their documents' smallest key takes its place.
    named = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    by_print = named.join(smallest, "component").select("print", "smallest")
    return rows.join(by_print, "print").select(
        "key", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("smallest").alias("component")
    )


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` of each other, and no others.

    Fingerprints in large buckets are linked through the smallest one that shares a point with them, so not every pair
    appears, but every pair is connected by links.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks(radius)]
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).cast("long").alias("m")) for i, m in enumerate(signed)])
    entries = (
        prints.select("print", F.explode(tables).alias("e"))
        .select("print", F.col("e.t").alias("t"), F.col("e.m").alias("m"), F.col("print").bitwiseAND(F.col("e.m")).alias("bucket"))
    )
    sizes = entries.groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(entries.join(sizes, ["t", "bucket"]), "buckets")

    small = shared.where(F.col("n") <= BUCKET).groupBy("t", "bucket").agg(F.sort_array(F.collect_list("print")).alias("all"))
    pairs = (
        small.select("all", F.posexplode("all").alias("i", "a"))
        .select("a", F.explode(F.slice("all", F.col("i") + 2, BUCKET)).alias("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    )
    return pairs.unionByName(_links_by_midpoints(shared.where(F.col("n") > BUCKET), radius)).distinct()


def _links_by_midpoints(crowded: DataFrame, radius: int) -> DataFrame:
    """Links within large buckets; two fingerprints within the radius always meet at a point between them."""
    flips = [sum(1 << b for b in some) for k in range((radius + 1) // 2 + 1) for some in combinations(range(BITS), k)]
    signed = F.array(*[F.lit(f - (1 << BITS) if f >> (BITS - 1) else f).cast("long") for f in flips])
    points = crowded.select(
        "t", "m", "print", F.explode(F.filter(signed, lambda f: f.bitwiseAND(F.col("m")) == 0)).alias("flip")
    ).select(
        "t",
        "print",
        F.col("print").bitwiseXOR(F.col("flip")).alias("point"),
        F.when(F.bit_count("flip") <= radius // 2, F.col("print")).alias("near"),
    )
    hubs = points.groupBy("t", "point").agg(F.min("near").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return points.join(hubs, ["t", "point"]).where("print != b").select(F.col("print").alias("a"), "b")
