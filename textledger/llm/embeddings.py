"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors link if their labels are equal and their cosine reaches the threshold.
Every vector has a home, the cell with the nearest centroid, and is also shown
as a guest in each earlier cell that could hold a partner of it: for unit vectors
``x`` with home ``c`` and ``y`` with home ``d`` at a distance of ``r`` or less,
``y.d - y.c <= r * |d - c|``. A cell's residents are compared with its residents
and guests, so every link is found: between cells in the earlier one, for both ends.

Exact copies are one vector with a count from the start. Cells are cut into
blocks of about ``BLOCK`` vectors, each pair of blocks being one group of work, so
no cell has to fit a task. A block pair returns link counts and a spanning forest
of its links, never the pairs.

Vectors that are null, empty, zero or hold null or non-finite components, and
vectors with a null label, link with nothing, nor do vectors of different length.
Rows with a null key take part but never name a group. Centroids are fitted on at
most ``SAMPLE`` vectors; they decide how the work is dealt out, not what links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.llm.components import connected_components
from textledger.llm.storage import stored

SAMPLE = 8_192
BLOCK = 1_500
_SLACK = 1e-6

_CELLS = "node long, label long, size int, n long, vector array<double>, cell int, is_home boolean"
_LINKS = "node long, other long, n long"


def near_duplicates(embeddings: DataFrame, *, key: str, vector: str, label: str, threshold: float) -> DataFrame:
    """``(key, n_links, component, kept)`` per row.

    ``n_links`` counts the other rows linked directly, ``component`` is the smallest key reachable by links, and one row
    of each component is kept, that with this key.
    """
    rows = embeddings.select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    distinct = (
        rows.where(usable)
        .groupBy("label", "vector")
        .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct = stored(distinct, "distinct-vectors")

    links = stored(_compare(_into_cells(distinct, threshold), threshold), "links")
    counts = links.where("other is null").groupBy("node").agg(F.sum("n").alias("links"))
    groups = connected_components(links.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (
        distinct.join(groups, "node", "left")
        .join(counts, "node", "left")
        .select("label", "vector", "first", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    )
    named = stored(named, "grouped-vectors")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    found = named.join(smallest, "component").select("label", "vector", "n_links", "smallest")
    return rows.join(found, ["label", "vector"], "left").select(
        "key",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "key").alias("component"),
        F.coalesce(F.col("key") == F.coalesce("smallest", "key"), F.lit(False)).alias("kept"),
    )


def fit_centroids(vectors: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of spherical k-means; starts from vectors spread over the sample."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        home = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of length 1 for each vector of an Arrow column of equally long ones, without a Python object per component."""
    values = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    # Scaling first keeps the squares of very large or small components in range.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _into_cells(distinct: DataFrame, threshold: float) -> DataFrame:
    """Every vector at home and as a guest, with its home or guest cell."""
    usual = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    centroids = np.zeros((0, 0))
    if usual:
        sample = distinct.where(F.size("vector") == usual["size"]).orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector")
        vectors = _unit(pa.array([r[0] for r in sample.collect()]))
        # Comparing grows with vectors per cell, assigning with cells: the square root balances them.
        centroids = fit_centroids(vectors, min(len(vectors) // 4 + 1, 1 + int(usual["count"] ** 0.5 / 8)))
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    reach = (2 - 2 * threshold) ** 0.5

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in set(batch.column("size").to_pylist()):
                part = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                if size == centroids.shape[1]:
                    near = _unit(part.column("vector")) @ centroids.T
                    home = np.argmax(near, axis=1)
                    short = near[np.arange(len(near)), home][:, None] - near
                    earlier = np.arange(len(centroids)) <= home[:, None]
                    row, cell = np.nonzero(earlier & (short <= reach * apart[home] + _SLACK))
                else:
                    row, cell, home = np.arange(part.num_rows), np.full(part.num_rows, -1), np.full(part.num_rows, -1)
                shown = part.take(pa.array(row))
                extra = [pa.array(cell, pa.int32()), pa.array(home[row] == cell, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*shown.columns, *extra], [*shown.schema.names, "cell", "is_home"])

    return distinct.select("node", "label", F.size("vector").alias("size"), "n", "vector").mapInArrow(assign, _CELLS)


def _compare(shown: DataFrame, threshold: float) -> DataFrame:
    """Link counts (``other`` null) and edges that connect all linked vectors."""
    shown = stored(shown, "cells")
    place = ["label", "size", "cell"]
    blocks = shown.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = shown.join(stored(blocks, "blocks"), place).withColumn("own", own)
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.where("is_home").select("*", F.lit(True).alias("is_left"), F.col("own").alias("i"), every.alias("j"))
    right = dealt.select("*", F.lit(False).alias("is_left"), every.alias("i"), F.col("own").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        is_left = table["is_left"].to_numpy()
        sides = [table.filter(pa.array(side)) for side in (is_left, ~is_left)]
        if not sides[0].num_rows or not sides[1].num_rows:
            return _LINKS_ARROW.empty_table()
        a, b = (_unit(s["vector"]) for s in sides)
        nodes, others = (s["node"].to_numpy() for s in sides)
        linked = (a @ b.T >= threshold) & (nodes[:, None] != others[None])
        # Residents meet each other from both sides, guests only here.
        of_rows, is_guest = linked @ sides[1]["n"].to_numpy(), ~sides[1]["is_home"].to_numpy()
        counts = np.concatenate([of_rows, (sides[0]["n"].to_numpy() @ linked) * is_guest])
        some = np.flatnonzero(counts)
        ends = _forest(linked, nodes, others)
        return pa.table(
            {
                "node": np.concatenate([np.concatenate([nodes, others])[some], ends[:, 0]]),
                "other": pa.array(np.concatenate([np.zeros(len(some), np.int64), ends[:, 1]]), mask=np.arange(len(some) + len(ends)) < len(some)),
                "n": np.concatenate([counts[some], np.zeros(len(ends), np.int64)]),
            },
            _LINKS_ARROW,
        )

    return left.unionByName(right).groupBy(*place, "i", "j").applyInArrow(compare, _LINKS)


_LINKS_ARROW = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("n", pa.int64())])


def _forest(linked: np.ndarray, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Edges that join every group of linked rows and columns to one of its rows; each cell is looked at twice at most."""
    edges, new_row, new_column = [], linked.any(axis=1), np.ones(len(others), bool)
    for start in np.flatnonzero(new_row):
        if not new_row[start]:
            continue
        rows = np.array([start])
        new_row[start] = False
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(axis=0) & new_column)
            new_column[columns] = False
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & new_row)
            new_row[rows] = False
            edges += [(nodes[start], n) for n in (*others[columns], *nodes[rows])]
    return np.array(edges, np.int64).reshape(-1, 2)
