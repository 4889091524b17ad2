"""A Merkle manifest of a dataset: one root for all rows, and for each row a proof that it is among them.

Rows become leaves. Each group of rows (say, a language) has a tree of its own,
whose leaves ascend by key: every ``FANOUT`` consecutive nodes become one, until
one is left. The roots of the groups are the leaves of a last tree, whose root
stands for the whole dataset. A row's proof is the siblings on its way up.

No task holds a whole tree. Trees are cut into superblocks of ``BLOCK``
consecutive nodes, and a first pass reduces each superblock to one node, level
by level. On the way back, the nodes of a superblock are cogrouped with the
siblings that lie outside it; one function then reduces the superblock again,
joins inner and outer siblings to proofs, and folds each row's digest with them.

Nulls: a null value has its own mark in a leaf, a null group sorts first, and so
does a null key. Rows with equal keys stand side by side, ordered by digest; a
repeated row is a leaf of its own. A text is digested whole, however long. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textledger.llm.storage import stored
from textledger.operators.ranking import with_position

FANOUT = 8
BLOCK_LEVELS = 4
#: Nodes that a task holds at once.
BLOCK = FANOUT**BLOCK_LEVELS
_NODE = "tree long, at long, size long, digest string"
#: Siblings left and right of a node and of each of its ancestors, from the bottom up.
_PATH = "tree long, at long, before array<string>, after array<string>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes so that no two rows share an encoding."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def prove_rows(rows: DataFrame, *, key: Column, group: Column, leaf: Column, claimed: Column) -> DataFrame:
    """The manifest of ``rows``, and whether each row's ``claimed`` digest leads to its root.

    ``leaf`` is the digest that goes into the tree; ``claimed`` is that of the copy to be checked. Returns ``key``,
    ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (digest of all siblings on the way up),
    ``folded_root`` (where ``claimed`` leads) and ``verified``.
    """
    leaves = stored(rows.select(group.alias("group"), key.alias("key"), leaf.alias("leaf"), claimed.alias("claimed")), "leaves")
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first()]
    placed = stored(with_position(leaves, order, "place"), "placed-leaves")
    groups = placed.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    # A stored table tells the planner its size: few groups are broadcast.
    groups = stored(groups, "groups")
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "size", F.col("leaf").alias("digest"), "claimed", "key"
    )

    levels = _reduced(nodes)
    subroots = levels[-1].select(F.col("tree").alias("group_tree"), "digest")
    ordered = with_position(subroots, [F.col("group_tree").asc()], "at")
    top = ordered.select(F.lit(0).cast("long").alias("tree"), "at", F.lit(groups.count()).alias("size"), "digest", "group_tree")
    top_levels = _reduced(stored(top, "subroots"))
    last = top_levels[-1].head()
    root = F.lit(last["digest"] if last else None).cast("string")

    paths = top_levels[-1].select("tree", "at", *[F.array().cast("array<string>").alias(c) for c in ("before", "after")])
    for level in reversed(top_levels[:-1]):
        paths = _cogrouped(level, paths, _paths_of_block, _PATH)
    # The paths of the groups' roots continue those of the groups' nodes.
    paths = top_levels[0].select("group_tree", "at", "digest").join(paths.drop("tree"), "at")
    paths = paths.select(F.col("group_tree").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after")
    for level in reversed(levels[1:-1]):
        paths = stored(_cogrouped(level, paths, _paths_of_block, _PATH), "paths")

    # Keys travel as text: pandas would turn integers with a null into floating-point numbers.
    texts = nodes.withColumn("key", F.col("key").cast("string"))
    proofs = _cogrouped(texts, paths, _proofs_of_block, "tree long, key string, leaf string, proof_sha256 string, folded_root string")
    return proofs.join(subroots.withColumnRenamed("group_tree", "tree"), "tree").select(
        F.col("key").cast(leaves.schema["key"].dataType).alias("key"),
        "leaf",
        F.col("digest").alias("subroot"),
        root.alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def _reduced(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, their superblocks' nodes, those nodes' superblocks' and so on, until each tree is one node."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        blocks = levels[-1].select("tree", _block(), "at", "size", "digest").groupBy("tree", "block")
        levels.append(stored(blocks.applyInPandas(_node_of_block, _NODE), "nodes"))
    return levels


def _block() -> Column:
    return F.expr(f"at div {BLOCK}").alias("block")


def _cogrouped(nodes: DataFrame, paths: DataFrame, function, schema: str) -> DataFrame:
    """``function`` on the nodes of each superblock and the path of the superblock's own node."""
    inner = nodes.select("*", _block()).groupBy("tree", "block")
    return inner.cogroup(paths.groupBy("tree", F.col("at").alias("block"))).applyInPandas(function, schema)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """A superblock's nodes, level by level up to its one node; ``size`` counts all nodes of the tree."""
    levels = [digests]
    # A tree of several superblocks goes on above them, so each of them has all levels, also a short last one.
    while len(levels) <= BLOCK_LEVELS if size > BLOCK else len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([_digest("".join(row[i : i + FANOUT])) for i in range(0, len(row), FANOUT)])
    return levels


def _node_of_block(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    first = nodes.iloc[0]
    digest = _levels(nodes["digest"].tolist(), first["size"])[-1][0]
    row = (first["tree"], first["block"], -(-first["size"] // BLOCK), digest)
    return pd.DataFrame([row], columns=["tree", "at", "size", "digest"])


def _siblings(nodes: pd.DataFrame, outer: pd.DataFrame) -> Iterator[list[tuple[str, str]]]:
    """For each node of a superblock, in order: the siblings before and after it, and those of its ancestors."""
    paths = [list(zip(outer["before"].iloc[0], outer["after"].iloc[0], strict=True))]
    for row in reversed(_levels(nodes["digest"].tolist(), nodes["size"].iloc[0])[:-1]):
        runs = [i - i % FANOUT for i in range(len(row))]
        paths = [
            [("".join(row[run:i]), "".join(row[i + 1 : run + FANOUT])), *paths[i // FANOUT]] for i, run in enumerate(runs)
        ]
    return iter(paths)


def _paths_of_block(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    paths = list(_siblings(nodes, outer))
    sides = {side: [[pair[i] for pair in path] for path in paths] for i, side in enumerate(("before", "after"))}
    return nodes[["tree", "at"]].assign(**sides)


def _proofs_of_block(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    leaves = leaves.sort_values("at")
    proofs, folded = [], []
    for claimed, path in zip(leaves["claimed"], _siblings(leaves, outer), strict=True):
        proofs.append(_digest("".join([side for pair in path for side in pair])))
        for before, after in path:
            claimed = _digest(before + claimed + after)
        folded.append(claimed)
    return leaves[["tree", "key"]].assign(leaf=leaves["digest"], proof_sha256=proofs, folded_root=folded)
