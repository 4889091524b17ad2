"""Best-fit packing of documents into training sequences of a fixed length.

Documents are cut only if they are longer than a sequence. Packing is
hierarchical: tasks pack their own pieces best-fit, longest first. Full and
nearly full sequences are final. Those with more room go up a tree as items
that stay whole: a task of the next level takes the open sequences of several
tasks and packs them best-fit again, until one group is left.

What goes up stays small however many pieces there are. Within a task no two
open sequences fit together, so at most one is half full or less, and of the
others at most ``FAN_IN`` with the same room can ever be filled at the next
level. The rest are final.

Null texts are empty ones, which hold the end id alone. Keys may be null or
repeated: each row is packed as a document of its own. An empty table gives an
empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.llm.batches import small_steps, texts_of
from textledger.llm.text_encoder import text_encoder
from textledger.session import scratch_path

#: Pieces that a task of the first level packs, and tasks whose open sequences meet in one of the next level.
TASK_PIECES = 100_000
FAN_IN = 8
#: A sequence with no more room than this share of its length is final.
NEARLY_FULL = 1 / 256

_PIECES = "key long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECES}, level int, team long, sequence_id long, offset long, is_open boolean"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
_SCHEMA = pa.schema([(n, _TYPES[t]) for n, t in (c.split() for c in _PLACED.split(", "))])


def document_pieces(
    documents: DataFrame, tokenizer: str, *, key: str, text: str, end_id: int, sequence_length: int
) -> DataFrame:
    """``(key, piece, start, length, ids_crc32)``: each document's token ids in pieces that fit a sequence."""
    size = 4 * sequence_length

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in small_steps(batches, "text"):
            rows = [
                (key, at // size, at // 4, len(part) // 4, zlib.crc32(part))
                for key, ids in zip(batch.column("key").to_pylist(), encoder.encode(texts_of(batch)), strict=True)
                for at in range(0, len(ids) + 4, size)
                for part in [(ids + end)[at : at + size]]
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SCHEMA.types, strict=False)], _SCHEMA.names[:5]
            )

    return documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(cut, _PIECES)


def pack_pieces(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece of ``document_pieces``."""
    spark, root = pieces.sparkSession, scratch_path(pieces.sparkSession, "packing")
    pieces.write.parquet(f"{root}/pieces")
    stored = spark.read.parquet(f"{root}/pieces")

    teams = max(1, -(-stored.count() // TASK_PIECES))
    spread = F.pmod(F.xxhash64("key", "piece", "start", "ids_crc32"), F.lit(teams))
    todo = stored.select(
        "*",
        F.lit(0).alias("level"),
        spread.alias("team"),
        F.lit(None).cast("long").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.lit(True).alias("is_open"),
    )
    level, levels = 0, []
    while True:
        packed = todo.repartition(teams, "team").mapInArrow(_packer(level, sequence_length, teams == 1), _PLACED)
        packed.write.parquet(f"{root}/level={level}")
        done = spark.read.schema(_PLACED).parquet(f"{root}/level={level}")
        levels.append(done.where("not is_open"))
        if teams == 1:
            break
        todo = done.where("is_open").withColumn("team", F.floor(F.col("team") / FAN_IN))
        level, teams = level + 1, -(-teams // FAN_IN)
    placed = levels[0]
    for more in levels[1:]:
        placed = placed.unionByName(more)
    return placed.drop("level", "team", "is_open")


def _packer(level: int, capacity: int, is_last: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        team = rows["team"].to_numpy()
        for one in np.unique(team):
            mine = rows.filter(pa.array(team == one))
            yield from _pack_team(mine, level, int(one), capacity, is_last).to_batches(max_chunksize=50_000)

    return pack


def _pack_team(rows: pa.Table, level: int, team: int, capacity: int, is_last: bool) -> pa.Table:
    """Pack a team's items: single pieces at level 0, open sequences with all their pieces above."""
    length = rows["length"].to_numpy()
    if level:
        held = rows["sequence_id"].to_numpy()
        _, item = np.unique(held, return_inverse=True)
    else:
        item = np.arange(len(length))
    sizes = np.bincount(item, weights=length).astype(np.int64)
    bins, before, filled = best_fit(sizes, capacity)

    is_open = np.zeros(len(filled), dtype=bool)
    if not is_last:
        is_open[_worth_passing_on(filled, capacity)] = True
    put = {
        "level": np.full(len(item), level, np.int32),
        "team": np.full(len(item), team, np.int64),
        "sequence_id": (np.int64(level) << 58) | (np.int64(team) << 28) | bins[item],
        "offset": rows["offset"].to_numpy() + before[item],
        "is_open": is_open[bins[item]],
    }
    return pa.table({n: put.get(n, rows[n]) for n in _SCHEMA.names}).cast(_SCHEMA)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin and what lies before it there, and how full each bin is.

    Items go longest first into the bin with the least room that holds them.
    """
    bins, before, filled = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        bins[item], before[item] = chosen, filled[chosen]
        filled[chosen] += size
        if left := room - size:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, before, np.array(filled, np.int64)


def _worth_passing_on(filled: np.ndarray, capacity: int) -> np.ndarray:
    """Open bins that the next level can use: at most ``FAN_IN`` of each size are ever filled there."""
    candidates = np.flatnonzero(capacity - filled > capacity * NEARLY_FULL)
    by_size = candidates[np.argsort(filled[candidates], kind="stable")]
    ordered = filled[by_size]
    return by_size[np.arange(len(by_size)) - np.searchsorted(ordered, ordered) < FAN_IN]
