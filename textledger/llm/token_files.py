"""Token ids of a corpus in compact binary files, in ascending document order.

``write_token_files`` encodes every text once, counts all ids, derives one
Huffman code for the whole corpus and writes files of independent blocks.
``read_token_files`` reads blocks in parallel and returns each document's ids
with its place in the corpus-wide sequence of ids.

A folder holds ``tokens-NNNNNN.bin`` files, their order being document order,
``codebook.bin`` (one byte per id: the length of its code) and ``blocks``, a
Parquet table with the place, documents and ids of every block. A block is its
document keys (int64), ids per document (int64), checkpoints (uint64) and the
bit stream, all little-endian but the stream.

Keys must be 64-bit integers; a null key sorts first and comes back as null.
Null texts are empty ones: they hold the end id only. Equal keys stand side by
side in any order. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textledger.llm.batches import small_steps, texts_of
from textledger.llm.huffman import CHECKPOINT, MAX_BITS, Codebook, code_lengths
from textledger.llm.storage import filesystem, write_file
from textledger.llm.text_encoder import text_encoder
from textledger.session import scratch_path

#: Ids in a file and in a block. A block holds whole documents, so a longer document has a longer block.
FILE_IDS = 24_000_000
BLOCK_IDS = 1_000_000
#: Blocks that a task reads on average.
TASK_BLOCKS = 8
_NO_KEY = np.iinfo(np.int64).min
_ENCODED = "key long, n long, ids binary, counts binary"
_BLOCKS = "file int, block int, offset long, bytes long, n_docs long, n_ids long"


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, *, key: str, text: str, end_id: int) -> None:
    """Encode ``documents[text]`` with a tokenizer file, end each document with ``end_id`` and write ``folder``."""
    spark = documents.sparkSession
    encoded = scratch_path(spark, "token-ids")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        total = np.zeros(0, dtype=np.int64)
        for batch in small_steps(batches, "text"):
            ids = [i + end for i in encoder.encode(texts_of(batch))]
            total = _added(total, np.bincount(np.frombuffer(b"".join(ids), "<u4")))
            packed = [_pack(i) for i in ids]
            sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), sizes, pa.array(packed, pa.binary()), pa.nulls(len(ids), pa.binary())], _names(_ENCODED)
            )
        # A task's last row holds no document but how often each id occurred.
        last = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total.tobytes()])]
        yield pa.RecordBatch.from_arrays(last, _names(_ENCODED))

    documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, _ENCODED
    ).write.option("compression", "none").parquet(encoded)
    rows = spark.read.schema(_ENCODED).parquet(encoded)
    ids = rows.where("counts IS NULL").drop("counts")

    counts = _id_counts(rows.where("counts IS NOT NULL").select("counts"))
    lengths = code_lengths(counts, min(MAX_BITS, max(16, int(len(counts)).bit_length() + 1)))
    write_file(f"{folder}/codebook.bin", [lengths.tobytes()])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, file, blocks, offset = _codebook(folder), TaskContext.get().partitionId(), [], 0

        def parts() -> Iterator[bytes]:
            nonlocal offset
            for keys, sizes, run in _whole_documents(batches):
                stream, checkpoints = book.encode(run)
                part = keys.tobytes() + sizes.tobytes() + checkpoints.astype("<u8").tobytes() + stream
                blocks.append((file, len(blocks), offset, len(part), len(keys), len(run)))
                offset += len(part)
                yield part

        whole = parts()
        first = next(whole, None)
        if first is not None:
            write_file(_file(folder, file), (p for start in ([first], whole) for p in start))
        columns = list(zip(*blocks, strict=True)) or [[]] * 6
        types = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _names(_BLOCKS))

    files = max(1, -(-int(counts.sum()) // FILE_IDS))
    ids.repartitionByRange(files, "key").sortWithinPartitions("key").mapInArrow(write, _BLOCKS).write.parquet(
        f"{folder}/blocks"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(key, start, ids)`` per document: ``start`` counts the ids of all documents before it.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # Two levels keep the one window over everything at a row per file.
    within = F.sum("n_ids").over(Window.partitionBy("file").orderBy("block")) - F.col("n_ids")
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("file_ids"))
    before = files.select("file", (F.sum("file_ids").over(Window.orderBy("file")) - F.col("file_ids")).alias("before"))
    placed = blocks.withColumn("within", within).join(before, "file").withColumn("start", F.col("before") + F.col("within"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = _codebook(folder)
        for batch in batches:
            for row in batch.to_pylist():
                yield _read_block(book, _file(folder, row["file"]), row)

    columns = placed.select("file", "offset", "bytes", "n_docs", "n_ids", "start")
    return columns.repartition(-(-blocks.count() // TASK_BLOCKS) or 1, "file", "offset").mapInArrow(read, "key long, start long, ids binary")


def _read_block(book: Codebook, path: str, row: dict) -> pa.RecordBatch:
    store, name = filesystem(path)
    with store.open_input_file(name) as file:
        data = file.read_at(row["bytes"], row["offset"])
    docs, points = row["n_docs"], -(-row["n_ids"] // CHECKPOINT)
    keys, sizes = np.frombuffer(data, "<i8", docs), np.frombuffer(data, "<i8", docs, 8 * docs)
    checkpoints = np.frombuffer(data, "<u8", points, 16 * docs)
    ids = book.decode(data[16 * docs + 8 * points :], checkpoints, row["n_ids"]).astype("<u4").tobytes()
    ends = np.cumsum(sizes)
    values = [ids[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, mask=keys == _NO_KEY), pa.array(row["start"] + ends - sizes), pa.array(values, pa.binary())],
        ["key", "start", "ids"],
    )


def _id_counts(parts: DataFrame) -> np.ndarray:
    """How often each id occurs, from the counts of all tasks; the result is as long as the vocabulary."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in batch.column("counts").to_pylist():
                total = _added(total, np.frombuffer(part, np.int64))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    rows = parts.mapInArrow(add, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in rows), default=0) + 1, dtype=np.int64)
    for at, n in rows:
        counts[at] = n
    return counts


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two counts of different lengths."""
    a, b = sorted((a, b), key=len)
    total = b.astype(np.int64)
    total[: len(a)] += a
    return total


def _whole_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, sizes and ids of runs of documents with about ``BLOCK_IDS`` ids."""
    keys, runs, held = [], [], 0
    for batch in batches:
        for key, n, packed in zip(*(batch.column(c).to_pylist() for c in ("key", "n", "ids")), strict=True):
            keys.append(_NO_KEY if key is None else key)
            runs.append(_unpack(packed, n))
            held += n
            if held >= BLOCK_IDS:
                yield np.array(keys, "<i8"), np.array([len(r) for r in runs], "<i8"), np.concatenate(runs)
                keys, runs, held = [], [], 0
    if keys:
        yield np.array(keys, "<i8"), np.array([len(r) for r in runs], "<i8"), np.concatenate(runs)


def _pack(ids: bytes) -> bytes:
    """The width of an id, two bytes where all ids fit and else four, then the compressed ids."""
    wide = np.frombuffer(ids, "<u4")
    width = 2 if wide.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + pa.compress(wide.astype(f"<u{width}").tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    width = packed[0]
    data = pa.decompress(packed[1:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.frombuffer(data, f"<u{width}").astype(np.uint32)


def _file(folder: str, number: int) -> str:
    return f"{folder}/tokens-{number:06d}.bin"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


@lru_cache(maxsize=2)
def _codebook(folder: str) -> Codebook:
    store, name = filesystem(f"{folder}/codebook.bin")
    with store.open_input_file(name) as file:
        return Codebook.of(np.frombuffer(file.read(), np.uint8))
