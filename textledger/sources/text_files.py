"""Text files in and out, with line order kept as data.

Reading: ``spark.read.text`` splits large files into many tasks and loses the
order of lines. Each row is therefore tagged in the one scan with its file, the
start offset of its split (``_metadata.file_block_start``) and
``monotonically_increasing_id()``, which counts rows consecutively within a
task. Split offset plus distance from the split's first row rises in file order
without repeats, as every line takes a byte at least; numbering these values per
file by chunks gives positions. No window ever covers a whole file.

Writing: ordered output is range-sorted in parallel, materialised in the
shared checkpoint folder, and only then funnelled through one task when a
single file is required, so that task merely streams rows in order. Writers
refuse an existing output folder before anything is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textledger.operators.sequence import chunked_lines, dense_line_index
from textledger.session import ensure_checkpoint_dir, require_exchange_reuse, shuffle_partitions
from textledger.sources.task_files import write_file

_BLOCK = "__block"
_ROW = "__row"

FILE_KEY = "file_key"
PATHS_FOLDER = "_paths"


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, line_no, line)`` for every line of every file under ``folder``.

    ``line_no`` is the 0-based position of the line in its file; ``path`` is
    the file's location as Spark reports it.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(folder)
    return _with_line_numbers(raw, F.col("_metadata.file_path"))


def _with_line_numbers(raw: DataFrame, path: Column) -> DataFrame:
    require_exchange_reuse(raw.sparkSession)
    tagged = raw.select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias(_BLOCK),
        F.monotonically_increasing_id().alias(_ROW),
        F.col("value").alias("line"),
    )
    first_row = F.min(_ROW).over(Window.partitionBy("path", _BLOCK))
    # A split that doesn't start its file leaves the line at its first byte to the split before.
    start = F.col(_BLOCK) + F.when(F.col(_BLOCK) > 0, 1).otherwise(0)
    placed = tagged.select("path", (start + F.col(_ROW) - first_row).alias("line_no"), "line")
    return dense_line_index(chunked_lines(placed)).select("path", F.col("idx").cast("long").alias("line_no"), "line")


def read_ordered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Alias of :func:`read_text_folder`: lines with their file and 0-based position."""
    return read_text_folder(spark, folder)


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system (local, HDFS, object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


@contextmanager
def move_together(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new hidden folder whose subfolders move into ``folder`` when the block ends without an error.

    If one can't move, those already moved go back to the hidden folder.
    """
    staging = f"{folder}/.staging-{uuid.uuid4().hex}"
    yield staging
    source, fs = _hadoop_path(spark, staging)
    moves = [(s.getPath(), _hadoop_path(spark, f"{folder}/{s.getPath().getName()}")[0]) for s in fs.listStatus(source)]
    moved = []
    for here, there in moves:
        # Moving onto an existing folder would put this one inside it.
        if fs.exists(there) or not fs.rename(here, there):
            for old, new in moved:
                fs.rename(new, old)
            raise FileExistsError(f"could not publish {there}")
        moved.append((here, there))
    fs.delete(source, False)


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise before any work when an output location already exists."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def write_ordered_lines(
    spark: SparkSession,
    lines: DataFrame,
    path: str,
    order: str = "pos",
    single_file: bool = True,
    already_ordered: bool = False,
) -> None:
    """Write the ``line`` column as text in ``order``.

    With ``single_file`` the result is one part file; otherwise ordered part
    files (part 0 holds the first lines). Fails if ``path`` exists.
    ``already_ordered`` says that the partitions and their rows are in
    ``order``, as :func:`textledger.operators.ranking.with_position` leaves
    them; they are then written as they are, without another shuffle.
    """
    refuse_existing(spark, path)
    ordered = lines.select(order, "line")
    if not already_ordered:
        ordered = ordered.orderBy(order)
    if single_file:
        ensure_checkpoint_dir(spark)
        # Sort in parallel, keep the sorted partitions in the shared checkpoint
        # folder, then let one task concatenate them in partition order.
        ordered = ordered.checkpoint(eager=True).coalesce(1)
    ordered.select("line").write.mode("errorifexists").text(path)


def write_tab_text(
    spark: SparkSession, df: DataFrame, path: str, cols: list[str], order: str = "pos", single_file: bool = True
) -> None:
    """Write ``col1<TAB>col2...`` lines in ``order`` (count-first word lines put the count first)."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]).alias("line")
    write_ordered_lines(spark, df.select(order, line), path, order, single_file)


def write_tuple_text(
    spark: SparkSession, df: DataFrame, path: str, cols: list[str], order: str = "pos", single_file: bool = True
) -> None:
    """Write ``(col1,col2,...)`` lines in ``order``."""
    inner = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    line = F.concat(F.lit("("), inner, F.lit(")")).alias("line")
    write_ordered_lines(spark, df.select(order, line), path, order, single_file)


def write_value_text(spark: SparkSession, df: DataFrame, path: str, col: str) -> None:
    """Write the bare values of ``col`` of an at-most-one-row result as one text file."""
    write_line(spark, df.select(F.col(col).cast("string").alias("line")), path)


def write_line(spark: SparkSession, line: DataFrame, path: str) -> None:
    """Write a result of at most one row as a one-line text file (empty file if no row)."""
    refuse_existing(spark, path)
    line.select("line").coalesce(1).write.mode("errorifexists").text(path)


def _file_key(path: Column) -> Column:
    """Folder-safe name for a path: ``f`` plus its SHA-256 in hex."""
    return F.concat(F.lit("f"), F.sha2(path, 256))


def _write_files(folder: str):
    """A task that writes rows ``(file_key, line)``, sorted by key, as one text file per key and returns the number of files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1].to_pylist()))
        files = 0
        for key, lines in groupby(rows, key=itemgetter(0)):
            # A folder for each first two digits of the hash: folders are listed in parallel.
            parts = iter(lambda: "".join(f"{line or ''}\n" for _, line in islice(lines, 10_000)).encode(), b"")
            write_file(f"{folder}/{key[1:3]}/{key}.txt", parts)
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write


def write_text_per_path(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Write each path's distinct lines, in ``line_no`` order, as one UTF-8 text file.

    Files land in ``folder/<two digits>/<key>.txt``; the key-to-path map is kept in
    ``folder/_paths`` (ignored by text readers). Fails before writing if any
    line holds a line break, since it would come back as two lines.

    Spark's text writer makes a folder for every key and sets the rights of every
    file with a process of its own, which takes far longer than writing a small file.
    """
    refuse_existing(spark, folder)
    # Tasks that write files import this library.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    broken = lines.filter(F.col("line").rlike("[\\r\\n]")).limit(1).count()
    if broken:
        raise ValueError("a line holds a line break and cannot be written as one text line")
    key = _file_key(F.col("path")).alias(FILE_KEY)
    lines.select("path").distinct().select(key, "path").write.mode("errorifexists").parquet(folder + "/" + PATHS_FOLDER)
    per_path = lines.where(F.col("path").isNotNull()).select("path", "line_no", "line").repartition(shuffle_partitions(spark), "path").distinct()
    ordered = per_path.select(key, "line_no", "line").sortWithinPartitions(FILE_KEY, "line_no").select(FILE_KEY, "line")
    ordered.mapInArrow(_write_files(folder), "files long").agg(F.sum("files")).collect()


def read_text_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by :func:`write_text_per_path`: ``(path, idx, line)``."""
    raw = spark.read.option("recursiveFileLookup", "true").text(folder)
    numbered = _with_line_numbers(raw, F.substring_index("_metadata.file_name", ".", 1))
    paths = spark.read.parquet(folder + "/" + PATHS_FOLDER)
    joined = numbered.withColumnRenamed("path", FILE_KEY).join(paths, FILE_KEY)
    return joined.select("path", F.col("line_no").alias("idx"), "line")


# Reference SQL (DuckDB): what reading back the per-path files must give.
TEXT_FILE_ROUND_TRIP_SQL = """
SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS idx, line
FROM (SELECT DISTINCT path, line_no, line FROM text_lines)
"""
