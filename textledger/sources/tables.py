"""Parquet line tables and the delivery manifest.

The raw inputs are line tables ``(path string, line_no bigint, line string)``:
one row per line of a delivered file, exactly as read. Re-read lines may appear
twice; rows with the same ``(path, line_no)`` are identical copies, so a
distinct over all three columns keeps one of each. That distinct is a hash
aggregate on the key columns only (no aggregate buffer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textledger.session import scratch_path, shuffle_partitions

LINE_COLUMNS = ("path", "line_no", "line")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return base_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a line table, keeping only its three line columns."""
    return read_table(spark, base_dir, name).select(*LINE_COLUMNS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)``; repeated copies of a line count once.

    The shuffle is keyed by ``(path, line_no)``, so a large file is spread over
    every task, and the distinct runs entirely after it: copies are rare, so
    a map-side pre-aggregation would hash every line for almost no reduction.
    """
    partitions = shuffle_partitions(lines.sparkSession)
    return lines.select(*LINE_COLUMNS).repartition(partitions, "path", "line_no").distinct()


def drop_copies(rows: DataFrame) -> DataFrame:
    """Distinct rows of a table keyed by ``(path, line_no)``, deduplicated after one shuffle on that key."""
    return rows.repartition("path", "line_no").distinct()


def kept_table(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there.

    For results that several later steps use: a lost executor costs no recomputation, and the planner knows the size.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
