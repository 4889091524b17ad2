"""Binary files in a shared folder, written and read inside Spark tasks.

Spark's own sources neither write raw binary files nor read byte ranges of
them, so tasks open them themselves (see :mod:`textledger.sources.task_files`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.session import scratch_path
from textledger.sources.task_files import filesystem, write_file

__all__ = ["byte_ranges", "filesystem", "stored", "write_file"]


def byte_ranges(spark: SparkSession, pattern: str, range_bytes: int) -> DataFrame:
    """``(path, size, start, stop)`` for every range of every file that matches ``pattern``.

    Only file names and sizes are read. Ranges are spread over as many tasks as
    there are ranges, a number that adaptive execution leaves alone. No matching file gives no ranges.
    """
    try:
        found = spark.read.format("binaryFile").load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, size long, start long, stop long")
    files = found.where("length > 0").select("path", "length")
    ranges = files.select(
        "path",
        F.col("length").alias("size"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"),
    ).withColumn("stop", F.least("size", F.col("start") + range_bytes))
    return ranges.repartition(max(1, ranges.count()), "path", "start")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the session's shared checkpoint folder and read from there.

    Cuts the lineage like a checkpoint; besides, the planner knows a stored table's size.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
