"""Global positions and per-group top lists without funnelling rows into one task.

``with_position`` numbers rows 0..n-1 in a total order. A window with an
``ORDER BY`` but no ``PARTITION BY`` would move every row into one task, so the
rows are instead range-partitioned and sorted in parallel; each sorted
partition counts its rows, a running sum over those per-partition counts gives
each partition's first position, and that offset table (one row per partition,
so its size is bounded by the partition count) is broadcast back. Spark reuses
the range exchange for both branches, so the data is sorted once. The number of
partitions is stated, so neither branch merges small ones by the cores that
happen to be free.

``top_per_group`` ranks within groups with ``row_number`` and a filter, which
Spark turns into a partial per-group limit before the shuffle: a hot group
sends at most ``n`` rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from textledger.session import require_exchange_reuse

_PART = "__part"
_ROW = "__row"
_ROWS = "__rows"
_OFFSET = "__offset"

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row index within the partition below it.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add a 0-based ``name`` column giving each row's place in ``order``.

    Every other sortable column is appended to ``order`` as a tie-breaker.
    That keeps positions reproducible when ``order`` has ties and leaves them
    unchanged when it has none; it also makes the offsets branch need every
    column, so column pruning cannot make it differ from the main branch and
    Spark reuses one exchange (one scan, one sort) for both.

    The result's partitions, and the rows in them, are in ``order``. Stored
    with ``checkpoint()`` they stay so and need no sort to be written.
    """
    tie_breakers = [F.col(f.name).asc() for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    spark, keys = df.sparkSession, [*order, *tie_breakers]
    require_exchange_reuse(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys).select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROW),
    )
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_ROWS))
    offsets = sizes.select(
        _PART,
        (F.sum(_ROWS).over(Window.orderBy(_PART)) - F.col(_ROWS)).alias(_OFFSET),
    )
    local_index = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), _ROW_BITS)
    return tagged.join(F.broadcast(offsets), _PART).select(
        *[F.col(c) for c in df.columns],
        (F.col(_OFFSET) + local_index).alias(name),
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window)).filter(F.col(rank_name) <= n)


def top_overall(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    ``limit`` after ``orderBy`` runs as a per-task top-``n`` and a merge of
    those small lists, so only ``n`` rows per task move.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def sort_by_count(df: DataFrame, count: str, keys: Sequence[str], name: str = "pos") -> DataFrame:
    """Positions by ``count`` descending, ties by ``keys`` ascending (code point order)."""
    return with_position(df, [F.col(count).desc(), *[F.col(k).asc() for k in keys]], name)


def sort_by_key(df: DataFrame, keys: Sequence[str], name: str = "pos") -> DataFrame:
    """Positions by ``keys`` ascending as text, so ``10`` precedes ``2``."""
    return with_position(df, [F.col(k).asc() for k in keys], name)
