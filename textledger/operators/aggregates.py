"""Keyed and global aggregates with partial (map-side) aggregation.

Every grouped aggregate here is combined inside each task before the shuffle,
so a key holding a large share of the rows sends one partial row per task.
Global aggregates return no row for empty input where a result would be
meaningless (a mean of nothing).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.functions.fields import truncating_div


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """``(*keys, name)``: rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """``(*keys, name)``: 64-bit sum of ``value`` per key (overflow raises under ANSI mode)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def grand_total(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """One row with the sum of ``value`` over all rows (null for empty input)."""
    return df.agg(F.sum(value).alias(name))


def count_groups(df: DataFrame, keys: Sequence[str], name: str = "n_groups") -> DataFrame:
    """One row with the exact number of distinct keys."""
    return df.agg(F.count_distinct(*keys).alias(name))


def truncated_mean(df: DataFrame, value: str, name: str = "mean") -> DataFrame:
    """One row with ``sum(value)`` divided by the row count, rounded toward zero; no row for empty input."""
    totals = df.agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0)
    return totals.select(truncating_div(F.col("_sum"), F.col("_n")).alias(name))
