"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): each
  task keeps a fixed-size register array per group and only those arrays are
  shuffled, however many rows or distinct values there are. Where there are
  many groups, most of them small (per file, per code), a theta sketch is used
  instead: it is exact until it holds its nominal number of hashes and grows
  only with each group's distinct values, so small groups cost little and
  carry no estimation error.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group,
  merged across tasks); with accuracy ``A`` the rank error is at most ``n / A``.
* Heavy hitters use ``approx_top_k`` (a frequent-items sketch) to pick a
  bounded candidate set, then count exactly those candidates. The candidate
  list is at most ``candidates`` rows, so broadcasting it is safe, and the
  recount aggregates at most that many groups. Reported counts are therefore
  exact for every reported item; only membership relies on the sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textledger.operators.ranking import top_overall

# Relative standard deviation of the HyperLogLog++ estimates (about 0.5%).
DISTINCT_RSD = 0.005

# Accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Heavy-hitter sketch: items tracked by the frequent-items sketch, and how many
# of its top estimates are recounted exactly.
TRACKED_ITEMS = 65_536
CANDIDATES = 1_000


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the distinct non-null values of ``col``, as a double."""
    return F.approx_count_distinct(col, rsd).cast("double")


# Nominal entries of the theta sketches, as a power of two: exact below 16384
# distinct values, about 0.8% relative standard error above.
THETA_LG_ENTRIES = 14


def theta_distinct(col: str, lg_entries: int = THETA_LG_ENTRIES) -> Column:
    """Theta-sketch estimate of the distinct non-null values of ``col``, as a double."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_entries)).cast("double")


def approx_quantiles(col: str, quantiles: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate ``quantiles`` of ``col``."""
    return F.percentile_approx(col, quantiles, accuracy)


def heavy_hitters(
    items: DataFrame,
    col: str,
    n: int,
    candidates: int = CANDIDATES,
    tracked: int = TRACKED_ITEMS,
    count_name: str = "est_cnt",
) -> DataFrame:
    """The ``n`` most frequent values of ``col`` with their counts, in bounded memory.

    Returns ``(col, count_name double)``; ties are broken by the value.
    """
    sketch = items.agg(
        F.call_function("approx_top_k", F.col(col), F.lit(candidates), F.lit(tracked)).alias("_top")
    )
    shortlist = sketch.select(F.explode("_top").alias("_t")).select(F.col("_t.item").alias(col))
    recount = (
        items.join(F.broadcast(shortlist), col, "left_semi")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    top = top_overall(recount, [F.col("_exact").desc(), F.col(col).asc()], n)
    return top.select(col, F.col("_exact").cast("double").alias(count_name))
