"""Joins on keys that may hold a large share of all rows.

Adaptive execution splits a hot key only in joins that nothing else depends on
for their partitioning. ``spread_join`` doesn't rely on it: rows of the large
side are dealt over ``salts`` groups per key, and each row of the small side is
repeated once per group.

Spark judges the small side by its size before rows are repeated, so it would
broadcast tables far above its limit. The join is therefore always a merge join,
which needs no table in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def spread_join(large: DataFrame, small: DataFrame, key: str, spread_by: str, how: str = "inner", salts: int = 32) -> DataFrame:
    """Join on ``key`` (``how``: inner or left), spreading equal keys of ``large`` by its column ``spread_by``."""
    # A salt that can't be null keeps the join from adding a filter to this use of the large side alone.
    salt = F.coalesce(F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"), F.lit(0))
    dealt = large.withColumn(_SALT, salt)
    repeated = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated.hint("merge"), [key, _SALT], how).drop(_SALT)
