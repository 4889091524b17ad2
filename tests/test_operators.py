"""Generic operators on small tables built here, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from textledger.functions.fields import composite_key, select_measure, split_fields, truncate_measure
from textledger.functions import words
from textledger.functions.words import strip_prefixes, strip_suffixes
from textledger.operators import aggregates, ranking, records
from textledger.operators import words as word_ops


def test_truncated_mean_rounds_toward_zero_and_skips_empty(spark):
    df = spark.createDataFrame([(-3,), (-4,)], "v long")
    assert aggregates.truncated_mean(df, "v").collect()[0][0] == -3
    empty = spark.createDataFrame([], "v long")
    assert aggregates.truncated_mean(empty, "v").collect() == []


def test_sums_are_64_bit(spark):
    df = spark.createDataFrame([("1", 2147483647), ("1", 1)], "k string, v long")
    assert aggregates.sum_by_key(df, ["k"], "v").collect()[0]["total"] == 2147483648


def test_count_groups_and_grand_total(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v long")
    assert aggregates.count_groups(df, ["k"]).collect()[0][0] == 2
    assert aggregates.grand_total(df, "v").collect()[0][0] == 6


def test_sort_by_key_is_text_order(spark):
    df = spark.createDataFrame([("2",), ("10",), ("1",)], "k string")
    got = sorted((r.pos, r.k) for r in ranking.sort_by_key(df, ["k"]).collect())
    assert got == [(0, "1"), (1, "10"), (2, "2")]


def test_header_filters(spark):
    # Made-up voter lines: a repeated header and a precinct name holding the marker text.
    rows = [("Code for district,a,b,c",), ("1,Code Hill,x,5",), ("Code for district,a,b,c",), ("2,y,z,7",)]
    df = spark.createDataFrame(rows, "line string").withColumn("_f", split_fields(F.col("line")))
    by_field = records.drop_header_by_field(df, {0: "Code for district"})
    assert [r.line for r in by_field.collect()] == ["1,Code Hill,x,5", "2,y,z,7"]
    by_text = records.drop_lines_containing(df, "Code")
    assert [r.line for r in by_text.collect()] == ["2,y,z,7"]


def test_measures_are_strict(spark):
    values = ["12", "+5", "-0", " 12", "812.0", "", "１２", "99999999999999999999", None]
    df = spark.createDataFrame([(f"a,b,c,{v}" if v is not None else "a,b",) for v in values], "line string")
    got = [r.v for r in df.select(select_measure(split_fields(F.col("line")), 3).alias("v")).collect()]
    assert got == [12, 5, 0, None, None, None, None, None, None]
    n1 = ["1530.0000", "384", "244.9", "0.6", "-0.4", "1.5E3", ".5", " 120.0", "NA", ""]
    df = spark.createDataFrame([(v,) for v in n1], "t string")
    got = [r.v for r in df.select(truncate_measure(F.col("t")).alias("v")).collect()]
    assert got == [1530, 384, 244, 0, 0, 1, None, None, None, None]


def test_custom_endings_and_marks(spark):
    df = spark.createDataFrame([("running",), ("(ab)",), ("xyz",)], "t string")
    out = df.select(strip_prefixes(strip_suffixes(F.col("t"), ("ning", "z")), ("(",)).alias("w"))
    assert [r.w for r in out.collect()] == ["run", "ab)", "xy"]


def test_composite_key(spark):
    df = spark.createDataFrame([("AL", "10")], "state string, bracket string")
    assert df.select(composite_key(["state", "bracket"]).alias("k")).collect()[0].k == "AL,10"


def test_positions_hold_under_other_execution_settings(spark):
    df = spark.range(0, 30000).selectExpr("cast(id % 977 as string) AS k").groupBy("k").count()
    expected = sorted(((r["count"], r.k) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    settings = [
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024", "spark.sql.shuffle.partitions": "23"},
    ]
    for values in settings:
        old = {k: spark.conf.get(k) for k in values}
        for k, v in values.items():
            spark.conf.set(k, v)
        try:
            ranked = ranking.sort_by_count(df, "count", ["k"]).collect()
        finally:
            for k, v in old.items():
                spark.conf.set(k, v)
        got = sorted(ranked, key=lambda r: r.pos)
        assert [r.pos for r in got] == list(range(len(expected)))
        assert [(r["count"], r.k) for r in got] == expected


def test_spread_join_deals_a_hot_key_over_tasks(spark):
    from textledger.operators.joins import spread_join

    large = spark.range(20_000).selectExpr("if(id % 10 = 0, cast(id AS string), 'hot') AS path", "id AS word")
    small = spark.createDataFrame([("hot", 1), ("0", 2)], "path string, day int")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = spread_join(large, small, "path", "word", "left")
        tasks = joined.where("path = 'hot'").groupBy(F.spark_partition_id()).count().count()
        assert joined.count() == 20_000 and joined.where("day = 1").count() == 18_000 and joined.where("day = 2").count() == 1
        assert tasks > 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_spread_join_never_broadcasts_repeated_rows(spark):
    from textledger.operators.joins import spread_join

    # Small enough to be broadcast before its rows are repeated for every group.
    small = spark.createDataFrame([("a", 1), ("b", 2)], "path string, day int")
    large = spark.createDataFrame([("a", "x"), ("a", "y"), ("c", "z")], "path string, word string")
    joined = spread_join(large, small, "path", "word", "left")
    assert sorted(joined.collect(), key=str) == [("a", "x", 1), ("a", "y", 1), ("c", "z", None)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_lines_are_normalised_like_their_tokens(spark):
    # Made-up lines of endings, marks and letters in every order.
    parts = [*words.WORD_ENDINGS, *words.LEADING_MARKS, "a", "S", "\u03a3", "\u0130", "\t", "\n", " ", " ", " "]
    chosen = random.Random(5)
    lines = [("".join(chosen.choices(parts, k=chosen.randrange(12))),) for _ in range(3000)]
    one_by_one = F.transform(words.split_tokens(F.col("line")), words.normalise)
    differing = spark.createDataFrame(lines, "line string").where(words.normalised_tokens(F.col("line")) != one_by_one)
    assert differing.count() == 0


def test_lines_are_cut_into_words_without_work_per_token(spark):
    # A function applied to each token of a list isn't compiled, and each call of a regular expression copies its text.
    lines = spark.createDataFrame([("a", 0, "Walking, (slowly) 'home'")], "path string, line_no long, line string")
    found = word_ops.normalised_words(lines)
    assert [tuple(r) for r in found.collect()] == [("a", 0, 0, "walking"), ("a", 0, 1, "slowly"), ("a", 0, 2, "home")]
    assert "lambdafunction" not in found._jdf.queryExecution().executedPlan().toString()
