"""Text files in and out: line order across splits, ordered sinks, round trips, jobs."""

from __future__ import annotations

import glob
import itertools
import os
import threading

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from conftest import data_dir
from textledger import reports
from textledger.operators.ranking import with_position
from textledger.sources.text_files import read_text_folder, write_ordered_lines


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _read_parts(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    out = []
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return parts, out


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_line_order_survives_many_splits(spark, scratch, small_splits):
    big = [f"line {i} " + "x" * (i % 50) for i in range(5000)]
    small = ["only", "", "two lines"]
    _write(os.path.join(scratch, "in", "big file.txt"), big)
    _write(os.path.join(scratch, "in", "sub", "small.txt"), small)
    source = os.path.join(scratch, "in")
    assert spark.read.option("recursiveFileLookup", "true").text(source).rdd.getNumPartitions() > 10
    rows = read_text_folder(spark, source).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.path.replace("%20", " ")), {})[r.line_no] = r.line
    assert by_file["big file.txt"] == dict(enumerate(big))
    assert by_file["small.txt"] == dict(enumerate(small))


def test_ordered_single_file_and_refusal(spark, scratch):
    df = spark.range(0, 20000).selectExpr("id AS pos", "concat('row ', cast(19999 - id AS string)) AS line")
    out = os.path.join(scratch, "out")
    write_ordered_lines(spark, df.repartition(13), out)
    parts, lines = _read_parts(out)
    assert len(parts) == 1
    assert lines == [f"row {19999 - i}" for i in range(20000)]
    with pytest.raises(FileExistsError):
        write_ordered_lines(spark, df, out)


def test_ranked_rows_are_written_in_order_without_a_shuffle(spark, scratch):
    rows = spark.range(20000).selectExpr("id * 7919 % 20011 AS k").repartition(13)
    ranked = with_position(rows, [F.col("k").desc()]).checkpoint()
    out = os.path.join(scratch, "out")
    spark.sparkContext.setJobGroup(out, "write ranked rows")
    write_ordered_lines(spark, ranked.selectExpr("pos", "concat(pos, ' ', k) AS line"), out, single_file=False, already_ordered=True)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(None, None)
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(out)] == [1]
    parts, lines = _read_parts(out)
    assert len(parts) > 1
    keys = sorted((n * 7919 % 20011 for n in range(20000)), reverse=True)
    assert lines == [f"{pos} {k}" for pos, k in enumerate(keys)]


def test_text_file_round_trip_keeps_every_line(spark, small_splits):
    base = data_dir("sf0.001")
    got = sorted(tuple(r) for r in reports.text_file_round_trip(spark, base).collect())
    _, expected = duckdb_rows(
        "SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1, line "
        "FROM (SELECT DISTINCT path, line_no, line FROM text_lines)",
        base,
    )
    assert got == sorted(expected)


@pytest.fixture()
def changing_cores(spark):
    """Change the number of cores that Spark counts on, again and again while a query runs."""
    conf, stop = spark.sparkContext._jsc.sc().conf(), threading.Event()

    def change():
        for cores in itertools.cycle((2, 64)):
            conf.set("spark.default.parallelism", str(cores))
            if stop.wait(0.05):
                return

    small = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    old = {k: spark.conf.get(k, None) for k in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    thread = threading.Thread(target=change)
    thread.start()
    yield
    stop.set()
    thread.join()
    conf.remove("spark.default.parallelism")
    for key, value in old.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_positions_and_lines_hold_while_cores_change(spark, scratch, changing_cores):
    n = 100_000
    keys = os.path.join(scratch, "keys")
    spark.range(n).selectExpr("(id * 7919) % 100000 AS k").write.parquet(keys)
    _write(os.path.join(scratch, "in", "a.txt"), [f"line {i}" for i in range(n)])
    for _ in range(3):
        placed = with_position(spark.read.parquet(keys), [F.col("k").asc()])
        assert placed.where("k = pos").count() == n
        lines = read_text_folder(spark, os.path.join(scratch, "in"))
        assert lines.where("line = concat('line ', line_no)").count() == n


def test_positions_need_one_shuffle_for_both_reads(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        with pytest.raises(RuntimeError):
            with_position(spark.range(3), [F.col("id")])
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_command_line_runs_a_job(scratch):
    import subprocess
    import sys

    _write(os.path.join(scratch, "in", "a.txt"), ["The cat walked", "", "the cat, walking", "cat"])
    out = os.path.join(scratch, "out")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run(
        [sys.executable, "-m", "textledger", "word_frequency", os.path.join(scratch, "in"), out, "--master", "local[2]"],
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert _read_parts(out)[1] == ["(cat,3)", "(the,2)", "(walk,2)"]
