"""Incremental word counts: resumable merges equal a one-shot count."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, duckdb_rows
from conftest import data_dir
from pyspark.sql import functions as F

from textledger import reports
from textledger.plans import incremental


def _inputs(spark, base):
    lines = spark.read.parquet(os.path.join(base, "text_lines.parquet"))
    manifest = spark.read.parquet(os.path.join(base, "source_files.parquet"))
    return lines, manifest


def test_registered_report_matches_sql(spark):
    base = data_dir("sf0.01")
    df = reports.incremental_word_frequency(spark, base)
    cols, rows = duckdb_rows(incremental.INCREMENTAL_WORD_FREQUENCY_SQL, base)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows)


def test_stop_and_resume_neither_skips_nor_double_counts(spark, scratch):
    base = data_dir("sf0.001")
    lines, manifest = _inputs(spark, base)
    root = os.path.join(scratch, "state")
    job = incremental.IncrementalWordCounts(spark, root)
    batches = sorted(r[0] for r in incremental.first_batches(manifest).select("batch_id").distinct().collect())
    assert len(batches) > 3
    # Merge the first third, then leave an attempt that dies before its commit.
    stop = batches[len(batches) // 3]
    job.run(lines, manifest, through=stop)
    assert job.table.last_committed() == stop
    orphan = job.result().withColumn("cnt", F.col("cnt") + 1)
    orphan.write.parquet(os.path.join(root, "changes", "batch_id=999999999", "run=rdead"))
    # A new process resumes from the commit log.
    resumed = incremental.IncrementalWordCounts(spark, root)
    resumed.run(lines, manifest, step_batches=500, compact_every=2)
    assert resumed.pending_files(manifest).isEmpty()
    got = [tuple(r) for r in resumed.result().collect()]
    cols, rows = duckdb_rows(incremental.INCREMENTAL_WORD_FREQUENCY_SQL, base)
    assert_same_rows(resumed.result().columns, got, cols, rows)
    # Replaying a committed batch is refused.
    assert not resumed.table.upsert(stop, orphan)


def test_every_merged_batch_is_recorded_after_a_stop(spark, scratch, monkeypatch):
    lines, manifest = _inputs(spark, data_dir("sf0.001"))
    job = incremental.IncrementalWordCounts(spark, os.path.join(scratch, "state"))
    files = incremental.first_batches(manifest).groupBy("batch_id").count()
    expected = sorted((r["batch_id"], r["count"]) for r in files.collect())
    half = expected[len(expected) // 2][0]
    job.run(lines, manifest, through=half)

    # The job stops after it recorded the other batches and before it merged them.
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(job.table, "upsert", stop)
        with pytest.raises(InterruptedError):
            job.run(lines, manifest)
    assert sorted(tuple(r) for r in job.merged_batches().collect()) == [e for e in expected if e[0] <= half]
    job.run(lines, manifest)
    assert sorted(tuple(r) for r in job.merged_batches().collect()) == expected
