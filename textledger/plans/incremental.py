"""Word counts kept current as delivery batches land.

A corpus file counts once, in the pick-up batch of its first delivery (its
earliest manifest row with dataset ``corpus``); later deliveries add nothing
and files never delivered are never counted. Batches are merged in batch id
order into a persistent table keyed by word, holding ``cnt`` and
``last_batch`` (the highest batch that added to the word).

Progress is the commit log of that table: a run resumes after the highest
committed batch, so a stop at any point neither skips nor double-counts input.
A run reads the text once: it stores the counts of all pending batches, batch by
batch, and merges them from there. Several batches can be merged in one step;
since counts add up and ``last_batch`` is a maximum, that equals merging them one
at a time. A second table records every merged batch with its number of files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.operators import words as word_ops
from textledger.operators.joins import spread_join
from textledger.sources.tables import distinct_lines
from textledger.streaming.keyed_table import KeyedTable

COUNTS_SCHEMA = "word string, cnt bigint, last_batch bigint"
PENDING_SCHEMA = "batch_id bigint, word string, cnt bigint"
MERGED_SCHEMA = "merged_batch bigint, n_files bigint"


def first_batches(manifest: DataFrame) -> DataFrame:
    """``(path, batch_id)``: the pick-up batch of each corpus file's first delivery."""
    corpus = manifest.filter(F.col("dataset") == F.lit("corpus"))
    return corpus.groupBy("path").agg(F.min_by("batch_id", F.struct("landed_at", "batch_id")).alias("batch_id"))


def batch_word_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(batch_id, word, cnt)`` for every batch of ``files`` (path, batch_id)."""
    counted = distinct_lines(lines.join(files.select("path"), "path", "left_semi"))
    per_file = word_ops.word_counts(word_ops.normalised_words(counted), keys=("path", "word"))
    # One large file may hold most of the distinct words.
    dated = spread_join(per_file, files, "path", spread_by="word")
    return dated.groupBy("batch_id", "word").agg(F.sum("cnt").alias("cnt"))


class IncrementalWordCounts:
    """Running word counts over delivery batches, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = KeyedTable(spark, self.root, ["word"])
        self._merged = KeyedTable(spark, self.root + "/merged", ["merged_batch"])

    def pending_files(self, manifest: DataFrame, through: int | None = None) -> DataFrame:
        """``(path, batch_id)`` of files whose batch is not merged yet (up to ``through``)."""
        done = self.table.last_committed()
        pending = first_batches(manifest)
        if done is not None:
            pending = pending.filter(F.col("batch_id") > F.lit(done))
        if through is not None:
            pending = pending.filter(F.col("batch_id") <= F.lit(through))
        return pending

    def run(
        self,
        lines: DataFrame,
        manifest: DataFrame,
        step_batches: int | None = None,
        compact_every: int = 10,
        through: int | None = None,
    ) -> None:
        """Merge all pending batches (up to ``through``), ``step_batches`` batch ids per step (all at once if None).

        Every ``compact_every`` steps the table is compacted into a snapshot.
        """
        files = self.pending_files(manifest, through)
        if files.isEmpty():
            return
        folder = f"{self.root}/pending/r{uuid.uuid4().hex}"
        batch_word_counts(lines, files).write.parquet(f"{folder}/counts")
        n_files = files.groupBy(F.col("batch_id").alias("merged_batch")).agg(F.count(F.lit(1)).alias("n_files"))
        n_files.write.parquet(f"{folder}/batches")
        counts = self.spark.read.schema(PENDING_SCHEMA).parquet(f"{folder}/counts")
        batches = self.spark.read.schema(MERGED_SCHEMA).parquet(f"{folder}/batches")

        steps, first = 0, batches.agg(F.min("merged_batch")).first()[0]
        while first is not None:
            within = F.col("merged_batch") >= first
            if step_batches is not None:
                within = within & (F.col("merged_batch") < first + step_batches)
            step = batches.filter(within)
            last = step.agg(F.max("merged_batch")).first()[0]
            self._merge(counts.filter(F.col("batch_id").between(first, last)), step, last)
            steps += 1
            if steps % compact_every == 0:
                self.table.compact()
            first = batches.filter(F.col("merged_batch") > last).agg(F.min("merged_batch")).first()[0]

    def _merge(self, counts: DataFrame, batches: DataFrame, last: int) -> None:
        delta = counts.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.max("batch_id").alias("last_batch"))
        if self.table.last_committed() is not None:
            old = self.result().select("word", F.col("cnt").alias("_old_cnt"), F.col("last_batch").alias("_old_last"))
            delta = delta.join(old, "word", "left").select(
                "word",
                (F.col("cnt") + F.coalesce("_old_cnt", F.lit(0))).alias("cnt"),
                F.greatest("last_batch", "_old_last").alias("last_batch"),
            )
        # Recorded first: after a stop in between, the batches are merged and recorded again.
        recorded = self._merged.last_committed()
        self._merged.upsert(0 if recorded is None else recorded + 1, batches)
        self.table.upsert(last, delta)

    def merged_batches(self) -> DataFrame:
        """``(merged_batch, n_files)`` for every batch in the table."""
        last = self.table.last_committed()
        return self._merged.read(MERGED_SCHEMA).filter(F.col("merged_batch") <= F.lit(last))

    def result(self) -> DataFrame:
        """``(word, cnt, last_batch)`` after the merged batches."""
        return self.table.read(COUNTS_SCHEMA)


def incremental_word_frequency(
    spark: SparkSession, lines: DataFrame, manifest: DataFrame, root: str, step_batches: int | None = None
) -> DataFrame:
    """Run the incremental merge under ``root`` until no batch is pending and return the table."""
    job = IncrementalWordCounts(spark, root)
    job.run(lines, manifest, step_batches)
    return job.result()


# Reference SQL (DuckDB): the table after every batch has been merged.
INCREMENTAL_WORD_FREQUENCY_SQL = """
WITH lines AS (SELECT DISTINCT path, line_no, line FROM text_lines),
tokens AS (
  SELECT path, unnest(string_split(line, ' ')) AS token FROM lines
),
words AS (
  SELECT path, word FROM (
    SELECT path, regexp_replace(
        regexp_replace(lower(replace(token, chr(304), 'i' || chr(775))),
          '(?:ing|ness|ed|''s|ly|''|--|-|\\)|_|;|\\?|!|,|:)$', ''),
        '^[''"(_]', '') AS word
    FROM tokens)
  WHERE word <> ''
),
first_batch AS (
  SELECT path, arg_min(batch_id, (landed_at, batch_id)) AS batch_id
  FROM source_files WHERE dataset = 'corpus' GROUP BY path
)
SELECT w.word, count(*) AS cnt, max(f.batch_id) AS last_batch
FROM words w JOIN first_batch f ON w.path = f.path
GROUP BY w.word
"""
