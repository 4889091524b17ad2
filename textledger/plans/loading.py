"""Loads every delivered file once into clean tables, and logs what each delivery brought.

Layout under ``root``::

    corpus/load=<id>/          lines of prose files
    voters/load=<id>/kind=*/   voter records, rejected lines and headers
    tax/load=<id>/kind=*/      tax records, rejected lines and headers
    log/                       one row per delivery, naming its load

A run writes its tables first and its log rows last. Readers take logged loads
only, so what a run left behind when it died is ignored, and the next run loads
those files again. Deliveries already in the log are never loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.functions.fields import split_fields
from textledger.operators import records
from textledger.operators.joins import spread_join
from textledger.plans import tax, voters
from textledger.sources.tables import drop_copies
from textledger.streaming.keyed_table import KeyedTable

CORPUS, VOTERS, TAX = "corpus", "voters", "tax"
HEADER, RECORD, REJECT = "header", "record", "reject"

LOG_COLUMNS = ["delivery_id", "dataset", "path", "status", "lines", "records", "rejects"]
LOG_SCHEMA = (
    "delivery_id bigint, dataset string, path string, status string,"
    " lines bigint, records bigint, rejects bigint, load string"
)
TABLE_SCHEMAS = {
    CORPUS: "path string, line_no bigint, line string, kind string, load string",
    VOTERS: "path string, line_no bigint, district string, precinct string, county string, voters bigint,"
    " line string, reason string, kind string, load string",
    TAX: "path string, line_no bigint, state string, zipcode string, bracket string, n1_text string, n1 bigint,"
    " line string, reason string, kind string, load string",
}


def _with_kind(classified: DataFrame, is_header: Column) -> DataFrame:
    """Adds ``kind``; only rejected lines keep their text and reason."""
    kind = F.when(is_header, HEADER).when(F.col("reason").isNull(), RECORD).otherwise(REJECT)
    rejected = F.col("kind") == REJECT
    return classified.withColumn("kind", kind).withColumns(
        {"line": F.when(rejected, F.col("line")), "reason": F.when(rejected, F.col("reason"))}
    )


def sorted_lines(dataset: str, lines: DataFrame) -> DataFrame:
    """The lines of one dataset as typed rows, each marked as record, reject or header."""
    if dataset == CORPUS:
        return lines.withColumn("kind", F.lit(RECORD))
    fields = split_fields(F.col("line"))
    if dataset == VOTERS:
        return _with_kind(records.classify_voter_lines(lines, records.KEPT), records.is_voter_header(fields))
    return _with_kind(records.classify_tax_lines(lines, records.KEPT), records.is_tax_header(fields))


def lines_of_files(dataset: str, lines: DataFrame, files: DataFrame) -> DataFrame:
    """The typed rows of the listed files, each line once."""
    return drop_copies(sorted_lines(dataset, spread_join(lines, files, "path", "line_no")))


class DeliveryLoader:
    """Clean tables and the delivery log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = KeyedTable(spark, self.root + "/log", ["delivery_id"])

    def log(self) -> DataFrame:
        """``(delivery_id, dataset, path, status, lines, records, rejects)`` of every delivery seen."""
        return self._log.read(LOG_SCHEMA).select(*LOG_COLUMNS)

    def run(self, lines: dict[str, DataFrame], manifest: DataFrame) -> None:
        """Load the files of all new deliveries; ``lines`` maps each dataset to its line table.

        The first delivery of a file by landing time, then id, loads it.
        Later ones are logged as repeats, whatever they hold.
        """
        log = self._log.read(LOG_SCHEMA)
        pending = manifest.join(log, "delivery_id", "left_anti")
        if pending.isEmpty():
            return
        file = ["dataset", "path"]
        first = pending.groupBy(*file).agg(F.min_by("delivery_id", F.struct("landed_at", "delivery_id")).alias("delivery_id"))
        first = first.join(log, file, "left_anti")

        load = uuid.uuid4().hex
        counts = [self._load(name, table, first, load) for name, table in lines.items()]
        found = counts[0]
        for more in counts[1:]:
            found = found.unionByName(more)

        brought = first.join(found, file, "left").withColumn("_first", F.lit(True)).drop(*file)
        status = F.when(F.col("_first").isNull(), "repeat").when(F.col("lines").isNull(), "empty").otherwise("loaded")
        rows = pending.join(brought, "delivery_id", "left").select(
            "delivery_id",
            *file,
            status.alias("status"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "records", "rejects")],
            F.lit(load).alias("load"),
        )
        self._log.upsert((self._log.last_committed() or 0) + 1, rows)

    def _load(self, dataset: str, lines: DataFrame, first: DataFrame, load: str) -> DataFrame:
        """Write the lines of new files and count them per file from what was written."""
        new_files = first.where(F.col("dataset") == dataset).select("path")
        rows = lines_of_files(dataset, lines, new_files)
        rows.write.partitionBy("kind").parquet(f"{self.root}/{dataset}/load={load}")
        written = self._stored(dataset).where(F.col("load") == load)
        return written.groupBy(F.lit(dataset).alias("dataset"), "path").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("kind") == RECORD).alias("records"),
            F.count_if(F.col("kind") == REJECT).alias("rejects"),
        )

    def _stored(self, dataset: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[dataset]).parquet(f"{self.root}/{dataset}")

    def _logged(self, dataset: str, kind: str) -> DataFrame:
        loads = self._log.read(LOG_SCHEMA).select("load").distinct()
        return self._stored(dataset).where(F.col("kind") == kind).join(loads, "load", "left_semi")

    def records(self, dataset: str) -> DataFrame:
        """The loaded corpus lines, voter records or tax records."""
        return self._logged(dataset, RECORD).drop("load", "kind", "reason", *([] if dataset == CORPUS else ["line"]))

    def rejects(self) -> DataFrame:
        """``(dataset, path, line_no, line, reason)`` of every rejected line."""
        parts = [
            self._logged(name, REJECT).select(F.lit(name).alias("dataset"), "path", "line_no", "line", "reason")
            for name in (VOTERS, TAX)
        ]
        return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB): the log after all deliveries.
_VOTER_COUNTS_SQL = voters.VOTER_SQL_PRELUDE + """
SELECT 'voters' AS dataset, path, count(*) AS lines,
       count(*) FILTER (WHERE f[1] IS DISTINCT FROM 'Code for district' AND voters IS NOT NULL) AS records,
       count(*) FILTER (WHERE f[1] IS DISTINCT FROM 'Code for district' AND voters IS NULL) AS rejects
FROM vd GROUP BY path
"""
_TAX_COUNTS_SQL = tax.TAX_SQL_PRELUDE + """
SELECT 'tax' AS dataset, path, count(*) AS lines, count(*) FILTER (WHERE NOT is_header AND n1 IS NOT NULL) AS records,
       count(*) FILTER (WHERE NOT is_header AND n1 IS NULL) AS rejects
FROM td GROUP BY path
"""
DELIVERY_LOG_SQL = f"""
WITH found AS (
  SELECT * FROM ({_VOTER_COUNTS_SQL}) UNION ALL SELECT * FROM ({_TAX_COUNTS_SQL})
  UNION ALL SELECT 'corpus', path, count(DISTINCT line_no), count(DISTINCT line_no), 0 FROM text_lines GROUP BY path
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, path ORDER BY landed_at, delivery_id) = 1 AS is_first
  FROM source_files
)
SELECT delivery_id, r.dataset, r.path,
       CASE WHEN NOT is_first THEN 'repeat' WHEN f.path IS NULL THEN 'empty' ELSE 'loaded' END AS status,
       CASE WHEN is_first THEN coalesce(lines, 0) ELSE 0 END AS lines,
       CASE WHEN is_first THEN coalesce(records, 0) ELSE 0 END AS records,
       CASE WHEN is_first THEN coalesce(rejects, 0) ELSE 0 END AS rejects
FROM ranked r LEFT JOIN found f ON r.dataset = f.dataset AND r.path = f.path
"""
