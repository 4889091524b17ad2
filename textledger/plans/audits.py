"""Audits of the raw line tables: re-read lines and files copied under another path.

``repeated_lines`` counts stored copies of each ``(path, line_no)`` with a
partial aggregation; only keys stored more than once are reported.

``copied_files`` finds files whose whole content (distinct lines in
``line_no`` order) equals another file's. Whole files are never gathered in
one place:

1. Each line gets its dense position in the file (chunked, see
   :mod:`textledger.operators.sequence`), and each file a fingerprint made of
   its line count, character count and two XOR-combined 64-bit hashes of
   ``(position, line)``, aggregated with partial aggregation.
2. Files sharing a fingerprint form a group whose representative is its
   smallest path; every other member is compared line by line with the
   representative by joining on ``(representative, position)``.
3. A member is reported only if all its lines match, so a fingerprint
   collision can never produce a false report.

Each member is compared with one representative, never with every other
member, so the work is linear in the lines of the files involved.

``copied_file_groups`` rolls the verified copies up to one row per content
group, with the group's first delivery from the manifest, for deciding which
copy to keep. It works on one row per copied file, never on lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textledger.operators import sequence
from textledger.plans.corpus import corpus_first_landing


def repeated_lines(text_lines: DataFrame, voter_lines: DataFrame, tax_lines: DataFrame) -> DataFrame:
    """``(dataset, path, line_no, copies)`` for line keys stored more than once."""
    tagged = (
        text_lines.select(F.lit("corpus").alias("dataset"), "path", "line_no")
        .unionByName(voter_lines.select(F.lit("voters").alias("dataset"), "path", "line_no"))
        .unionByName(tax_lines.select(F.lit("tax").alias("dataset"), "path", "line_no"))
    )
    counted = tagged.groupBy("dataset", "path", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1)


def copied_files(lines: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES) -> DataFrame:
    """``(path, copy_of, lines)``: files whose content equals that of the smaller path ``copy_of``."""
    ordered = sequence.dense_line_index(sequence.chunked_lines(lines, chunk_lines))
    prints = ordered.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.char_length("line").cast("long")).alias("_chars"),
        F.bit_xor(F.xxhash64("idx", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("salt"), "line", "idx")).alias("_h2"),
    )
    fingerprint = ["lines", "_chars", "_h1", "_h2"]
    groups = prints.groupBy(*fingerprint).agg(
        F.min("path").alias("copy_of"), F.count(F.lit(1)).alias("_members")
    ).filter(F.col("_members") > 1)
    members = prints.join(groups, fingerprint).filter(F.col("path") != F.col("copy_of")).select(
        "path", "copy_of", "lines"
    )
    member_lines = ordered.join(members.select("path", "copy_of"), "path").select("path", "copy_of", "idx", "line")
    reference = ordered.select(F.col("path").alias("copy_of"), "idx", F.col("line").alias("_ref"))
    compared = member_lines.join(reference, ["copy_of", "idx"], "left")
    matches = compared.groupBy("path").agg(
        F.count(F.when(F.col("line") == F.col("_ref"), True)).alias("_matching")
    )
    verified = members.join(matches, "path").filter(F.col("_matching") == F.col("lines"))
    return verified.select("path", "copy_of", "lines")


def copied_file_groups(
    lines: DataFrame, manifest: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """``(copy_of, members, lines, first_landed_at, first_path)`` per group of files with equal content.

    ``copy_of`` is the group's smallest path and ``members`` counts every file
    of the group, ``copy_of`` included. ``first_landed_at`` is the earliest
    first corpus delivery of any member and ``first_path`` the member
    delivered then (the smallest path on a tie); both are null when no member
    was ever delivered.
    """
    copies = copied_files(lines, chunk_lines)
    originals = copies.groupBy("copy_of").agg(F.max("lines").alias("lines")).select(
        F.col("copy_of").alias("path"), "copy_of", "lines"
    )
    members = copies.unionByName(originals)
    landed = members.join(corpus_first_landing(manifest), "path", "left")
    first = F.min(F.when(F.col("landed_at").isNotNull(), F.struct("landed_at", "path")))
    grouped = landed.groupBy("copy_of").agg(
        F.count(F.lit(1)).alias("members"), F.max("lines").alias("lines"), first.alias("_first")
    )
    return grouped.select(
        "copy_of",
        "members",
        "lines",
        F.col("_first.landed_at").alias("first_landed_at"),
        F.col("_first.path").alias("first_path"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPEATED_LINES_SQL = """
SELECT dataset, path, line_no, count(*) AS copies FROM (
  SELECT 'corpus' AS dataset, path, line_no FROM text_lines
  UNION ALL SELECT 'voters', path, line_no FROM voter_lines
  UNION ALL SELECT 'tax', path, line_no FROM tax_lines)
GROUP BY dataset, path, line_no HAVING count(*) > 1
"""

COPIED_FILES_SQL = """
WITH files AS (
  SELECT path, list(line ORDER BY line_no) AS content, count(*) AS lines
  FROM (SELECT DISTINCT path, line_no, line FROM text_lines) GROUP BY path
),
groups AS (SELECT content, min(path) AS copy_of FROM files GROUP BY content HAVING count(*) > 1)
SELECT f.path, g.copy_of, f.lines FROM files f JOIN groups g ON f.content = g.content
WHERE f.path <> g.copy_of
"""

COPIED_FILE_GROUPS_SQL = """
WITH files AS (
  SELECT path, list(line ORDER BY line_no) AS content, count(*) AS lines
  FROM (SELECT DISTINCT path, line_no, line FROM text_lines) GROUP BY path
),
grouped AS (
  SELECT f.path, min(f.path) OVER (PARTITION BY f.content) AS copy_of,
         count(*) OVER (PARTITION BY f.content) AS members, f.lines
  FROM files f
),
landed AS (SELECT path, min(landed_at) AS landed_at FROM source_files WHERE dataset = 'corpus' GROUP BY path)
SELECT g.copy_of, CAST(count(*) AS BIGINT) AS members, max(g.lines) AS lines,
       min(l.landed_at) AS first_landed_at,
       arg_min(g.path, (l.landed_at, g.path)) FILTER (WHERE l.landed_at IS NOT NULL) AS first_path
FROM grouped g LEFT JOIN landed l ON g.path = l.path
WHERE g.members > 1
GROUP BY g.copy_of
"""
