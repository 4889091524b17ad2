"""Voter return reports: district totals, means and profiles.

Input is the raw voter line table ``(path, line_no, line)``. Repeated copies of
a line count once. Records are parsed with
:func:`textledger.operators.records.classify_voter_lines`; invalid lines never
stop a job, they are reported by :func:`voter_line_rejects`.

Lines are parsed where they are read, and only the fields a report needs are
shuffled to drop repeated copies: copies of a line parse identically, so a
distinct over ``(path, line_no, <fields>)`` equals a distinct over the lines,
and the shuffle carries a district and a number instead of the whole line.

All totals are grouped sums with partial aggregation, so a district holding a
large share of the records sends one partial row per task. Means are one
integer division of totals (rounded toward zero), never a mean of partial
means, so they do not depend on how the input is split. Global figures are
single-row aggregates; a global aggregate over no rows would still give one
row, so it is kept only when at least one record exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textledger.functions.fields import truncating_div
from textledger.operators import aggregates, ranking, records
from textledger.operators.joins import spread_join
from textledger.sources.tables import drop_copies

# Label of the per-record mean output line.
MEAN_LABEL = "MeanVoter"


def voter_records(lines: DataFrame, headers: str = records.BY_FIELD) -> DataFrame:
    """``(path, line_no, district, precinct, county, voters)`` for every valid data line."""
    return drop_copies(records.voter_records(lines, headers))


def voter_line_rejects(lines: DataFrame, headers: str = records.BY_FIELD) -> DataFrame:
    """``(path, line_no, line, reason)`` for data lines that are not valid records."""
    return drop_copies(records.voter_rejects(lines, headers))


def valid_votes(lines: DataFrame, headers: str = records.BY_FIELD) -> DataFrame:
    """``(path, line_no, district, voters)`` of valid records, copies dropped."""
    recs = records.voter_records(lines, headers)
    return drop_copies(recs.select("path", "line_no", "district", "voters"))


def district_sums(recs: DataFrame) -> DataFrame:
    """``(district, voters)``: 64-bit sum per district code, codes compared exactly."""
    return aggregates.sum_by_key(recs, ["district"], "voters", name="voters")


def district_voter_totals(lines: DataFrame, headers: str = records.BY_FIELD) -> DataFrame:
    """``(district, voters, pos)``: voters per district, ``pos`` in district text order."""
    sums = district_sums(valid_votes(lines, headers))
    return ranking.sort_by_key(sums, ["district"])


def district_voter_totals_code_filter(lines: DataFrame) -> DataFrame:
    """District totals after dropping every line that contains ``Code``, data lines included."""
    return district_voter_totals(lines, records.BY_SUBSTRING)


def _overall(recs: DataFrame) -> DataFrame:
    return recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("district").alias("districts"),
        F.sum("voters").alias("voters"),
    ).filter(F.col("records") > 0)


def mean_voters_per_record(lines: DataFrame) -> DataFrame:
    """``(label, mean_voters)``: total voters divided by the number of valid records."""
    overall = _overall(valid_votes(lines))
    return overall.select(
        F.lit(MEAN_LABEL).alias("label"),
        truncating_div(F.col("voters"), F.col("records")).alias("mean_voters"),
    )


def mean_voters_per_district(lines: DataFrame) -> DataFrame:
    """``(mean_voters)``: total voters divided by distinct districts, ``Code`` lines dropped."""
    overall = _overall(valid_votes(lines, records.BY_SUBSTRING))
    return overall.select(truncating_div(F.col("voters"), F.col("districts")).alias("mean_voters"))


def voter_summary(lines: DataFrame) -> DataFrame:
    """One row with records, districts, voters and both means side by side."""
    overall = _overall(valid_votes(lines))
    return overall.select(
        "records",
        "districts",
        "voters",
        truncating_div(F.col("voters"), F.col("records")).alias("mean_per_record"),
        truncating_div(F.col("voters"), F.col("districts")).alias("mean_per_district"),
    )


def district_voter_stats(lines: DataFrame) -> DataFrame:
    """Per district: records, voters, min_voters, max_voters, mean_voters."""
    recs = valid_votes(lines)
    stats = recs.groupBy("district").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("voters").alias("voters"),
        F.min("voters").alias("min_voters"),
        F.max("voters").alias("max_voters"),
    )
    return stats.withColumn("mean_voters", truncating_div(F.col("voters"), F.col("records")))


def district_share_of_voters(lines: DataFrame) -> DataFrame:
    """``(district, voters, share)``: each district's share of all voters (null if the total is 0)."""
    sums = district_sums(valid_votes(lines))
    grand = sums.select(F.sum("voters")).scalar()
    share = F.when(grand != 0, F.col("voters").cast("double") / grand.cast("double"))
    return sums.select("district", "voters", share.alias("share"))


def top_districts(lines: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, district, voters)`` for the ``n`` districts with the most voters."""
    sums = district_sums(valid_votes(lines))
    top = ranking.top_overall(sums, [F.col("voters").desc(), F.col("district").asc()], n)
    return top.select("rank", "district", "voters")


def voter_totals_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, records, rejects and the voter total of valid records.

    Each line is classified where it is read; only ``(path, line_no, kind,
    voters)`` is shuffled to drop copies, then counted per file with partial
    aggregation.
    """
    per_line = drop_copies(records.voter_line_kinds(lines))
    kind = F.col("kind")
    return per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind == "header", True)).alias("headers"),
        F.count(F.when(kind == "record", True)).alias("records"),
        F.count(F.when(kind == "reject", True)).alias("rejects"),
        F.coalesce(F.sum("voters"), F.lit(0)).cast("long").alias("voters"),
    )


def _base_code():
    """Base form of a district code: outer spaces and leading zeros removed, upper-cased."""
    trimmed = F.regexp_replace(F.col("district"), "\\A +| +\\z", "")
    unpadded = F.regexp_replace(trimmed, "\\A0+(?=.)", "")
    return F.upper(unpadded)


def district_code_variants(lines: DataFrame) -> DataFrame:
    """``(base, district, records, voters)`` for codes whose base form another code shares."""
    per_code = valid_votes(lines).groupBy("district").agg(
        F.count(F.lit(1)).alias("records"), F.sum("voters").alias("voters")
    )
    with_base = per_code.withColumn("base", _base_code())
    shared = with_base.groupBy("base").agg(F.count(F.lit(1)).alias("_codes")).filter(F.col("_codes") > 1)
    return with_base.join(shared.select("base"), "base").select("base", "district", "records", "voters")


def district_quartiles(recs: DataFrame) -> DataFrame:
    """``(district, q1, q3)``: the smallest values that a quarter and three quarters of the records don't exceed.

    Equal values are counted first. A district's values are then added up in
    order by spans of 65,536 neighbouring numbers, and within each span, so no
    task orders all values of a large district.
    """
    # A span that can't be null keeps the join on it from adding a filter to one reading of the records.
    span = F.coalesce(F.shiftright("voters", 16), F.lit(0)).alias("span")
    values = recs.groupBy("district", span, "voters").agg(F.count(F.lit(1)).alias("n"))
    spans = values.groupBy("district", "span").agg(F.sum("n").alias("in_span"))
    whole = Window.partitionBy("district")
    placed = spans.select(
        "district",
        "span",
        (F.sum("in_span").over(whole.orderBy("span")) - F.col("in_span")).alias("below"),
        F.sum("in_span").over(whole).alias("records"),
    )
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy("district", "span").orderBy("voters"))
    reached = values.join(placed, ["district", "span"]).withColumn("up_to", up_to)
    return reached.groupBy("district").agg(
        F.min(F.when(4 * F.col("up_to") >= F.col("records"), F.col("voters"))).alias("q1"),
        F.min(F.when(4 * F.col("up_to") >= 3 * F.col("records"), F.col("voters"))).alias("q3"),
    )


def suspect_voter_counts(lines: DataFrame) -> DataFrame:
    """``(path, line_no, district, voters, q1, q3, reason)``: records with an implausible count for their district.

    ``reason`` is ``negative``, or ``low`` or ``high`` for counts more than
    three times the distance between the quartiles outside of them.
    """
    # Valid records have a district. Saying so here gives every branch the same filter, so the lines are read once.
    recs = valid_votes(lines).where(F.col("district").isNotNull())
    judged = spread_join(recs, district_quartiles(recs), "district", "line_no")
    # The limits may lie beyond 64 bits.
    voters, q1, q3 = (F.col(c).cast("decimal(20,0)") for c in ("voters", "q1", "q3"))
    reason = (
        F.when(voters < 0, "negative").when(voters < q1 - 3 * (q3 - q1), "low").when(voters > q3 + 3 * (q3 - q1), "high")
    )
    found = judged.select("path", "line_no", "district", "voters", "q1", "q3", reason.alias("reason"))
    return found.where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Distinct voter lines split into fields, for DuckDB over the same tables.
VOTER_SQL_PRELUDE = r"""
WITH vl AS (SELECT DISTINCT path, line_no, line FROM voter_lines),
vf AS (SELECT path, line_no, line, string_split(line, ',') AS f FROM vl),
vd AS (
  SELECT path, line_no, line, f, len(f) AS nf,
         CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+')
              THEN TRY_CAST(f[4] AS BIGINT) END AS voters
  FROM vf
),
by_field AS (SELECT * FROM vd WHERE f[1] IS DISTINCT FROM 'Code for district'),
by_substring AS (SELECT * FROM vd WHERE strpos(line, 'Code') = 0),
rec AS (SELECT path, line_no, f[1] AS district, f[2] AS precinct, f[3] AS county, voters
        FROM by_field WHERE voters IS NOT NULL),
rec_code AS (SELECT path, line_no, f[1] AS district, voters FROM by_substring WHERE voters IS NOT NULL)
"""

VOTER_RECORDS_SQL = VOTER_SQL_PRELUDE + "SELECT * FROM rec"

VOTER_LINE_REJECTS_SQL = VOTER_SQL_PRELUDE + """
SELECT path, line_no, line,
       CASE WHEN nf < 4 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM by_field WHERE voters IS NULL
"""

DISTRICT_VOTER_TOTALS_SQL = VOTER_SQL_PRELUDE + """
SELECT district, voters, row_number() OVER (ORDER BY district) - 1 AS pos
FROM (SELECT district, CAST(sum(voters) AS BIGINT) AS voters FROM rec GROUP BY district)
"""

DISTRICT_VOTER_TOTALS_CODE_FILTER_SQL = VOTER_SQL_PRELUDE + """
SELECT district, voters, row_number() OVER (ORDER BY district) - 1 AS pos
FROM (SELECT district, CAST(sum(voters) AS BIGINT) AS voters FROM rec_code GROUP BY district)
"""

MEAN_VOTERS_PER_RECORD_SQL = VOTER_SQL_PRELUDE + """
SELECT 'MeanVoter' AS label, CAST(sum(voters) // count(*) AS BIGINT) AS mean_voters
FROM rec HAVING count(*) > 0
"""

MEAN_VOTERS_PER_DISTRICT_SQL = VOTER_SQL_PRELUDE + """
SELECT CAST(sum(voters) // count(DISTINCT district) AS BIGINT) AS mean_voters
FROM rec_code HAVING count(*) > 0
"""

VOTER_SUMMARY_SQL = VOTER_SQL_PRELUDE + """
SELECT count(*) AS records, count(DISTINCT district) AS districts, CAST(sum(voters) AS BIGINT) AS voters,
       CAST(sum(voters) // count(*) AS BIGINT) AS mean_per_record,
       CAST(sum(voters) // count(DISTINCT district) AS BIGINT) AS mean_per_district
FROM rec HAVING count(*) > 0
"""

DISTRICT_VOTER_STATS_SQL = VOTER_SQL_PRELUDE + """
SELECT district, count(*) AS records, CAST(sum(voters) AS BIGINT) AS voters,
       min(voters) AS min_voters, max(voters) AS max_voters,
       CAST(sum(voters) // count(*) AS BIGINT) AS mean_voters
FROM rec GROUP BY district
"""

DISTRICT_SHARE_OF_VOTERS_SQL = VOTER_SQL_PRELUDE + """
SELECT district, CAST(sum(voters) AS BIGINT) AS voters,
       CASE WHEN (SELECT sum(voters) FROM rec) <> 0
            THEN sum(voters)::DOUBLE / (SELECT sum(voters) FROM rec)::DOUBLE END AS share
FROM rec GROUP BY district
"""

TOP_DISTRICTS_SQL = VOTER_SQL_PRELUDE + """
SELECT CAST(rank AS INTEGER) AS rank, district, voters FROM (
  SELECT district, voters, row_number() OVER (ORDER BY voters DESC, district) AS rank
  FROM (SELECT district, CAST(sum(voters) AS BIGINT) AS voters FROM rec GROUP BY district))
WHERE rank <= 10
"""

VOTER_TOTALS_BY_FILE_SQL = VOTER_SQL_PRELUDE + """
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE f[1] = 'Code for district') AS headers,
       count(*) FILTER (WHERE f[1] IS DISTINCT FROM 'Code for district' AND voters IS NOT NULL) AS records,
       count(*) FILTER (WHERE f[1] IS DISTINCT FROM 'Code for district' AND voters IS NULL) AS rejects,
       CAST(coalesce(sum(voters) FILTER (WHERE f[1] IS DISTINCT FROM 'Code for district'), 0) AS BIGINT) AS voters
FROM vd GROUP BY path
"""

DISTRICT_CODE_VARIANTS_SQL = VOTER_SQL_PRELUDE + """,
codes AS (
  SELECT district, count(*) AS records, CAST(sum(voters) AS BIGINT) AS voters,
         upper(CASE WHEN regexp_replace(regexp_replace(district, '^ +| +$', '', 'g'), '^0+', '') = ''
                     AND regexp_replace(district, '^ +| +$', '', 'g') <> ''
                    THEN '0'
                    ELSE regexp_replace(regexp_replace(district, '^ +| +$', '', 'g'), '^0+', '') END) AS base
  FROM rec GROUP BY district
)
SELECT base, district, records, voters FROM codes
WHERE base IN (SELECT base FROM codes GROUP BY base HAVING count(*) > 1)
"""

SUSPECT_VOTER_COUNTS_SQL = VOTER_SQL_PRELUDE + """,
limits AS (
  SELECT district, CAST(quantile_disc(voters, 0.25) AS HUGEINT) AS q1, CAST(quantile_disc(voters, 0.75) AS HUGEINT) AS q3
  FROM rec GROUP BY district
),
judged AS (
  SELECT path, line_no, district, voters, CAST(q1 AS BIGINT) AS q1, CAST(q3 AS BIGINT) AS q3,
         CASE WHEN voters < 0 THEN 'negative' WHEN voters < q1 - 3 * (q3 - q1) THEN 'low'
              WHEN voters > q3 + 3 * (q3 - q1) THEN 'high' END AS reason
  FROM rec JOIN limits USING (district)
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""
