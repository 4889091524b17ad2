"""Tax return reports: returns (``N1``) per state and income bracket.

Input is the raw tax line table ``(path, line_no, line)``. Repeated copies of a
line count once. ``N1`` is decimal text cut to the integer before its first
dot on every line before summing, so ``0.9`` and ``0.9`` sum to 0 and ``1.5E3``
counts as 1. Sums are 64-bit with partial aggregation; a state holding a large
share of the lines sends one partial row per task.

Lines are parsed where they are read and only the needed fields are shuffled
to drop repeated copies (copies parse identically).

Composite keys are ordered by the text ``state + ',' + bracket`` in code point
order, as the written output lines sort, so ``AL,10`` precedes ``AL,2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textledger.functions.fields import composite_key, field, split_fields
from textledger.operators import aggregates, ranking, records
from textledger.sources.tables import drop_copies


def tax_records(lines: DataFrame, headers: str = records.BY_FIELD) -> DataFrame:
    """``(path, line_no, state, zipcode, bracket, n1_text, n1)`` for every valid data line."""
    return drop_copies(records.tax_records(lines, headers))


def tax_line_rejects(lines: DataFrame, headers: str = records.BY_FIELD) -> DataFrame:
    """``(path, line_no, line, reason)`` for data lines that are not valid records."""
    return drop_copies(records.tax_rejects(lines, headers))


def valid_returns(lines: DataFrame, headers: str = records.BY_FIELD) -> DataFrame:
    """``(path, line_no, state, bracket, n1)`` of valid records, copies dropped."""
    recs = records.tax_records(lines, headers)
    return drop_copies(recs.select("path", "line_no", "state", "bracket", "n1"))


def state_bracket_sums(recs: DataFrame) -> DataFrame:
    """``(state, bracket, total)``: 64-bit sum of truncated ``N1``."""
    return aggregates.sum_by_key(recs, ["state", "bracket"], "n1")


def _key_text():
    return composite_key(["state", "bracket"])


def state_bracket_totals(lines: DataFrame, headers: str = records.BY_SUBSTRING) -> DataFrame:
    """``(state, bracket, total, pos)`` in key-text order.

    By default every line containing ``STATE`` is dropped first, the looser
    header test (data lines mentioning it go too); pass ``headers=BY_FIELD``
    to test header fields instead.
    """
    sums = state_bracket_sums(valid_returns(lines, headers))
    return ranking.with_position(sums, [_key_text().asc(), F.col("state").asc(), F.col("bracket").asc()])


def state_bracket_totals_field_header(lines: DataFrame) -> DataFrame:
    """State and bracket totals with headers found by field, keeping data lines mentioning STATE."""
    return state_bracket_totals(lines, records.BY_FIELD)


def state_totals(lines: DataFrame) -> DataFrame:
    """``(state, total, brackets)``: truncated returns per state over all brackets."""
    per_key = state_bracket_sums(valid_returns(lines))
    return per_key.groupBy("state").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("brackets")
    )


def state_bracket_rollup(lines: DataFrame) -> DataFrame:
    """``(level, state, bracket, total)``: key totals (2), state subtotals (1), grand total (0)."""
    recs = valid_returns(lines)
    rolled = recs.rollup("state", "bracket").agg(
        F.sum("n1").alias("total"),
        F.grouping_id("state", "bracket").alias("_gid"),
        F.count(F.lit(1)).alias("_lines"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.filter(F.col("_lines") > 0).select(level.alias("level"), "state", "bracket", "total")


def bracket_share_within_state(lines: DataFrame) -> DataFrame:
    """``(state, bracket, total, share)``: bracket share of its state's total (null if that is 0)."""
    per_key = state_bracket_sums(valid_returns(lines))
    # Window over the (state, bracket) totals, whose row count per state is the number of brackets.
    state_total = F.sum("total").over(Window.partitionBy("state"))
    share = F.when(state_total != 0, F.col("total").cast("double") / state_total.cast("double"))
    return per_key.select("state", "bracket", "total", share.alias("share"))


def n1_truncation_loss(lines: DataFrame) -> DataFrame:
    """``(state, bracket, total, exact_total, loss)``: what cutting ``N1`` per line loses."""
    recs = tax_records(lines)
    exact = F.col("n1_text").try_cast("double")
    numeric = F.col("n1_text").rlike("\\A[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z")
    sums = recs.groupBy("state", "bracket").agg(
        F.sum("n1").alias("total"),
        F.coalesce(F.sum(F.when(numeric, exact)), F.lit(0.0)).alias("exact_total"),
    )
    return sums.withColumn("loss", F.col("exact_total") - F.col("total").cast("double"))


#: Digits of an amount that are added together; the sums of many billion such groups fit 64 bits.
_GROUP_DIGITS = 8
_GROUP = 10**_GROUP_DIGITS


def zipcode_amounts(lines: DataFrame) -> DataFrame:
    """``(state, zipcode, returns, amount, mean_amount, skipped)``: returns and amounts per ZIP code.

    Amounts are plain decimal text in field 6 with any number of digits, summed exactly. Records whose amount is
    missing or of another form count in ``skipped`` alone.
    """
    text = field(split_fields(F.col("line")), 6)
    amount = F.when(text.rlike("\\A[+-]?[0-9]+(\\.[0-9]+)?\\z"), text)
    valid = records.classify_tax_lines(lines).where(F.col("reason").isNull())
    recs = drop_copies(valid.select("path", "line_no", "state", "zipcode", "n1", amount.alias("amount")))
    # Digit groups are summed by their place value and put together at the end.
    parts = recs.select("state", "zipcode", "n1", F.posexplode_outer(_digit_groups(F.col("amount"))).alias("i", "part"))
    sums = parts.groupBy("state", "zipcode", "part.place").agg(
        F.sum("part.value").alias("value"),
        F.sum(F.when(F.col("i") == 0, F.col("n1"))).alias("returns"),
        F.count_if(F.col("i").isNull()).alias("skipped"),
    )
    sums = sums.groupBy("state", "zipcode").agg(
        F.coalesce(F.sum("returns"), F.lit(0)).alias("returns"),
        _joined_groups(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "value")))).alias("amount"),
        F.sum("skipped").alias("skipped"),
    )
    mean = F.when(F.col("returns") != 0, F.col("amount") / F.col("returns"))
    return sums.select("state", "zipcode", "returns", "amount", mean.alias("mean_amount"), "skipped")


def _digit_groups(amount: Column) -> Column:
    """An amount's digits as ``(place, value)``: it is the sum of all ``value * _GROUP ** place``."""
    whole = F.regexp_extract(amount, "[0-9]+", 0)
    fraction = F.regexp_extract(amount, "\\.([0-9]+)", 1)
    groups = lambda digits: F.ceil(F.length(digits) / _GROUP_DIGITS).cast("int")
    digits = F.concat(
        F.lpad(whole, groups(whole) * _GROUP_DIGITS, "0"), F.rpad(fraction, groups(fraction) * _GROUP_DIGITS, "0")
    )
    sign = F.when(F.startswith(amount, F.lit("-")), F.lit(-1)).otherwise(F.lit(1)).cast("long")

    def group(i: Column) -> Column:
        value = F.substring(digits, i * _GROUP_DIGITS + 1, F.lit(_GROUP_DIGITS)).cast("long")
        return F.struct((groups(whole) - 1 - i).alias("place"), (sign * value).alias("value"))

    return F.transform(F.sequence(F.lit(0), groups(whole) + groups(fraction) - 1), group)


def _joined_groups(sums: Column) -> Column:
    """The number that sums of digit groups stand for, exact until it becomes a double; 0 without any."""
    places = F.transform(sums, lambda s: s["place"])
    of_place = F.map_from_entries(sums)
    # Two more places take what is carried over.
    values = F.transform(
        F.sequence(F.array_min(places), F.array_max(places) + 2), lambda p: F.coalesce(F.try_element_at(of_place, p), F.lit(0).cast("long"))
    )

    def written(values: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("carry"), F.lit("").alias("digits"))

        def add(done: Column, value: Column) -> Column:
            total = done["carry"] + value
            digit = F.pmod(total, F.lit(_GROUP))
            return F.struct(
                F.floor((total - digit) / _GROUP).cast("long").alias("carry"),
                F.concat(F.lpad(digit.cast("string"), _GROUP_DIGITS, "0"), done["digits"]).alias("digits"),
            )

        return F.aggregate(values, start, add)

    negated = F.transform(values, lambda v: -v)
    digits = F.when(written(values)["carry"] < 0, F.concat(F.lit("-"), written(negated)["digits"])).otherwise(written(values)["digits"])
    exponent = (F.array_min(places) * _GROUP_DIGITS).cast("string")
    return F.when(F.size(sums) > 0, F.concat(digits, F.lit("e"), exponent).cast("double")).otherwise(0.0)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Distinct tax lines split into fields, for DuckDB over the same tables.
TAX_SQL_PRELUDE = r"""
WITH tl AS (SELECT DISTINCT path, line_no, line FROM tax_lines),
tf AS (SELECT path, line_no, line, string_split(line, ',') AS f FROM tl),
td AS (
  SELECT path, line_no, line, f, len(f) AS nf,
         CASE WHEN len(f) >= 5 AND regexp_full_match(split_part(f[5], '.', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(f[5], '.', 1) AS BIGINT) END AS n1,
         (f[2] IS NOT DISTINCT FROM 'STATE') OR (f[5] IS NOT DISTINCT FROM 'N1') AS is_header
  FROM tf
),
rec AS (SELECT path, line_no, f[2] AS state, f[3] AS zipcode, f[4] AS bracket, f[5] AS n1_text, n1
        FROM td WHERE NOT is_header AND n1 IS NOT NULL),
rec_state AS (SELECT f[2] AS state, f[4] AS bracket, n1 FROM td
              WHERE strpos(line, 'STATE') = 0 AND n1 IS NOT NULL)
"""

TAX_RECORDS_SQL = TAX_SQL_PRELUDE + "SELECT * FROM rec"

TAX_LINE_REJECTS_SQL = TAX_SQL_PRELUDE + """
SELECT path, line_no, line, CASE WHEN nf < 5 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM td WHERE NOT is_header AND n1 IS NULL
"""

STATE_BRACKET_TOTALS_SQL = TAX_SQL_PRELUDE + """
SELECT state, bracket, total, row_number() OVER (ORDER BY state || ',' || bracket, state, bracket) - 1 AS pos
FROM (SELECT state, bracket, CAST(sum(n1) AS BIGINT) AS total FROM rec_state GROUP BY 1, 2)
"""

STATE_BRACKET_TOTALS_FIELD_HEADER_SQL = TAX_SQL_PRELUDE + """
SELECT state, bracket, total, row_number() OVER (ORDER BY state || ',' || bracket, state, bracket) - 1 AS pos
FROM (SELECT state, bracket, CAST(sum(n1) AS BIGINT) AS total FROM rec GROUP BY 1, 2)
"""

STATE_TOTALS_SQL = TAX_SQL_PRELUDE + """
SELECT state, CAST(sum(n1) AS BIGINT) AS total, count(DISTINCT bracket) AS brackets FROM rec GROUP BY state
"""

STATE_BRACKET_ROLLUP_SQL = TAX_SQL_PRELUDE + """
SELECT 2 AS level, state, bracket, CAST(sum(n1) AS BIGINT) AS total FROM rec GROUP BY state, bracket
UNION ALL
SELECT 1, state, NULL, CAST(sum(n1) AS BIGINT) FROM rec GROUP BY state
UNION ALL
SELECT 0, NULL, NULL, CAST(sum(n1) AS BIGINT) FROM rec HAVING count(*) > 0
"""

BRACKET_SHARE_WITHIN_STATE_SQL = TAX_SQL_PRELUDE + """
SELECT state, bracket, total,
       CASE WHEN sum(total) OVER (PARTITION BY state) <> 0
            THEN total::DOUBLE / (sum(total) OVER (PARTITION BY state))::DOUBLE END AS share
FROM (SELECT state, bracket, CAST(sum(n1) AS BIGINT) AS total FROM rec GROUP BY 1, 2)
"""

N1_TRUNCATION_LOSS_SQL = TAX_SQL_PRELUDE + """
SELECT state, bracket, CAST(sum(n1) AS BIGINT) AS total,
       coalesce(sum(TRY_CAST(n1_text AS DOUBLE)), 0.0) AS exact_total,
       coalesce(sum(TRY_CAST(n1_text AS DOUBLE)), 0.0) - CAST(sum(n1) AS DOUBLE) AS loss
FROM rec GROUP BY state, bracket
"""

ZIPCODE_AMOUNTS_SQL = TAX_SQL_PRELUDE + """,
amounts AS (
  SELECT f[2] AS state, f[3] AS zipcode, n1,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(f[7] AS DECIMAL(38, 18)) END AS amount
  FROM td WHERE NOT is_header AND n1 IS NOT NULL
),
sums AS (
  SELECT state, zipcode, CAST(coalesce(sum(n1) FILTER (WHERE amount IS NOT NULL), 0) AS BIGINT) AS returns,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount, count(*) FILTER (WHERE amount IS NULL) AS skipped
  FROM amounts GROUP BY state, zipcode
)
SELECT state, zipcode, returns, amount, CASE WHEN returns <> 0 THEN amount / returns END AS mean_amount, skipped FROM sums
"""
