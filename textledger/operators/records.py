"""Typed records from comma-separated return files, with rejects kept aside.

Voter lines are ``district,precinct,county,voters[,...]``; a header line has
``Code for district`` as its first field. Tax lines are
``fips,state,zipcode,bracket,n1[,...]`` where ``n1`` is decimal text cut to the
integer before its first dot; a header has ``STATE`` as field 1 or ``N1`` as
field 4.

Headers can be recognised two ways: by the exact field (``by_field``) or, more
loosely, by dropping every line that merely contains the marker text
(``by_substring``), which also drops data lines that happen to mention it.
``kept`` leaves headers among the rows for callers that tell them apart later.

Every function is a narrow projection or filter over the lines, so it runs in
the scan's stage and keeps the scan's column pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textledger.functions.fields import field, select_measure, split_fields, truncate_measure

# Header markers of the voter files: first-field text and the substring test.
VOTER_HEADER_FIELD0 = "Code for district"
VOTER_HEADER_SUBSTRING = "Code"
VOTER_MIN_FIELDS = 4

# Header markers of the tax files: field 1, field 4 and the substring test.
TAX_HEADER_FIELD1 = "STATE"
TAX_HEADER_FIELD4 = "N1"
TAX_HEADER_SUBSTRING = "STATE"
TAX_MIN_FIELDS = 5

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

BY_FIELD = "by_field"
BY_SUBSTRING = "by_substring"
KEPT = "kept"


def _fields() -> Column:
    return split_fields(F.col("line"))


VOTER_HEADER_MARKERS = {0: VOTER_HEADER_FIELD0}
TAX_HEADER_MARKERS = {1: TAX_HEADER_FIELD1, 4: TAX_HEADER_FIELD4}


def header_test(fields: Column, markers: dict[int, str]) -> Column:
    """True when any listed field equals its marker text exactly (missing fields never match)."""
    tests = [F.coalesce(field(fields, i) == F.lit(text), F.lit(False)) for i, text in markers.items()]
    result = tests[0]
    for t in tests[1:]:
        result = result | t
    return result


def is_voter_header(fields: Column) -> Column:
    return header_test(fields, VOTER_HEADER_MARKERS)


def is_tax_header(fields: Column) -> Column:
    return header_test(fields, TAX_HEADER_MARKERS)


def drop_header_by_field(df: DataFrame, markers: dict[int, str], fields: str = "_f") -> DataFrame:
    """Drop every row in which a listed field equals its marker, repeated headers included."""
    return df.filter(~header_test(F.col(fields), markers))


def drop_lines_containing(df: DataFrame, marker: str) -> DataFrame:
    """Drop every line containing ``marker`` (case-sensitive), data lines included."""
    return df.filter(~F.col("line").contains(marker))


def _drop_headers(lines: DataFrame, markers: dict[int, str], substring: str, headers: str) -> DataFrame:
    if headers == BY_FIELD:
        return drop_header_by_field(lines, markers)
    if headers == BY_SUBSTRING:
        return drop_lines_containing(lines, substring)
    if headers == KEPT:
        return lines
    raise ValueError(f"unknown header test {headers!r}")


def classify_voter_lines(lines: DataFrame, headers: str = BY_FIELD) -> DataFrame:
    """Data lines with ``district, precinct, county, voters`` and a ``reason`` (null when valid)."""
    with_fields = lines.withColumn("_f", _fields())
    data = _drop_headers(with_fields, VOTER_HEADER_MARKERS, VOTER_HEADER_SUBSTRING, headers)
    voters = select_measure(F.col("_f"), 3)
    reason = (
        F.when(F.size("_f") < VOTER_MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(voters.isNull(), F.lit(BAD_NUMBER))
    )
    return data.select(
        *[c for c in lines.columns],
        field(F.col("_f"), 0).alias("district"),
        field(F.col("_f"), 1).alias("precinct"),
        field(F.col("_f"), 2).alias("county"),
        voters.alias("voters"),
        reason.alias("reason"),
    )


def voter_line_kinds(lines: DataFrame) -> DataFrame:
    """``(path, line_no, kind, voters)`` with kind ``header``, ``record`` or ``reject`` (headers by field)."""
    fields = _fields()
    voters = select_measure(fields, 3)
    valid = (F.size(fields) >= VOTER_MIN_FIELDS) & voters.isNotNull()
    kind = F.when(is_voter_header(fields), F.lit("header")).when(valid, F.lit("record")).otherwise(F.lit("reject"))
    return lines.select(
        "path", "line_no", kind.alias("kind"), F.when(kind == F.lit("record"), voters).alias("voters")
    )


def voter_records(lines: DataFrame, headers: str = BY_FIELD) -> DataFrame:
    """Valid voter records ``(path, line_no, district, precinct, county, voters)``."""
    classified = classify_voter_lines(lines, headers)
    return classified.filter(F.col("reason").isNull()).select(
        "path", "line_no", "district", "precinct", "county", "voters"
    )


def voter_rejects(lines: DataFrame, headers: str = BY_FIELD) -> DataFrame:
    """Invalid voter data lines ``(path, line_no, line, reason)``."""
    classified = classify_voter_lines(lines, headers)
    return classified.filter(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def classify_tax_lines(lines: DataFrame, headers: str = BY_FIELD) -> DataFrame:
    """Data lines with ``state, zipcode, bracket, n1_text, n1`` and a ``reason`` (null when valid)."""
    with_fields = lines.withColumn("_f", _fields())
    data = _drop_headers(with_fields, TAX_HEADER_MARKERS, TAX_HEADER_SUBSTRING, headers)
    n1_text = field(F.col("_f"), 4)
    n1 = truncate_measure(n1_text)
    reason = F.when(F.size("_f") < TAX_MIN_FIELDS, F.lit(TOO_FEW_FIELDS)).when(n1.isNull(), F.lit(BAD_NUMBER))
    return data.select(
        *[c for c in lines.columns],
        field(F.col("_f"), 1).alias("state"),
        field(F.col("_f"), 2).alias("zipcode"),
        field(F.col("_f"), 3).alias("bracket"),
        n1_text.alias("n1_text"),
        n1.alias("n1"),
        reason.alias("reason"),
    )


def tax_records(lines: DataFrame, headers: str = BY_FIELD) -> DataFrame:
    """Valid tax records ``(path, line_no, state, zipcode, bracket, n1_text, n1)``."""
    classified = classify_tax_lines(lines, headers)
    return classified.filter(F.col("reason").isNull()).select(
        "path", "line_no", "state", "zipcode", "bracket", "n1_text", "n1"
    )


def tax_rejects(lines: DataFrame, headers: str = BY_FIELD) -> DataFrame:
    """Invalid tax data lines ``(path, line_no, line, reason)``."""
    classified = classify_tax_lines(lines, headers)
    return classified.filter(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def header_casualties(voter_lines: DataFrame, tax_lines: DataFrame) -> DataFrame:
    """Data lines that the substring header tests drop but the field tests keep.

    Returns ``(dataset, path, line_no, line)``.
    """
    vf = split_fields(F.col("line"))
    voters = voter_lines.filter(F.col("line").contains(VOTER_HEADER_SUBSTRING) & ~is_voter_header(vf))
    tf = split_fields(F.col("line"))
    tax = tax_lines.filter(F.col("line").contains(TAX_HEADER_SUBSTRING) & ~is_tax_header(tf))
    return voters.select(F.lit("voters").alias("dataset"), "path", "line_no", "line").unionByName(
        tax.select(F.lit("tax").alias("dataset"), "path", "line_no", "line")
    )


# Reference SQL (DuckDB) for the header-filter casualties over the same tables.
HEADER_FILTER_CASUALTIES_SQL = """
SELECT 'voters' AS dataset, path, line_no, line FROM (SELECT DISTINCT path, line_no, line FROM voter_lines)
WHERE strpos(line, 'Code') > 0 AND string_split(line, ',')[1] IS DISTINCT FROM 'Code for district'
UNION ALL
SELECT 'tax', path, line_no, line FROM (SELECT DISTINCT path, line_no, line FROM tax_lines)
WHERE strpos(line, 'STATE') > 0
  AND string_split(line, ',')[2] IS DISTINCT FROM 'STATE'
  AND string_split(line, ',')[5] IS DISTINCT FROM 'N1'
"""
