"""Output lines of the batch jobs, as ``(pos, line)`` tables ready to be written.

Two conventions exist: tab-separated key/value lines, count first for words
(``3<TAB>cat``, ``2<TAB>31``, ``AL,1<TAB>1540``, ``MeanVoter<TAB>9``), and
tuple lines (``(cat,3)``, ``(2,31)``, ``(AL,1,1540)``) or a bare value
(``15``). Keys are written as they are, even when
they hold a comma or a tab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textledger.plans import corpus, tax, voters

TAB = "\t"


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def tab_line(*cols: str) -> Column:
    """Columns joined by one tab."""
    return F.concat_ws(TAB, *[_text(c) for c in cols])


def tuple_line(*cols: str) -> Column:
    """``(a,b,...)``: columns joined by commas inside parentheses."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_text(c) for c in cols]), F.lit(")"))


def count_first_lines(ranked: DataFrame, key: str) -> DataFrame:
    """``(pos, line)`` with ``line = cnt<TAB>key``."""
    return ranked.select("pos", tab_line("cnt", key).alias("line"))


def key_count_tuples(ranked: DataFrame, key: str) -> DataFrame:
    """``(pos, line)`` with ``line = (key,cnt)``."""
    return ranked.select("pos", tuple_line(key, "cnt").alias("line"))


def district_tab_lines(totals: DataFrame) -> DataFrame:
    """``(pos, line)`` with ``line = district<TAB>voters``."""
    return totals.select("pos", tab_line("district", "voters").alias("line"))


def district_tuples(totals: DataFrame) -> DataFrame:
    """``(pos, line)`` with ``line = (district,voters)``."""
    return totals.select("pos", tuple_line("district", "voters").alias("line"))


def state_bracket_tab_lines(totals: DataFrame) -> DataFrame:
    """``(pos, line)`` with ``line = state,bracket<TAB>total``."""
    key = F.concat(F.col("state"), F.lit(","), F.col("bracket"))
    return totals.select("pos", F.concat(key, F.lit(TAB), _text("total")).alias("line"))


def state_bracket_tuples(totals: DataFrame) -> DataFrame:
    """``(pos, line)`` with ``line = (state,bracket,total)``."""
    return totals.select("pos", tuple_line("state", "bracket", "total").alias("line"))


def labelled_mean_line(mean: DataFrame) -> DataFrame:
    """``(line)`` with ``line = MeanVoter<TAB>mean`` (no row when there is no mean)."""
    return mean.select(tab_line("label", "mean_voters").alias("line"))


def bare_value_line(mean: DataFrame) -> DataFrame:
    """``(line)`` with the mean as a bare decimal number."""
    return mean.select(_text("mean_voters").alias("line"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

WORD_FREQUENCY_TAB_TEXT_SQL = (
    "SELECT pos, CAST(cnt AS VARCHAR) || chr(9) || word AS line FROM (" + corpus.WORD_FREQUENCY_SQL + ")"
)
WORD_FREQUENCY_TUPLE_TEXT_SQL = (
    "SELECT pos, '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM (" + corpus.WORD_FREQUENCY_SQL + ")"
)
WORD_PAIR_TAB_TEXT_SQL = (
    "SELECT pos, CAST(cnt AS VARCHAR) || chr(9) || pair AS line FROM (" + corpus.WORD_PAIR_FREQUENCY_SQL + ")"
)
WORD_PAIR_TUPLE_TEXT_SQL = (
    "SELECT pos, '(' || pair || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM (" + corpus.WORD_PAIR_FREQUENCY_SQL + ")"
)
DISTRICT_TOTALS_TAB_TEXT_SQL = (
    "SELECT pos, district || chr(9) || CAST(voters AS VARCHAR) AS line FROM (" + voters.DISTRICT_VOTER_TOTALS_SQL + ")"
)
DISTRICT_TOTALS_TUPLE_TEXT_SQL = (
    "SELECT pos, '(' || district || ',' || CAST(voters AS VARCHAR) || ')' AS line FROM ("
    + voters.DISTRICT_VOTER_TOTALS_CODE_FILTER_SQL
    + ")"
)
MEAN_PER_RECORD_TAB_TEXT_SQL = (
    "SELECT label || chr(9) || CAST(mean_voters AS VARCHAR) AS line FROM (" + voters.MEAN_VOTERS_PER_RECORD_SQL + ")"
)
MEAN_PER_DISTRICT_VALUE_TEXT_SQL = (
    "SELECT CAST(mean_voters AS VARCHAR) AS line FROM (" + voters.MEAN_VOTERS_PER_DISTRICT_SQL + ")"
)
STATE_BRACKET_TAB_TEXT_SQL = (
    "SELECT pos, state || ',' || bracket || chr(9) || CAST(total AS VARCHAR) AS line FROM ("
    + tax.STATE_BRACKET_TOTALS_FIELD_HEADER_SQL
    + ")"
)
STATE_BRACKET_TUPLE_TEXT_SQL = (
    "SELECT pos, '(' || state || ',' || bracket || ',' || CAST(total AS VARCHAR) || ')' AS line FROM ("
    + tax.STATE_BRACKET_TOTALS_SQL
    + ")"
)
