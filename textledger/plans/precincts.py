"""The history of every precinct's district and registered voters, as return files land.

A precinct is a ``(county, precinct)``. Its state at a landing time is the last
valid line of the files first delivered at that time (greatest path, then line
number). A state equal to the one before adds nothing; any other starts a new
version and ends the one before.

A later run reads only files that no run has taken in, whenever they landed, and
rebuilds the versions of the precincts they name. For this, the table also keeps
the states that start no version: a state that lands late may part two equal ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textledger.operators import records
from textledger.operators.joins import spread_join
from textledger.plans import voters
from textledger.sources.tables import kept_table
from textledger.streaming.keyed_table import KeyedTable

PRECINCT = ["county", "precinct"]
HISTORY_COLUMNS = [*PRECINCT, "district", "voters", "valid_from", "valid_to"]
STATE_SCHEMA = (
    "county string, precinct string, valid_from timestamp, district string, voters bigint, path string, line_no bigint, "
    "valid_to timestamp, starts_version boolean"
)


def first_landings(manifest: DataFrame) -> DataFrame:
    """``(path, landed_at)``: when each voter file was first delivered."""
    return manifest.where("dataset = 'voters'").groupBy("path").agg(F.min("landed_at").alias("landed_at"))


def precinct_states(lines: DataFrame, landings: DataFrame) -> DataFrame:
    """``(county, precinct, valid_from, district, voters, path, line_no)``: every valid line with its file's landing time."""
    dated = spread_join(records.voter_records(lines), landings, "path", "line_no")
    return dated.select(*PRECINCT, F.col("landed_at").alias("valid_from"), "district", "voters", "path", "line_no")


def versions(states: DataFrame) -> DataFrame:
    """One state per precinct and landing time, whether it starts a version, and when the next version starts.

    Copies of a line agree, so the maximum needs no deduplication first.
    """
    last = F.max_by(F.struct("district", "voters", "path", "line_no"), F.struct("path", "line_no")).alias("state")
    single = states.groupBy(*PRECINCT, "valid_from").agg(last).select(*PRECINCT, "valid_from", "state.*")
    in_order = Window.partitionBy(*PRECINCT).orderBy("valid_from")
    state = F.struct("district", "voters")
    starts = ~state.eqNullSafe(F.lag(state).over(in_order))
    flagged = single.withColumn("starts_version", starts)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    return flagged.withColumn("valid_to", F.min(F.when(F.col("starts_version"), F.col("valid_from"))).over(later))


class PrecinctHistory:
    """The history table under ``root``; each run takes in the files that none has taken in before."""

    def __init__(self, spark: SparkSession, root: str):
        self.states = KeyedTable(spark, root + "/states", [*PRECINCT, "valid_from"])
        self.files = KeyedTable(spark, root + "/files", ["path"])

    def take_in(self, lines: DataFrame, manifest: DataFrame) -> bool:
        """Add all new files that are announced and have lines; False if there are none.

        A run that stops before it has listed its files is repeated by the next one, with the same result.
        """
        arrived = first_landings(manifest).join(lines.select("path").distinct(), "path", "left_semi")
        new = kept_table(arrived.join(self.files.read("path string, landed_at timestamp"), "path", "left_anti"), "new-files")
        if new.isEmpty():
            return False
        states = precinct_states(lines, new)
        if self.states.last_committed() is not None:
            known = self.states.read(STATE_SCHEMA)
            named = known.join(states.select(*PRECINCT).distinct(), PRECINCT, "left_semi")
            states = states.unionByName(named.select(*states.columns))
        for table, rows in ((self.states, versions(states)), (self.files, new)):
            last = table.last_committed()
            table.upsert(0 if last is None else last + 1, rows)
        return True

    def read(self) -> DataFrame:
        """``(county, precinct, district, voters, valid_from, valid_to)``; the current version has no ``valid_to``."""
        return self.states.read(STATE_SCHEMA).where("starts_version").select(*HISTORY_COLUMNS)


def precinct_history(spark: SparkSession, lines: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Take in every file that the history under ``root`` doesn't hold yet and return the history."""
    history = PrecinctHistory(spark, root)
    history.take_in(lines, manifest)
    return history.read()


# Reference SQL (DuckDB): the history after all files.
PRECINCT_HISTORY_SQL = voters.VOTER_SQL_PRELUDE + """,
landings AS (SELECT path, min(landed_at) AS landed_at FROM source_files WHERE dataset = 'voters' GROUP BY path),
states AS (
  SELECT county, precinct, district, voters, landed_at,
         lag(district) OVER w AS old_district, lag(voters) OVER w AS old_voters
  FROM (
    SELECT *, row_number() OVER (PARTITION BY county, precinct, landed_at ORDER BY path DESC, line_no DESC) AS place
    FROM rec JOIN landings USING (path))
  WHERE place = 1
  WINDOW w AS (PARTITION BY county, precinct ORDER BY landed_at)
)
SELECT county, precinct, district, voters, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY county, precinct ORDER BY landed_at) AS valid_to
FROM states WHERE district IS DISTINCT FROM old_district OR voters IS DISTINCT FROM old_voters
"""
