"""Alerts for senders that stay silent for much longer than they usually do.

A sender's usual interval is the mean time between its landings so far, which
follows from their number and the first and last of them. So one small row per
sender is all that a micro-batch needs of the past. After each micro-batch, the
latest landing of any sender tells how far the stream has come: senders whose
alert time lies before it get an alert, which stays open until they resume.

Both tables are read as they were before the micro-batch, so a replayed one
gives the same rows and no alert is raised twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textledger.operators.joins import spread_join
from textledger.operators.ranking import with_position
from textledger.sources.tables import kept_table
from textledger.streaming.keyed_table import KeyedTable
from textledger.streaming.running import run_batches

#: Landings from which on a sender has a usual interval, and how many of those it may stay silent.
KNOWN_FROM, PATIENCE = 11, 4
SENDER_SCHEMA = "sender string, landings bigint, first_landed timestamp, last_landed timestamp, alert_at timestamp"
ALERT_SCHEMA = "sender string, last_landed timestamp, alert_at timestamp, resumed_at timestamp"


def start_silence_alerts(
    deliveries: DataFrame, senders: KeyedTable, alerts: KeyedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``alerts`` (by ``sender`` and ``last_landed``) and ``senders`` (by ``sender``) current.

    Deliveries arrive in order of ``landed_at``; one that lands no later than what its sender had delivered in an
    earlier micro-batch changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = senders.read(SENDER_SCHEMA, before=batch_id)
        landings = kept_table(_numbered(batch, known), "landings")
        current = kept_table(_latest(landings, known), "senders")
        raised = alerts.read(ALERT_SCHEMA, before=batch_id)
        alerts.upsert(batch_id, _ended(landings).unionByName(_open(current, raised)))
        senders.upsert(batch_id, current)

    return run_batches(deliveries.select("sender", "landed_at"), checkpoint, handle, "append", available_now)


def _alert_time(landings: Column, first: Column, last: Column) -> Column:
    """When silence after the landing ``last`` becomes unusual, in whole microseconds; null for new senders."""
    span = F.unix_micros(last) - F.unix_micros(first)
    wait = F.call_function("div", PATIENCE * span, landings - 1)
    return F.when(landings >= KNOWN_FROM, F.timestamp_micros(F.unix_micros(last) + wait))


def _numbered(batch: DataFrame, known: DataFrame) -> DataFrame:
    """``(sender, landings, first_landed, last_landed, alert_at, next_landed)`` for each new landing and the one before."""
    news = spread_join(batch.distinct(), known, "sender", "landed_at", "left")
    news = news.where(F.col("last_landed").isNull() | (F.col("landed_at") > F.col("last_landed")))
    news = news.select("sender", "landed_at", F.lit(None).cast("bigint").alias("landings"), "first_landed")
    before = known.join(batch.select("sender").distinct(), "sender")
    before = before.select("sender", F.col("last_landed").alias("landed_at"), "landings", "first_landed")
    # A sender may have most of the rows, so landings are numbered over all senders at once.
    placed = kept_table(with_position(news.unionByName(before), [F.col("sender").asc(), F.col("landed_at").asc()], "place"), "placed")
    starts = placed.groupBy("sender").agg(
        F.min("place").alias("start"),
        F.coalesce(F.max("landings"), F.lit(1)).alias("number"),
        F.coalesce(F.min("first_landed"), F.min("landed_at")).alias("first"),
    )
    following = placed.select(F.col("sender").alias("of"), (F.col("place") - 1).alias("place"), F.col("landed_at").alias("next_landed"))
    joined = placed.drop("landings", "first_landed").join(following, "place", "left")
    numbered = spread_join(joined, starts, "sender", "place")
    number = F.col("number") + F.col("place") - F.col("start")
    return numbered.select(
        "sender",
        number.alias("landings"),
        F.col("first").alias("first_landed"),
        F.col("landed_at").alias("last_landed"),
        _alert_time(number, F.col("first"), F.col("landed_at")).alias("alert_at"),
        F.when(F.col("of") == F.col("sender"), F.col("next_landed")).alias("next_landed"),
    )


def _latest(landings: DataFrame, known: DataFrame) -> DataFrame:
    """All senders as they are after the micro-batch."""
    changed = landings.where("next_landed IS NULL").drop("next_landed")
    return changed.unionByName(known.join(changed, "sender", "left_anti"))


def _ended(landings: DataFrame) -> DataFrame:
    """Silences that a later landing has ended."""
    return landings.where("next_landed > alert_at").select(
        "sender", "last_landed", "alert_at", F.col("next_landed").alias("resumed_at")
    )


def _open(current: DataFrame, raised: DataFrame) -> DataFrame:
    """New alerts for senders that are silent now."""
    latest = current.agg(F.max("last_landed")).head()[0]
    silent = current.where(F.col("alert_at") < F.lit(latest).cast("timestamp")).select("sender", "last_landed", "alert_at")
    new = silent.join(raised, ["sender", "last_landed"], "left_anti")
    return new.withColumn("resumed_at", F.lit(None).cast("timestamp"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Once every row has arrived, the alerts equal the batch answer.

SILENT_SENDERS_SQL = """
WITH landings AS (
  SELECT sender, landed_at, row_number() OVER w AS n, first_value(landed_at) OVER w AS first_landed,
         lead(landed_at) OVER w AS resumed_at
  FROM (SELECT DISTINCT sender, landed_at FROM source_files)
  WINDOW w AS (PARTITION BY sender ORDER BY landed_at)
),
timed AS (
  SELECT *, make_timestamp(epoch_us(landed_at) + 4 * (epoch_us(landed_at) - epoch_us(first_landed)) // (n - 1)) AS alert_at
  FROM landings WHERE n >= 11
)
SELECT sender, landed_at::TIMESTAMP AS last_landed, alert_at, resumed_at::TIMESTAMP AS resumed_at FROM timed
WHERE coalesce(resumed_at, (SELECT max(landed_at) FROM source_files))::TIMESTAMP > alert_at
"""
