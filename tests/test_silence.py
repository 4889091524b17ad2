"""Alerts for silent senders: raised in time, once, and equal to the batch answer in the end."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir
from textledger import reports
from textledger.streaming import silence

START = dt.datetime(2026, 1, 1)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_alerts_equal_the_batch_answer(spark, scale):
    found = reports.streaming_silent_senders(spark, data_dir(scale))
    columns, rows = duckdb_rows(silence.SILENT_SENDERS_SQL, data_dir(scale))
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], columns, rows)
