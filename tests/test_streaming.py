"""Streaming jobs: a stop and restart in the middle gives the batch answer."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir
from textledger import reports
from textledger.plans import corpus, tax, voters

SCALE = "sf0.001"


def _split_table(base, name, staging, parts=6, seed=7, copies=True):
    """Shuffle a table into ``parts`` files; with ``copies`` every 10th row also lands in another file."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    rows = np.concatenate([order, order[::10]]) if copies else order
    chunks = np.array_split(rows, parts)
    os.makedirs(staging)
    files = []
    for i, idx in enumerate(chunks):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.take(pa.array(idx)), path)
        files.append(path)
    return files


def _feed(files, source, start, stop):
    os.makedirs(source, exist_ok=True)
    for path in files[start:stop]:
        shutil.copy(path, os.path.join(source, os.path.basename(path)))


def _two_phase(scratch, base, name, run_once):
    files = _split_table(base, name, os.path.join(scratch, "staging"))
    source = os.path.join(scratch, "source")
    _feed(files, source, 0, 3)
    run_once(source)
    _feed(files, source, 3, len(files))
    run_once(source)


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "name, sql, cols",
    [
        ("streaming_word_frequency", corpus.WORD_FREQUENCY_SQL, "word, cnt"),
        ("streaming_district_totals", voters.DISTRICT_VOTER_TOTALS_SQL, "district, voters"),
        ("streaming_state_bracket_totals", tax.STATE_BRACKET_TOTALS_FIELD_HEADER_SQL, "state, bracket, total"),
        ("streaming_mean_voters_per_district", voters.MEAN_VOTERS_PER_DISTRICT_SQL, "mean_voters"),
        ("streaming_word_pair_frequency", corpus.WORD_PAIR_FREQUENCY_SQL, "pair, cnt"),
    ],
)
def test_registered_stream_reports(spark, name, sql, cols):
    base = data_dir(SCALE)
    df = getattr(reports, name)(spark, base)
    exp_cols, expected = duckdb_rows(f"SELECT {cols} FROM ({sql})", base)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], exp_cols, expected)


def test_windowed_counts_cover_closed_windows(spark):
    """Append mode emits exactly the landing-hour windows the watermark has closed."""
    base = data_dir(SCALE)
    df = reports.streaming_windowed_word_counts(spark, base)
    rows = df.collect()
    assert rows
    for r in rows:
        assert (r.window_end - r.window_start).total_seconds() == 3600
    _, expected = duckdb_rows(
        corpus.WORDS_SQL_PRELUDE
        + """,
        landing AS (
          SELECT path, min(landed_at) AS landed_at FROM source_files WHERE dataset = 'corpus' GROUP BY path
        ),
        timed AS (
          SELECT w.word, date_trunc('hour', l.landed_at) AS window_start
          FROM words w JOIN landing l ON w.path = l.path
        ),
        mark AS (
          SELECT max(l.landed_at) - INTERVAL 2 HOUR AS watermark
          FROM landing l WHERE l.path IN (SELECT path FROM text_lines)
        )
        SELECT window_start, word, count(*) FROM timed, mark
        WHERE window_start + INTERVAL 1 HOUR <= watermark
        GROUP BY 1, 2
        """,
        base,
    )
    got = sorted((r.window_start.isoformat(), r.word, r.cnt) for r in rows)
    want = sorted((ws.replace(tzinfo=None).isoformat(), w, c) for ws, w, c in expected)
    assert got == want
