"""Repairs and rebuilt history on small stores made up here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pytest

from pennant.operators import audits
from pennant.sources.tables import SCHEMAS, read_table

T = dt.datetime(2026, 1, 1, 12, 0, 0)
HOUR = dt.timedelta(hours=1)


def store(spark, tables):
    folder = tempfile.mkdtemp(prefix="store-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def standing(id_, run, team="t1"):
    return (id_, 0, run, "l1", team, 1, 2, 1, 1, 2.0, "{}", T)


def rows_of(spark, folder, name):
    return sorted(map(tuple, read_table(spark, folder, name).collect()), key=str)


@pytest.fixture
def crashed(spark):
    """One finished, one failed and two broken runs; rows of a run that has no events."""
    events = [(1, "ok", "all", "start", "running", T, None), (2, "ok", "all", "finish", "success", T + HOUR, "{}"),
              (3, "bad", "rseq", "start", "running", T, None), (4, "bad", "rseq", "finish", "failed", T + HOUR, "{}"),
              (5, "cut", "rseq:L:1", "start", "running", T, None), (5, "cut", "rseq:L:1", "start", "running", T, None),
              (6, "gone", "all", "start", "running", T + HOUR, None)]
    return store(spark, {
        "run_events": events,
        "standing_snaps": [standing(k, run) for k, run in zip("abcde", ["ok", "bad", "cut", "cut", "none"], strict=True)],
        "game_snaps": [("g", 0, "cut", "l1", None, None, "A", "B", 1, 2, None, None, "{}", T)],
        "stat_snaps": [("p", 0, "ok", "l1", None, "Kim", None, "s", 1, *[None] * 5, "{}", T)],
        "issue_log": [("i", 4, "cut", "rseq", None, "info", "note", None, T)]})


PAGE = "https://www.gridiron-bc.test/leagues/standings.cfm?leagueID=5"


def page(id_, at, *teams, url=PAGE, status=200):
    """A made-up standings page."""
    cells = "".join(f"<tr><td>{k}</td><td>{t}</td><td>3</td></tr>" for k, t in enumerate(teams, 1))
    body = f"<table><tr><th>#</th><th>Team</th><th>GP</th></tr>{cells}</table>"
    return (id_, url, "html", "bc_football", status, at, body if status == 200 else None)


def test_drops_are_followed_across_batches():
    rows = [("all", "l1", "games", n, k) for n, k in ((6, 9), (5, 3), (4, 5), (2, 5), (1, 8))] + [("all", "l2", "games", 6, 2)]
    names = ["label", "league_id", "kind", "number", "records"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True))]) for r in rows]
    found = [tuple(r.values())[3:] for b in audits._drops(iter(batches)) for r in b.to_pylist()]
    assert found == [(7, 9, 0, None), (5, 5, 3, 6), (3, 5, 0, 4), (2, 8, 5, 6), (7, 2, 0, None)]
