"""Ingest runs end to end on the smallest tables, and their failure and retry rules."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from pennant.operators import ingest, runs, views
from pennant.plans import ingest_jobs, page_jobs
from pennant.sources.tables import read_table

NOW = dt.datetime(2026, 12, 20, 6, 0, 0)


def _inputs(spark, folder):
    dims = {n: read_table(spark, folder, n) for n in ("league_dim", "team_dim", "player_dim")}
    return read_table(spark, folder, "captures"), read_table(spark, folder, "robots_files"), dims


def test_unknown_source_fails_before_a_run_starts():
    with pytest.raises(ValueError):
        ingest.Scope("no_such_site")


def test_run_then_retry_is_idempotent(spark, sf0001):
    caps, robots, dims = _inputs(spark, sf0001)
    store = tempfile.mkdtemp(prefix="ingest-store-")
    first = ingest_jobs.run(spark, caps, robots, dims, store, ingest.Scope(), run_id="run-a",
                            now=NOW)
    summary = {r["source"]: r for r in first.collect()}
    assert summary["total"]["status"] == "success"

    ledger = runs.run_ledger(read_table(spark, store, "run_events")).collect()
    assert [(r["run_id"], r["status"]) for r in ledger] == [("run-a", "success")]

    def stored():
        return {t: read_table(spark, store, t).count()
                for t in ("standing_snaps", "game_snaps", "stat_snaps", "issue_log")}

    counts = stored()
    assert counts["standing_snaps"] == summary["total"]["standings"]
    assert counts["game_snaps"] == summary["total"]["games"]
    assert counts["stat_snaps"] == summary["total"]["player_stats"]
    assert counts["issue_log"] == summary["total"]["issues"]

    # the current views of the store show exactly this run's rows whose league is stored
    views.register_views(spark, store)
    assert spark.table("current_standings").count() == counts["standing_snaps"]

    # a retry of the same run, merging into the store's own dimensions, replaces its
    # rows instead of adding to them
    stored_dims = {n: read_table(spark, store, n) for n in ("league_dim", "team_dim", "player_dim")}
    dim_rows = {n: df.count() for n, df in stored_dims.items()}
    ingest_jobs.run(spark, caps, robots, stored_dims, store, ingest.Scope(), run_id="run-a",
                    now=NOW)
    assert stored() == counts
    assert {n: read_table(spark, store, n).count() for n in dim_rows} == dim_rows


def test_disabled_sources_are_left_out_of_a_run_over_all(spark, sf0001):
    caps, robots, _ = _inputs(spark, sf0001)
    off = {"rseq": False, "bc_football": False, "bc_basketball": False}
    payload = ingest.run_payload(spark, caps, robots, ingest.Scope(), 2026, enabled=off)
    assert {r["source"] for r in payload.leagues.select("source").distinct().collect()} == {"hmhshl"}
    # a run over one source ignores the switch
    one = ingest.run_payload(spark, caps, robots, ingest.Scope("rseq"), 2026, enabled=off)
    assert {r["source"] for r in one.leagues.select("source").distinct().collect()} == {"rseq"}


def test_run_labels():
    assert ingest.Scope().label == "all"
    assert ingest.Scope("hmhshl").label == "hmhshl"
    assert ingest.Scope("bc_football", "100000").label == "bc_football:100000"
    with pytest.raises(ValueError):
        ingest.Scope(None, "100000")


def test_hockey_run_for_another_league_warns_and_adds_nothing(spark, sf0001):
    caps, robots, _ = _inputs(spark, sf0001)
    payload = ingest.run_payload(spark, caps, robots, ingest.Scope("hmhshl", "other-league"), 2026)
    issues = payload.issues.collect()
    assert [(r["severity"], r["source_league_id"]) for r in issues] == [("warning", "other-league")]
    assert payload.standings.count() == 0 and payload.leagues.count() == 0


def test_failed_league_run_publishes_only_its_error(spark, sf0001):
    caps, robots, dims = _inputs(spark, sf0001)
    store = tempfile.mkdtemp(prefix="failed-store-")
    # a league id no page of the archive belongs to, so its entry page cannot be fetched
    out = ingest_jobs.run(spark, caps, robots, dims, store, ingest.Scope("bc_football", "999999"),
                          run_id="run-f", now=NOW)
    assert [r["status"] for r in out.collect()] == ["failed"]
    ledger = runs.run_ledger(read_table(spark, store, "run_events")).collect()
    assert [(r["run_id"], r["label"], r["status"]) for r in ledger] == [
        ("run-f", "bc_football:999999", "failed")]
    issues = read_table(spark, store, "issue_log").collect()
    assert [(r["severity"], r["source_league_id"]) for r in issues] == [("error", "999999")]
    assert read_table(spark, store, "standing_snaps").count() == 0
    views.register_views(spark, store)
    assert spark.table("current_standings").count() == 0
    with pytest.raises(ingest_jobs.RunFailed):
        ingest_jobs.run(spark, caps, robots, dims, store, ingest.Scope("bc_football", "999999"),
                        run_id="run-g", now=NOW, raise_on_failure=True)


def test_run_that_breaks_is_closed_as_failed(spark, sf0001, monkeypatch):
    caps, robots, dims = _inputs(spark, sf0001)
    store = tempfile.mkdtemp(prefix="broken-store-")

    def no_space(*args):
        raise OSError("no space left")

    monkeypatch.setattr(ingest_jobs, "persist", no_space)
    with pytest.raises(OSError):
        ingest_jobs.run(spark, caps, robots, dims, store, ingest.Scope("rseq"), run_id="run-b", now=NOW)
    ledger = runs.run_ledger(read_table(spark, store, "run_events")).collect()
    assert [(r["run_id"], r["status"]) for r in ledger] == [("run-b", "failed")]
    issues = read_table(spark, store, "issue_log").collect()
    assert [(r["source"], r["severity"], r["message"]) for r in issues] == [
        ("rseq", "error", "OSError: no space left")]


def test_records_of_failed_leagues_are_dropped(spark, sf001):
    standings = page_jobs.html_standings(spark, sf001)
    bad = standings.filter("source = 'bc_football'").agg({"league_id": "min"}).first()[0]
    leagues = spark.createDataFrame([("bc_football", bad, True), ("bc_basketball", bad, False)],
                                    "source string, league_id string, failed boolean")
    kept = page_jobs.surviving_records(spark, sf001, leagues)
    left = standings.filter(f"source <> 'hmhshl' and not (source = 'bc_football' and league_id = '{bad}')")
    assert 0 < kept["standings"].count() == left.count()
    assert all(df.filter(f"source = 'bc_football' and league_id = '{bad}'").isEmpty() for df in kept.values())
