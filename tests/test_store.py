"""Current views, ledger rules, merges and the run store on small stores built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pennant.operators import merge, runs, views
from pennant.sources.tables import SCHEMAS, check_schema, read_table

T = dt.datetime(2026, 1, 1, 12, 0, 0)


def _store(spark, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="store-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def _events(*runs_):
    rows, eid = [], 0
    for run_id, label, start, finish, status in runs_:
        eid += 1
        rows.append((eid, run_id, label, "start", "running", start, None))
        if finish is not None:
            eid += 1
            rows.append((eid, run_id, label, "finish", status, finish, "{}"))
    return rows


def _one_run_store(spark, extra_events=()):
    # a made-up store with one league, team, standing, game and player statistic
    return _store(spark, {
        "run_events": _events(("run-1", "rseq", T, T + dt.timedelta(minutes=1), "success"),
                              *extra_events),
        "league_dim": [("league-1", "rseq", "L1", "basketball", "QC", "2026", "Lake Cup",
                        '{"x":1}', T, T)],
        "team_dim": [("team-1", "league-1", "T1", "Herons", "HE", T, T)],
        "player_dim": [("player-1", "rseq", "player-key-1", "P1", "Kim Lo", "team-1", T, T)],
        "standing_snaps": [("s1", 0, "run-1", "league-1", "team-1", 3, 7, 4, 3, 9.5, "{}", T)],
        "game_snaps": [("g1", 0, "run-1", "league-1", "game-1", "Fri 7:15", "Herons", "Otters", 41,
                        38, "FINAL", "Pool Street", "{}", T)],
        "stat_snaps": [("p1", 0, "run-1", "league-1", "player-1", "Kim Lo", "Herons",
                        "scoring", 1, 12.5, 0.0, 0.0, 0.0, 0.0, "{}", T)],
    })


def _view_counts(spark, folder):
    registered = views.register_views(spark, folder)
    assert {"current_standings", "current_games", "current_leaders"} <= set(registered)
    return [spark.table(v).count() for v in ("current_standings", "current_games",
                                             "current_leaders")]


def test_one_successful_run_fills_each_view(spark):
    folder = _one_run_store(spark)
    assert _view_counts(spark, folder) == [1, 1, 1]
    row = spark.table("current_standings").collect()[0]
    assert (row["team_name"], row["league_name"], row["sport"]) == ("Herons", "Lake Cup",
                                                                    "basketball")


def test_newer_failed_or_running_run_is_not_current(spark):
    later = T + dt.timedelta(hours=1)
    folder = _one_run_store(spark, [("run-2", "all", later, later, "failed"),
                                    ("run-3", "all", later, None, None)])
    assert _view_counts(spark, folder) == [1, 1, 1]
    health = {r["source"]: r["latest_status"] for r in
              runs.source_health(runs.run_ledger(read_table(spark, folder, "run_events"))).collect()}
    # run-2 and run-3 start together; the greater run id breaks the tie
    assert health == {"rseq": "success", "all": "running"}


def test_runs_starting_in_the_same_second_are_both_current(spark):
    events = _events(("a", "rseq", T.replace(microsecond=100), T, "success"),
                     ("b", "all", T.replace(microsecond=900), T, "success"),
                     ("c", "all", T - dt.timedelta(seconds=1), T, "success"))
    events.append(events[0])  # a repeated delivery of the same event
    folder = _store(spark, {"run_events": events})
    current = runs.latest_successful_run(runs.run_ledger(read_table(spark, folder, "run_events")))
    assert sorted(r["run_id"] for r in current.collect()) == ["a", "b"]


def test_empty_store_reads_as_empty_views_with_schemas(spark):
    folder = tempfile.mkdtemp(prefix="empty-store-")
    assert _view_counts(spark, folder) == [0, 0, 0]
    assert "team_name" in spark.table("current_standings").columns
    out = views.query_views(spark, folder, "SELECT * FROM current_leaders WHERE sport = :s",
                            {"s": "hockey"})
    assert out.count() == 0 and "metric_1" in out.columns


def test_type1_merge_last_wins_keeps_ids_and_is_idempotent(spark):
    dim = spark.createDataFrame(
        [("id-a", "rseq", "A", "hockey", "QC", None, "Old", None, T, T)], SCHEMAS["league_dim"])
    later = T + dt.timedelta(days=1)
    batch = spark.createDataFrame([
        ("rseq", "A", "basketball", "QC", "2026", "First", 1),
        ("rseq", "A", "basketball", "QC", None, "Second", 2),
        ("rseq", "B", "football", "QC", "2025", "New", 1),
    ], "source string, source_league_id string, sport string, province string, "
       "season_label string, display_name string, o int")
    once = merge.upsert_leagues(dim, batch, later, ["o"])
    got = {r["source_league_id"]: r for r in once.collect()}
    assert got["A"]["id"] == "id-a" and got["A"]["created_at"] == T
    assert got["A"]["display_name"] == "Second" and got["A"]["season_label"] is None
    assert got["B"]["created_at"] == later and len(got["B"]["id"]) == 16
    twice = merge.upsert_leagues(once, batch, later, ["o"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_resolve_teams_by_id_then_ascii_folded_name(spark):
    teams = spark.createDataFrame([
        ("t1", "L", "100", "North Owls", None, T, T),
        ("t2", "L", "200", "north owls", None, T, T),
        ("t3", "L", "300", "École", None, T, T),
        ("t4", "M", "100", "Other", None, T, T),
    ], SCHEMAS["team_dim"])
    recs = spark.createDataFrame([
        (1, "L", "100", "zzz"), (2, "L", None, "NORTH OWLS"), (3, "L", "999", "éCOLE"),
        (4, "L", None, "École"), (5, "M", "100", "x"),
    ], "n int, league_key string, site_team_id string, team_name string")
    got = {r["n"]: (r["team_id"], r["matched_by"])
           for r in merge.resolve_teams(recs, teams).collect()}
    assert got == {1: ("t1", "id"), 2: ("t1", "name"), 3: (None, None), 4: ("t3", "name"),
                   5: ("t4", "id")}


def test_schema_check_rejects_other_types(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    # a made-up issue log whose ord column was stored as text
    spark.createDataFrame([("i", "1", "r", "s", None, "info", "m", None, T)],
                          "id string, ord string, run_id string, source string, "
                          "source_league_id string, severity string, message string, "
                          "raw_pointer string, created_at timestamp").write.parquet(
        os.path.join(folder, "issue_log.parquet"))
    with pytest.raises(ValueError):
        check_schema(spark, folder, "issue_log")
    check_schema(spark, folder, "team_dim")
