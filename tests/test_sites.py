"""One run over a small archive of all four sites, with every record counted, and what a broken run leaves.

All pages and documents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from pennant.operators import ingest
from pennant.operators.pages import FEED_ENDPOINT
from pennant.plans import ingest_jobs, page_jobs
from pennant.sources.tables import SCHEMAS, read_table

NOW = dt.datetime(2026, 12, 20, 6, 0, 0)
GRID, HOOPS, RINKS = ("https://www.gridiron-bc.test/leagues/", "https://www.hoops-bc.test/leagues/", "https://www.rinkhs-ns.test/")
FEED_ID = "0a1b2c3d-1111-4222-8333-444455556666"


def table(headers, *rows):
    head = "".join(f"<th>{h}</th>" for h in headers)
    return f"<table><tr>{head}</tr>" + "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>"


def league(base, client, number, name, stats, games):
    """Pages of one league: entry, landing and the four that a run reads."""
    query = f"?leagueID={number}&clientID={client}"
    sport = "football" if client == 652 else "basketball"
    return {
        f"{base}clear.cfm{query}": f'<script>this.location="landing.cfm{query}"</script>',
        f"{base}landing.cfm{query}": f"<title>{name} - Home</title> Season 2026",
        f"{base}standings.cfm{query}": table(["#", "Team", "GP", "W", "L", "PTS"], [1, "Owls", 4, 3, 1, 6], [2, "Rams", 4, 1, 3, 2]),
        f"{base}teams.cfm{query}": '<a href="team.cfm?teamID=5">Owls</a> <a href="news.cfm">News</a>',
        f"{base}stats_{sport}.cfm{query}": table(["#", "Player", "Team", "GP", "Points"], *stats),
        f"{base}schedules.cfm{query}": games}


RANKS = (table(["Rank", "Team"], ["1", "Seals"], ["T-2", "Bears"], ["n/a", "Hawks"], ["", ""]) + "<h3>Juniors</h3>"
         + table(["RANK", "TEAM"], ["1", "Seals"], ["Rank", "Team"], ["2", "Otters"]))


def site_pages():
    games = table(["Date", "Home", "Home Score", "Away", "Away Score"], ["Oct 3, 2026", "Owls", 21, "Rams", 14])
    football = {GRID + "front_pagePro.cfm?clientID=652": '<a href="clear.cfm?clientid=652&amp;leagueid=11">A</a>'
                '<a href="clear.cfm?clientid=652&amp;leagueid=12">B</a>'}
    football |= league(GRID, 652, 11, "Valley", [[1, "Kim Lo", "Owls", 4, 30]], games)
    # the second league is dropped whole, as one of its pages is missing
    broken = league(GRID, 652, 12, "Coast", [[1, "Al Po", "Rams", 4, 9]], games)
    football |= {url: body for url, body in broken.items() if "teams.cfm" not in url}
    basketball = {
        HOOPS + "slider.cfm?leagueID=0&clientID=2192": '<a href="pick_league.cfm?clientID=2192&amp;x=1">Pick</a>'
        '<a href="custom_page.cfm?clientID=2192&amp;pageid=7">Rankings</a>',
        HOOPS + "pick_league.cfm?clientID=2192&x=1": '<a href="clear.cfm?clientid=2192&amp;leagueid=21">C</a>',
        HOOPS + "custom_page.cfm?clientID=2192&pageid=7": "<h2>Seniors</h2>" + RANKS}
    basketball |= league(HOOPS, 2192, 21, "Lower Mainland", [[1, "Jo Di", "Owls", 4, 50], [2, "Bo Fa", "Rams", 4, 44]], games)
    hockey = {
        RINKS: '<a href="/teams/5/owls/">Owls</a>',
        RINKS + "standings/": table(["#", "Team", "GP"], [1, "Owls", 4]), RINKS + "stats/": "none",
        RINKS + "teams/5/owls/": "<title>Owls | Rinks</title>" + table(["#", "Player", "G", "A", "Pts"], [9, "Mo Ka", 2, 3, 5]),
        RINKS + "schedule/": table(["Date", "Home Team", "Away Team"], ["Oct 4", "Owls", "Rams"]), RINKS + "results/": "none"}
    document = {"LeagueName": "Ligue", "SportName": "Basketball", "Teams": [{"TeamId": 1, "TeamName": "Lynx"}, {"TeamName": "Orcas"}],
                "Standings": [{"TeamName": "Lynx", "TeamId": 1}, {"TeamName": "Ghosts"}], "RegularSeasonGames": [
                    {"HomeTeamName": "Lynx", "VisitingTeamName": "Orcas", "HomeTeamScore": 3, "VisitingTeamScore": 2}],
                "LeagueScorerStats": [{"FullName": "Zed Aa", "TeamName": "Lynx", "Points": 12}]}
    feed = {"https://www.ligue-stats-qc.test/ligue-a": f'<iframe src="x?LeagueId={FEED_ID}"></iframe>', FEED_ENDPOINT + FEED_ID: json.dumps(document)}
    return {"bc_football": football, "bc_basketball": basketball, "hmhshl": hockey, "rseq": feed}


@pytest.fixture(scope="module")
def archive(spark):
    rows = [(url, "json" if url.startswith(FEED_ENDPOINT) else "html", source, 200, NOW - dt.timedelta(days=40), body)
            for source, own in site_pages().items() for url, body in own.items()]
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], SCHEMAS["captures"])


@pytest.fixture(scope="module")
def robots(spark):
    return spark.createDataFrame([], SCHEMAS["robots_files"])


def dims(spark, folder):
    return {n: read_table(spark, folder, n) for n in ("league_dim", "team_dim", "player_dim")}


def contents(spark, folder):
    return {n: sorted(map(str, df.collect())) for n, df in dims(spark, folder).items()}


def sha(*parts, length=40):
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:length]


def test_every_record_of_a_run_is_stored_and_a_broken_one_leaves_nothing(spark, archive, robots, monkeypatch):
    store = tempfile.mkdtemp(prefix="sites-")
    summary = ingest_jobs.run(spark, archive, robots, dims(spark, store), store, ingest.Scope(), run_id="first", now=NOW)
    kinds = ["leagues", "teams", "standings", "games", "player_stats", "issues"]
    found = {r.source: tuple(r[k] for k in kinds) for r in summary.collect()}
    assert found == {
        "bc_football": (1, 3, 2, 1, 1, 1),
        # the site's league and two ranking tables with three and two teams
        "bc_basketball": (3, 8, 7, 1, 2, 0),
        "hmhshl": (1, 2, 1, 1, 1, 1), "rseq": (1, 2, 2, 1, 1, 0), "total": (6, 15, 12, 4, 5, 2)}

    leagues = {r.source_league_id: r for r in read_table(spark, store, "league_dim").collect()}
    assert set(leagues) == {"11", "21", "hmhshl", FEED_ID, "ranking-7-seniors", "ranking-7-juniors"}
    assert json.loads(leagues["ranking-7-juniors"].metadata_json) == {
        "ranking_url": HOOPS + "custom_page.cfm?clientID=2192&pageid=7", "section": "Juniors"}
    ranked = read_table(spark, store, "standing_snaps").where(F.col("league_id").isin(
        leagues["ranking-7-seniors"].id, leagues["ranking-7-juniors"].id)).join(
        read_table(spark, store, "team_dim").select(F.col("id").alias("team_id"), "name"), "team_id")
    assert sorted((r.name, r["rank"]) for r in ranked.collect() if r["rank"]) == [
        ("Bears", 2), ("Otters", 2), ("Seals", 1), ("Seals", 1)]
    # names without a site id are keyed by the site's own league id
    teams = {r.name: r.source_team_id for r in read_table(spark, store, "team_dim").where(
        F.col("league_id") == leagues[FEED_ID].id).collect()}
    assert teams == {"Lynx": "1", "Orcas": sha(FEED_ID, "Orcas", length=16), "Ghosts": sha(FEED_ID, "Ghosts", length=16)}
    players = {r.name: r.source_player_key for r in read_table(spark, store, "player_dim").collect()}
    assert players["Kim Lo"] == sha("11", "Owls", "Kim Lo") and players["Jo Di"] == sha("21", "Owls", "Jo Di")
    finish = read_table(spark, store, "run_events").where("event = 'finish'").first()
    assert json.loads(finish.summary_json)["expired_captures"] == archive.count()

    before, rows = contents(spark, store), read_table(spark, store, "stat_snaps").count()

    def no_space(*args):
        raise OSError("no space left")

    monkeypatch.setattr(ingest_jobs, "write_dimensions", no_space)
    with pytest.raises(OSError):
        ingest_jobs.run(spark, archive, robots, dims(spark, store), store, ingest.Scope("rseq"), run_id="second", now=NOW)
    assert contents(spark, store) == before
    assert read_table(spark, store, "stat_snaps").count() == rows
    assert read_table(spark, store, "standing_snaps").where("run_id = 'second'").isEmpty()


def test_a_run_id_is_no_path(spark, archive, robots):
    with pytest.raises(ValueError):
        ingest_jobs.run(spark, archive, robots, {}, "unused", ingest.Scope(), run_id="../other")


def test_ranking_pages_of_both_archives_are_read(spark, archive):
    folder = tempfile.mkdtemp(prefix="linked-")
    linked = F.col("url").contains("pick_league") | F.col("url").contains("custom_page")
    archive.where(~linked).write.parquet(f"{folder}/captures.parquet")
    archive.where(linked).write.parquet(f"{folder}/linked_captures.parquet")
    found = page_jobs.ranking_standings(spark, folder).collect()
    assert sorted((r.league_id, r.team_name, r["rank"]) for r in found if r["rank"]) == [
        ("ranking-7-juniors", "Otters", 2), ("ranking-7-juniors", "Seals", 1), ("ranking-7-seniors", "Bears", 2), ("ranking-7-seniors", "Seals", 1)]
    assert {r.display_name for r in page_jobs.ranking_leagues(spark, folder).collect()} == {"BC Rankings - Seniors", "BC Rankings - Juniors"}
    plan = {r.url: r for r in page_jobs.fetch_plan(spark, folder).collect()}
    # all that the run above reads, and the page that was never captured
    read = {r.url for r in archive.select("url").collect()}
    missing = GRID + "teams.cfm?leagueID=12&clientID=652"
    assert set(plan) == read | {missing}
    assert plan[missing].last_good is None and plan[RINKS].last_good == NOW - dt.timedelta(days=40)
