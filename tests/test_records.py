"""Cell helpers, merges and league records on small archives made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import tempfile

import pytest
from pennant.operators.pages import FEED_ENDPOINT
from pennant.plans import page_jobs
from pennant.sources.tables import SCHEMAS

T = dt.datetime(2026, 10, 3)
GRID, RINKS = "https://www.gridiron-bc.test/leagues/", "https://www.rinkhs-ns.test/"


def sha(*parts, length=40):
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:length]


def table(headers, *rows):
    return ("<table><tr>" + "".join(f"<th>{h}</th>" for h in headers) + "</tr>" + "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>")


STANDINGS = table(["#", "Team", "GP", "Note"], ["4", "Owls", "1,200", ""], ["0", "", "n/a", "x"], ["n/a", "Rams", "", "7"])
STATS = table(["#", "Player", "Team", "Points"], [9, "Kim Lo", "Owls", 30], [8, "Kim Lo", "", 12])
DOCUMENT = {"LeagueName": "Ligue", "Teams": [{"TeamId": 1, "TeamName": "Lynx"}, {"TeamName": "Orcas", "TeamCode": "OR"}],
            "Standings": [{"TeamName": "LYNX"}, {"TeamName": "Ghosts", "Position": 2}, {"TeamName": "ghosts"},
                          {"TeamName": "Wisps", "TeamId": 77}]}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="records-")
    rows = [(1, GRID + "standings.cfm?leagueID=5", "html", "bc_football", STANDINGS),
            (2, GRID + "stats_football.cfm?leagueID=5", "html", "bc_football", STATS),
            (3, GRID + "landing.cfm?leagueID=5", "html", "bc_football", "<title>Valley - Home</title>2025 and 2026"),
            (4, RINKS + "standings/", "html", "hmhshl", table(["#", "Team", "GP"], [1, "Seals", 3])),
            (5, FEED_ENDPOINT + "ab-1", "json", "rseq", json.dumps(DOCUMENT))]
    spark.createDataFrame([(n, url, kind, source, 200, T, body) for n, url, kind, source, body in rows],
                          SCHEMAS["captures"]).write.parquet(f"{path}/captures.parquet")
    old = dt.datetime(2025, 1, 1)
    spark.createDataFrame([("p1", "bc_football", sha("5", "Owls", "Kim Lo"), None, "KIM LO", "t1", old, old)],
                          SCHEMAS["player_dim"]).write.parquet(f"{path}/player_dim.parquet")
    return path


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_cells_are_read_by_alias_and_position(spark, folder):
    found = page_jobs.coalesce_aliases(spark, folder).where("capture_id = 1")
    assert rows_of(found, "row_idx", "team", "gp") == [(1, "Owls", 1200), (2, "0", None), (3, "Rams", None)]
    found = page_jobs.metric_entries(spark, folder).where("capture_id = 1")
    assert rows_of(found, "row_idx", "keys", "vals") == [
        (1, ["GP"], ["1,200"]), (2, ["GP", "Note"], ["n/a", "x"]), (3, ["Note"], ["7"])]
    # a stated rank counts unless it is missing or zero
    assert rows_of(page_jobs.positional_rank(spark, folder), "row_idx", "position", "rank") == [(1, 1, 4), (2, 2, 2), (3, 3, 3)]


def test_leagues_come_from_landing_pages_and_the_hockey_constant(spark, folder):
    found = page_jobs.html_leagues(spark, folder)
    assert rows_of(found, "source", "league_id", "sport", "province", "season_label", "display_name") == [
        ("bc_football", "5", "football", "BC", "2026", "Valley"),
        ("hmhshl", "hmhshl", "hockey", "NS", None, "Metro High School Hockey")]
