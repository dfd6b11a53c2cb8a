"""Feed document jobs on made-up JSON documents, falsy and odd values included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pennant.operators import feed
from tests.conftest import captures_frame

URL = "https://api.ligue-stats-qc.test/api/LeagueApi/GetLeagueDiffusion/?leagueId=L1"
T0 = dt.datetime(2025, 9, 1, 12, 0, 0)

# Made-up feed document: numeric 0 and text "0", nulls, blanks and both name routes.
DOC = {
    "LeagueId": "L1", "LeagueName": "  Juvénile D1 ", "SportName": "Basketball",
    "SchoolYearYears": "2025-2026",
    "Teams": [{"TeamId": 5012, "TeamName": "North Owls", "TeamCode": None},
              {"TeamId": 0, "TeamName": "South", "TeamCode": "S"},
              {"TeamId": "0", "TeamName": "  ", "TeamCode": ""}],
    "Standings": [{"TeamId": "7", "TeamName": None, "TeamNameDiffusionHtml": "<b>A</b>",
                   "Position": 1, "GamesPlayed": "16", "Wins": 13, "Losses": 3,
                   "TotalPoints": 0, "LeaguePoints": 26},
                  {"TeamId": 8, "TeamName": "B", "Position": "2", "TotalPoints": "0",
                   "LeaguePoints": 9},
                  {"TeamId": 9, "TeamName": " ", "TeamNameDiffusionHtml": "C"}],
    "PreSeasonGames": [{"GameId": 1, "GameDate": "", "GameDateFormatted": "Sep 1",
                        "HomeTeamName": "A", "VisitingTeamName": "B", "HomeTeamScore": 3,
                        "VisitingTeamScore": None, "GameResultFormatted": "",
                        "SportFacilityDescription": "Gym", "SeasonType": "Pre"}],
    "RegularSeasonGames": None,
    "AllStarGames": [{"GameId": 0, "HomeTeamName": "A", "VisitingTeamName": ""},
                     {"GameId": "9", "HomeTeamName": "C", "VisitingTeamName": "D"}],
    "LeagueScorerStats": [{"AthleteId": 11, "AthleteFirstName": "Ana", "AthleteLastName": "Roy",
                           "TeamName": "A", "Position": 0, "Rebounds": 4, "TotalPoints": 30,
                           "Note": None, "Starter": True},
                          {"FullName": "Zed", "Position": 5, "Assists": "n/a"}],
    "LeagueGameStats": {"count": 0},
    "LeagueEmptyStats": [],
}


def _docs(spark, bodies):
    rows = [(i + 1, URL, "json", "rseq", 200, T0, b) for i, b in enumerate(bodies)]
    return feed.feed_documents(captures_frame(spark, rows))


def test_documents_keep_only_objects(spark):
    docs = _docs(spark, [json.dumps(DOC), "[1, 2]", '{"truncated": ', ""])
    assert [r["capture_id"] for r in docs.collect()] == [1]


def test_document_longer_than_a_variant_keeps_its_league_and_team(spark):
    filler = F.repeat(F.concat(F.lit('"'), F.repeat(F.lit("x"), 1 << 20), F.lit('",')), 130)
    body = F.concat(F.lit('{"LeagueName":"Long","Filler":['), filler,
                    F.lit('0],"Teams":[{"TeamId":1,"TeamName":"Owls"}]}'))
    docs = feed.feed_documents(captures_frame(
        spark, [(1, URL, "json", "rseq", 200, T0, "")]).withColumn("body", body))
    hints = spark.createDataFrame([], "league_id string, url string")
    assert [r["display_name"] for r in feed.feed_leagues(docs, hints).collect()] == ["Long"]
    assert [r["name"] for r in feed.feed_teams(docs).collect()] == ["Owls"]


def test_leagues_teams_and_truthiness(spark):
    docs = _docs(spark, [json.dumps(DOC)])
    hints = spark.createDataFrame([], "league_id string, url string")
    lg = feed.feed_leagues(docs, hints).collect()[0]
    assert (lg["league_id"], lg["sport"], lg["display_name"], lg["season_label"]) == (
        "L1", "basketball", "Juvénile D1", "2025-2026")
    teams = [(r["pos"], r["team_id"], r["name"], r["short_code"])
             for r in feed.feed_teams(docs).orderBy("pos").collect()]
    # numeric 0 is missing, the text "0" is present; a blank name drops the team
    assert teams == [(0, "5012", "North Owls", None), (1, None, "South", "S")]


def test_standings_fallbacks(spark):
    st = feed.feed_standings(_docs(spark, [json.dumps(DOC)])).orderBy("pos").collect()
    assert [(r["pos"], r["team_id"], r["team_name"], r["rank"], r["gp"], r["pts"]) for r in st] == [
        (0, "7", "<b>A</b>", 1, 16, 26.0),
        # TotalPoints "0" is text, so it is kept and LeaguePoints is not used
        (1, "8", "B", 2, None, 0.0)]
    # a whitespace-only TeamName is chosen, cleans to empty and drops the row
    assert all(r["pos"] != 2 for r in st)


def test_games_lists_in_order(spark):
    g = feed.feed_games(_docs(spark, [json.dumps(DOC)])).orderBy("pos").collect()
    assert [(r["pos"], r["source_game_id"], r["date_time"], r["home_score"], r["away_score"],
             r["status"]) for r in g] == [(0, "1", "Sep 1", 3, None, None), (2, "9", None, None, None, None)]


def test_player_stats_groups_and_metric_order(spark):
    docs = _docs(spark, [json.dumps(DOC)])
    hints = spark.createDataFrame([], "league_id string, url string")
    ps = feed.feed_player_stats(feed.with_hints(docs, hints)).orderBy("pos").collect()
    assert [r["stat_group"] for r in ps] == ["LeagueScorerStats", "LeagueScorerStats"]
    first, second = ps
    assert first["player_name"] == "Ana Roy" and first["rank"] == 1
    # basketball priority puts TotalPoints, then Rebounds, then the rest in document order
    assert [first["metric_1"], first["metric_2"], first["metric_3"]] == [30.0, 4.0, 0.0]
    assert first["metric_keys"] == ["Position", "Rebounds", "TotalPoints", "Starter"]
    assert second["player_name"] == "Zed" and second["rank"] == 5 and second["metric_1"] == 5.0
