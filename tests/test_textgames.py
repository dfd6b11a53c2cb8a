"""Text-card games on made-up schedule text for both window widths."""

from __future__ import annotations

from pennant.operators import textgames

# Made-up schedule text. The first card is complete; the second repeats it; the
# third has its second score 12 lines after its date line, inside the football
# window of 14 lines but outside the hockey window of 12.
LINES = ["Schedule", "FRI SEP. 12 at 7:00PM", "North Owls", "21", "South Lynx", "14", "Final",
         "FRI SEP. 12 at 7:00PM", "North Owls", "21", "South Lynx", "14",
         "sat oct. 3 at 1:30pm", "TBA", "Hill", "7", "x", "Final", "note one", "note two",
         "note three", "note four", "note five", "West Hawks", "3", "East Bay", "9"]


def _page(spark, source):
    text = "\n".join(LINES)
    return spark.createDataFrame([(1, "u", source, None, text)],
                                 "capture_id long, url string, source string, "
                                 "fetched_at timestamp, text string")


def test_football_width(spark):
    games = textgames.text_games(_page(spark, "bc_football")).orderBy("line_no").collect()
    got = [(r["line_no"], r["away_team"], r["home_team"], r["away_score"], r["home_score"],
            r["status"]) for r in games]
    # the repeated card is dropped; the third card reaches its second score within 14 lines
    assert got == [(1, "North Owls", "South Lynx", 21, 14, "FINAL"),
                   (12, "Hill", "West Hawks", 7, 3, "FINAL")]


def test_hockey_width(spark):
    games = textgames.text_games(_page(spark, "hmhshl")).orderBy("line_no").collect()
    # 12 lines from the third date line end before its second score line
    assert [r["line_no"] for r in games] == [1]
    assert games[0]["status"] == "FINAL"


def test_nearest_team_and_keep_first(spark):
    windows = textgames.card_windows(_page(spark, "bc_football"))
    near = {(r["date_line_no"], r["score_line_no"]): r["team"]
            for r in textgames.nearest_team(windows).collect()}
    assert near[(1, 3)] == "North Owls" and near[(12, 15)] == "Hill"
    assert near[(12, 24)] == "West Hawks"
    cand = textgames.card_candidates(windows).select(
        "capture_id", "line_no", "date_time", "away_team", "home_team")
    kept = textgames.keep_first(cand, ["capture_id", "date_time", "away_team", "home_team"],
                                ["line_no"])
    assert sorted(r["line_no"] for r in kept.collect()) == [1, 12]
