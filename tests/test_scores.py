"""Live scores over an archive that arrives file by file; pages and documents are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pennant.operators.pages import FEED_ENDPOINT
from pennant.sources.tables import SCHEMAS
from pennant.streaming import scores

DAY = dt.datetime(2026, 10, 3)
GRID = "https://www.gridiron-bc.test/leagues/schedules.cfm?leagueID=5"


def table(*games):
    rows = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in g) + "</tr>" for g in games)
    heads = "".join(f"<th>{h}</th>" for h in ("Date", "Home", "Home Score", "Away", "Away Score"))
    return f"<table><tr>{heads}</tr>{rows}</table>"


def page(number, days, body, url=GRID, source="bc_football", kind="html", status=200):
    return (number, url, kind, source, status, DAY + dt.timedelta(days=days), body)


CARD = "<p>FRI OCT. 2 at 7:00PM</p><p>Seals</p><p>14</p><p>Otters</p><p>21</p><p>FINAL</p>"
FEED = {"RegularSeasonGames": [{"GameDate": "2026-10-01", "HomeTeamName": "Lynx", "VisitingTeamName": "Orcas",
                                "HomeTeamScore": 3, "VisitingTeamScore": 2}]}
CAPTURES = [
    page(1, 1, table(["Oct 3", "Owls", 7, "Rams", 0], ["", "Bears", "", "Hawks", 3])),
    page(2, 3, table(["Oct 3", "Owls", 21, "Rams", 14], ["", "Bears", 1, "Hawks", 3])),
    page(3, 2, table(["Oct 3", "Owls", 14, "Rams", 14])),                       # older than the page above
    page(4, 3, table(["Oct 3", "Owls", 21, "Rams", 14], ["Oct 3", "Owls", 22, "Rams", 14])),    # twice on a page
    page(5, 9, table(["Oct 3", "Owls", 99, "Rams", 0]), status=500),
    page(6, 4, CARD), page(7, 5, table(["Oct 3", "Owls", "", "Rams", ""]) + CARD),
    page(8, 1, json.dumps(FEED), FEED_ENDPOINT + "ab-1", "rseq", "json")]
WANTED = {
    ("bc_football", "5", "Oct 3", "Owls", "Rams"): (22, 14, DAY + dt.timedelta(days=1), True),
    ("bc_football", "5", "", "Bears", "Hawks"): (1, 3, DAY + dt.timedelta(days=3), False),
    ("bc_football", "5", "FRI OCT. 2 at 7:00PM", "Otters", "Seals"): (21, 14, DAY + dt.timedelta(days=4), False),
    ("rseq", "ab-1", "2026-10-01", "Lynx", "Orcas"): (3, 2, DAY + dt.timedelta(days=1), False)}


def test_any_order_of_arrival_gives_the_same_scores(spark):
    late_and_twice = [*reversed(CAPTURES), (9, *CAPTURES[2][1:])]
    for order in (CAPTURES, late_and_twice):
        folder = tempfile.mkdtemp(prefix="arriving-")
        table_dir, progress = os.path.join(folder, "scores"), os.path.join(folder, "progress")

        def arrive(rows, folder=folder):
            spark.createDataFrame(rows, SCHEMAS["captures"]).coalesce(1).write.mode("append").parquet(f"{folder}/captures.parquet")

        def follow(folder=folder, table_dir=table_dir, progress=progress):
            stream = scores.arriving_captures(spark, folder, files_at_once=1)
            scores.follow_scores(stream, table_dir, progress, availableNow=True).awaitTermination()
            return {tuple(r)[:5]: tuple(r)[5:] for r in scores.read_scores(spark, table_dir).collect()}

        arrive(order[:3])
        arrive(order[3:5])
        first = follow()
        arrive(order[5:])       # the stream goes on where it stopped
        assert first != WANTED and follow() == WANTED
