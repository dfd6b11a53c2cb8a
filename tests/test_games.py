"""Season results, ratings, dates and title odds on small made-up leagues, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from pennant.operators import games

SEEN = dt.datetime(2025, 10, 20, 12, 0, 0)
SCHEMA = ("id string, league_id string, source_game_id string, date_time string, home_team string, away_team string, "
          "home_score long, away_score long, status string, venue string, runs long, first_seen timestamp, "
          "last_seen timestamp, score_changes long")


def results(spark, rows):
    """Season results from (league, date text, home, away, home score, away score)."""
    return spark.createDataFrame([(f"g{k}", league, None, when, home, away, a, b, None, None, 1, SEEN, SEEN, 0)
                                  for k, (league, when, home, away, a, b) in enumerate(rows)], SCHEMA)


def random_league(league, teams, count, seed, open_share=0.0):
    random, out = np.random.default_rng(seed), []
    names = [f"Team {k}" for k in range(teams)]
    for _ in range(count):
        home, away = random.choice(names, 2, replace=False)
        scores = [None, None] if random.random() < open_share else [int(x) for x in random.integers(0, 4, 2)]
        out.append((league, None, str(home), str(away), *scores))
    return out


def solved(rows):
    """Ratings by solving each league's equations directly."""
    out = {}
    for league in {r[0] for r in rows}:
        own = [(" ".join(h.split()).lower(), " ".join(a.split()).lower(), x, y) for lg, _, h, a, x, y in rows
               if lg == league and x is not None and y is not None]
        own = [g for g in own if g[0] != g[1]]
        names = sorted({n for g in own for n in g[:2]})
        matrix, right = 2 * np.eye(len(names)), np.ones(len(names))
        for home, away, x, y in own:
            i, j = names.index(home), names.index(away)
            matrix[[i, j], [i, j]] += 1
            matrix[[i, j], [j, i]] -= 1
            right[i] += np.sign(x - y) / 2
            right[j] -= np.sign(x - y) / 2
        out |= {(league, n): r for n, r in zip(names, np.linalg.solve(matrix, right), strict=True)}
    return out


def test_ratings_equal_a_direct_solution(spark):
    chain = [("chain", None, f"T{k}", f"T{k + 1}", 2, 1) for k in range(25)]      # far from everyone meeting everyone
    rows = [*random_league("a", 9, 120, 1, 0.1), *random_league("b", 2, 3, 2), *chain, ("draws", None, "X", "Y", 1, 1),
            ("a", None, "Team 1", " TEAM 1 ", 5, 0), ("a", None, "team  1", "Team 2", 3, 1), ("open", None, "X", "Y", None, 1)]
    found = {(r.league_id, r.team): r for r in games.team_ratings(results(spark, rows)).collect()}
    wanted = solved(rows)
    assert found.keys() == wanted.keys()
    assert all(abs(found[k].rating - wanted[k]) < 1e-6 * abs(wanted[k]) for k in wanted)
    assert found["draws", "x"].rating == 0.5 and found["draws", "x"].games == 1
    for league in "ab":
        assert np.mean([r.rating for k, r in found.items() if k[0] == league]) == pytest.approx(0.5, abs=1e-9)
    turned = [(lg, d, a, h, y, x) for lg, d, h, a, x, y in rows]
    again = {(r.league_id, r.team): r.rating for r in games.team_ratings(results(spark, turned)).collect()}
    assert again == pytest.approx({k: r.rating for k, r in found.items()}, abs=1e-8)
    assert games.team_ratings(results(spark, [])).count() == 0


DATES = [
    ("2025-10-03", "2025-10-03", None), ("2025-10-03T19:00:00", "2025-10-03", "19:00"), ("2025-02-30", None, None),
    ("2025-10-03T24:00:00", None, None), ("2025-10-03T19:00:60", None, None), ("2025-10-03 19:00:00", None, None),
    ("Oct 3, 2025", "2025-10-03", None), ("oct 03, 2025  7:05 pm", "2025-10-03", "19:05"),
    ("Oct 3, 2025 12:30AM", "2025-10-03", "00:30"), ("Oct 3, 2025 12:30 PM", "2025-10-03", "12:30"),
    ("Oct 3, 2025 13:30 PM", None, None), ("October 3, 2025", None, None), ("Oct 3, 2025 at 7:00 PM", None, None),
    ("FRI OCT. 3", "2025-10-03", None), ("MON OCT. 3 at 7:00PM", "2025-10-03", "19:00"),
    ("SAT JAN. 3", "2026-01-03", None), ("WED APR. 30 AT 11:15 am", "2025-04-30", "11:15"), ("SUN FEB. 29", "2024-02-29", None),
    ("SUN APR. 31", None, None), ("FRI OCT. 3 7:00PM", None, None), ("TBD", None, None), ("", None, None), (None, None, None),
]


def test_dates_are_read_from_the_whole_text(spark):
    table = results(spark, [("a", text, f"H{k}", f"A{k}", 1, 0) for k, (text, _, _) in enumerate(DATES)])
    found = {r.id: (str(r.game_date) if r.game_date else None, r.start_time) for r in games.game_calendar(table).collect()}
    assert found == {f"g{k}": (day, time) for k, (_, day, time) in enumerate(DATES)}


def test_rest_counts_from_the_latest_earlier_date(spark):
    table = results(spark, [("a", "2025-10-03", "Owls", "Bears", 1, 0), ("a", "2025-10-03", "OWLS", "Rams", 1, 0),
                            ("a", "2025-10-10", "Rams", " owls", None, None), ("a", "TBD", "Owls", "Rams", 1, 0),
                            ("b", "2025-10-12", "Owls", "Bears", 1, 0), ("a", "2025-10-11", "Bears", "Bears", 1, 0)])
    found = {r.id: (r.home_rest, r.away_rest) for r in games.game_calendar(table).collect()}
    assert found == {"g0": (None, None), "g1": (None, None), "g2": (7, 7), "g3": (None, None), "g4": (None, None), "g5": (8, 8)}


def exact_odds(rows, ratings):
    """Chances by going through every way in which the open games of one league can end."""
    played = [r for r in rows if r[4] is not None]
    still = [r for r in rows if r[4] is None]
    names = sorted({n.lower() for r in rows for n in r[2:4]})
    base = {n: sum((x > y and h.lower() == n) or (y > x and a.lower() == n) for _, _, h, a, x, y in played) for n in names}
    odds = dict.fromkeys(names, 0.0)
    for ends in itertools.product([True, False], repeat=len(still)):
        wins, chance = dict(base), 1.0
        for home_wins, (_, _, home, away, _, _) in zip(ends, still, strict=True):
            p = min(1, max(0, 0.5 + ratings.get(home.lower(), 0.5) - ratings.get(away.lower(), 0.5)))
            chance *= p if home_wins else 1 - p
            wins[(home if home_wins else away).lower()] += 1
        best = [n for n in names if wins[n] == max(wins.values())]
        for n in best:
            odds[n] += chance / len(best)
    return odds


def test_title_odds_equal_all_possible_ends(spark):
    league = random_league("a", 5, 14, 3) + [("a", None, "Team 1", "Team 2", None, None)] * 3 + [
        ("a", None, "Team 4", "Team 0", None, 2), ("a", None, "Team 3", "Newcomers", None, None),
        ("a", None, "Team 2", "Team 3", None, None)]
    done = [("b", None, "X", "Y", 2, 1), ("b", None, "Z", "Y", 2, 1), ("b", None, "Z", "X", 1, 1)]
    table = results(spark, league + done)
    ratings = games.team_ratings(table)
    found = {(r.league_id, r.team): r for r in games.title_odds(table, ratings).collect()}
    wanted = exact_odds(league, {r.team: r.rating for r in ratings.where("league_id = 'a'").collect()})
    assert {k[1]: r.odds for k, r in found.items() if k[0] == "a"} == pytest.approx(wanted, abs=0.02)
    assert sum(r.odds for k, r in found.items() if k[0] == "a") == pytest.approx(1)
    assert {k[1]: r.odds for k, r in found.items() if k[0] == "b"} == {"x": 0.5, "y": 0, "z": 0.5}
    assert (found["a", "newcomers"].wins, found["a", "newcomers"].open_games) == (0, 1)


def test_calendar_reads_each_date_once(spark, capsys):
    table = spark.createDataFrame([("g", "L", None, "FRI FEB. 29", "A", "B", 1, 0, "", "", 1, dt.datetime(2026, 2, 1), None, 0)],
                                  "id string, league_id string, source_game_id string, date_time string, home_team string, "
                                  "away_team string, home_score long, away_score long, status string, venue string, "
                                  "runs long, first_seen timestamp, last_seen timestamp, score_changes long")
    calendar = games.game_calendar(table)
    assert str(calendar.first().game_date) == "2024-02-29"
    calendar.explain()
    assert "date_time" not in capsys.readouterr().out
