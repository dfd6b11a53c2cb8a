"""Dashboard reports over the current views: filters, search and sorted tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACETS = ["sport", "province", "source", "league_name", "team_name"]


def _selected(selections: Mapping[str, Sequence[str]], columns: Sequence[str]) -> Column:
    """AND of IN-lists; empty lists and columns the view lacks impose nothing."""
    cond = F.lit(True)
    for facet in FACETS:
        values = list(selections.get(facet) or [])
        if values and facet in columns:
            cond = cond & F.coalesce(F.col(facet).isin(values), F.lit(False))
    return cond


def facet_filter(view: DataFrame, selections: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows whose value is in every non-empty selection list (exact text)."""
    return view.filter(_selected(selections, view.columns))


def facet_values(view: DataFrame, selections: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct non-empty choices per facet, narrowed by the earlier facets' selections.

    One pass: each row emits one (facet, value, visible) entry per facet,
    visible meaning the row satisfies the selections of the facets before it;
    a single distinct then collapses them.
    """
    present = [f for f in FACETS if f in view.columns]
    entries = []
    for i, facet in enumerate(present):
        earlier = {f: selections.get(f) or [] for f in present[:i]}
        entries.append(F.struct(F.lit(facet).alias("facet"),
                                F.col(facet).cast("string").alias("value"),
                                _selected(earlier, present).alias("visible")))
    exploded = view.select(F.inline(F.array(*entries)))
    return (exploded.filter(F.col("visible") & F.col("value").isNotNull()
                            & (F.col("value") != ""))
            .select("facet", "value").distinct())


def player_search(view: DataFrame, text: str) -> DataFrame:
    """Rows whose player name contains ``text`` as a literal, ignoring case."""
    name = F.lower(F.coalesce(F.col("player_name"), F.lit("")))
    return view.filter(F.contains(name, F.lower(F.lit(text))))


def leaderboard(leaders_view: DataFrame) -> DataFrame:
    """Current player statistics by sport, then first metric descending (NULLs last)."""
    return (leaders_view.select("sport", "source", "league_name", "player_name", "team_name",
                                "stat_group", "rank", "metric_1", "metric_2", "metric_3")
            .orderBy(F.col("sport").asc_nulls_last(), F.col("metric_1").desc_nulls_last()))


def standings_report(standings_view: DataFrame) -> DataFrame:
    """Current standings by sport, league name and rank, NULLs last."""
    return (standings_view.select("sport", "province", "source", "league_name", "team_name",
                                  "rank", "gp", "w", "l", "pts")
            .orderBy(F.col("sport").asc_nulls_last(), F.col("league_name").asc_nulls_last(),
                     F.col("rank").asc_nulls_last()))


def games_report(games_view: DataFrame) -> DataFrame:
    """Current games by sport, league name and date text (never parsed), NULLs last."""
    return (games_view.select("sport", "source", "league_name", "date_time", "away_team",
                              "away_score", "home_team", "home_score", "status", "venue")
            .orderBy(F.col("sport").asc_nulls_last(), F.col("league_name").asc_nulls_last(),
                     F.col("date_time").asc_nulls_last()))
