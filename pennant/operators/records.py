"""Typed records from parsed HTML tables and links of the three HTML sites.

Each function takes the output of :func:`pennant.operators.pages.table_rows`
(or :func:`pennant.operators.pages.page_links`) and projects it to one record
kind with column expressions only. Positions inside a table come from a
window over (capture_id, table_idx), which stays small however many pages
share a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.columns import (METRIC_PRIORITY, clean_text, slug, stable_key,
                                       to_double, to_long)
from pennant.operators.pages import cell, data_tables, first_nonempty, page_name, season_label, table_kinds

SOURCE_SPORT = {"bc_football": "football", "bc_basketball": "basketball", "hmhshl": "hockey"}
HOCKEY_LEAGUE = {"league_id": "hmhshl", "display_name": "Metro High School Hockey",
                 "sport": "hockey", "province": "NS"}
BC_SOURCES = ["bc_football", "bc_basketball"]
# identity columns that are never metrics
STAT_SKIP = {"bc_football": ["Player", "Team", "col_1", "col_2"],
             "bc_basketball": ["Player", "Team", "Pos", "#", "col_1", "col_2", "col_3"]}
METRIC_SKIP = ["Player", "Team", "col_1", "col_2"]


def league_param(url: Column) -> Column:
    """Value of the page URL's leagueID query parameter."""
    return F.nullif(F.regexp_extract(url, r"(?i)[?&]leagueid=([^&#]*)", 1), F.lit(""))


def page_league(source: Column, url: Column) -> Column:
    """League id of a page: the hockey constant or the leagueID parameter."""
    return F.when(source == "hmhshl", F.lit(HOCKEY_LEAGUE["league_id"])).otherwise(league_param(url))


def source_sport(source: Column) -> Column:
    """Sport of an HTML source."""
    expr = None
    for name, sport in SOURCE_SPORT.items():
        expr = (F.when(source == name, F.lit(sport)) if expr is None
                else expr.when(source == name, F.lit(sport)))
    return expr.otherwise(F.lit("unknown"))


def with_kinds(rows: DataFrame) -> DataFrame:
    """Adds the table's kinds (standings, players, skaters, games, ranking) to each row."""
    return rows.withColumn("kinds", table_kinds())


def data_position() -> Column:
    """1-based position of a row among its table's data rows (computed by table_rows)."""
    return F.col("position")


def coalesce_aliases(rows: DataFrame) -> DataFrame:
    """Team by alias (Team > col_1) and gp as the first alias that parses."""
    gp = F.coalesce(*[F.when(F.array_contains("keys", k), to_long(cell(k)))
                      for k in ("GP", "col_3")])
    return rows.select("capture_id", "table_idx", "row_idx",
                       first_nonempty("Team", "col_1").alias("team"), gp.alias("gp"))


def coerce_numbers(rows: DataFrame) -> DataFrame:
    """Every cell value as an integer and as a double, by 1-based position."""
    v = rows.select("capture_id", "table_idx", "row_idx", F.posexplode("vals").alias("p", "v"))
    return v.select("capture_id", "table_idx", "row_idx",
                    (F.col("p") + 1).cast("int").alias("i"),
                    to_long("v").alias("as_long"), to_double("v").alias("as_double"))


def metric_entries(rows: DataFrame, skip: list[str] | Column | None = None) -> DataFrame:
    """Row entries without identity keys and empty values, in order."""
    return rows.select("capture_id", "table_idx", "row_idx",
                       *entry_columns(skip if skip is not None else METRIC_SKIP))


def entry_columns(skip) -> list[Column]:
    """keys and vals of the row's metric entries."""
    skip_arr = skip if isinstance(skip, Column) else F.array(*[F.lit(s) for s in skip])
    pairs = F.filter(F.arrays_zip(F.col("keys").alias("k"), F.col("vals").alias("v")),
                     lambda e: ~F.array_contains(skip_arr, e["k"]) & (e["v"] != ""))
    return [F.transform(pairs, lambda e: e["k"]).alias("keys"),
            F.transform(pairs, lambda e: e["v"]).alias("vals")]


def priority_list(sport: Column) -> Column:
    """The sport's metric priority as an array column (empty for others)."""
    expr = None
    for name, keys in METRIC_PRIORITY.items():
        arr = F.array(*[F.lit(k) for k in keys])
        expr = F.when(sport == name, arr) if expr is None else expr.when(sport == name, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def primary_metric_slots(keys: Column, vals: Column, sport: Column) -> list[Column]:
    """metric_1..metric_5: prioritized numeric metrics, then the rest in order."""
    prio = priority_list(sport)
    n = F.size(prio)
    entries = F.transform(
        F.arrays_zip(keys.alias("k"), vals.alias("v")),
        lambda e, i: F.struct(
            F.when(F.array_position(prio, e["k"]) > 0, F.array_position(prio, e["k"]))
            .otherwise(n + 1 + i).cast("bigint").alias("o"),
            to_double(e["v"]).alias("x"),
            e["v"].rlike("[0-9]").alias("numeric")))
    ranked = F.array_sort(F.filter(entries, lambda e: e["numeric"] & e["x"].isNotNull()))
    return [F.get(ranked, i)["x"].alias(f"metric_{i + 1}") for i in range(5)]


def primary_metrics(entries: DataFrame, sport: Column) -> DataFrame:
    """The five metric slots of each row's metric entries for the given sport."""
    return entries.select("capture_id", "table_idx", "row_idx",
                          *primary_metric_slots(F.col("keys"), F.col("vals"), sport))


def _url_has(*parts: str) -> Column:
    cond = None
    for p in parts:
        c = F.col("url").contains(p)
        cond = c if cond is None else cond | c
    return cond


def positional_rank(rows: DataFrame) -> DataFrame:
    """Stated rank (col_1) unless NULL or 0, else the 1-based data-row position."""
    r = with_kinds(rows).filter(F.col("source").isin(BC_SOURCES)
                                & F.array_contains("kinds", "standings"))
    stated = F.when(F.array_contains("keys", "col_1"), to_long(cell("col_1")))
    return (r.withColumn("position", data_position())
            .select("capture_id", "table_idx", "row_idx", "position",
                    F.coalesce(F.nullif(stated, F.lit(0)), F.col("position")).alias("rank")))


def standings_rows(rows: DataFrame) -> DataFrame:
    """Rows of standings tables on standings pages."""
    return with_kinds(rows).filter(
        ((F.col("source").isin(BC_SOURCES) & _url_has("standings.cfm"))
         | ((F.col("source") == "hmhshl") & _url_has("/standings/")))
        & F.array_contains("kinds", "standings"))


def html_standings(rows: DataFrame, url_filter: bool = True) -> DataFrame:
    """Standing records with a hashed team key.

    With ``url_filter`` only standings pages are read; an ingest run that has
    already chosen its pages passes False.
    """
    r = (standings_rows(rows) if url_filter
         else with_kinds(rows).filter(F.array_contains("kinds", "standings")))
    r = r.withColumn("position", data_position())
    hockey = F.col("source") == "hmhshl"
    team = F.when(hockey, first_nonempty("Team", "col_2")).otherwise(first_nonempty("Team", "col_1"))
    stated = F.when(F.array_contains("keys", "col_1"), to_long(cell("col_1")))
    rank = F.when(hockey, stated).otherwise(F.coalesce(F.nullif(stated, F.lit(0)), F.col("position")))
    league = page_league(F.col("source"), F.col("url"))
    r = r.select("capture_id", "table_idx", "row_idx", "url", "fetched_at", "source",
                 league.alias("league_id"), F.coalesce(team, F.lit("")).alias("team_name"),
                 rank.alias("rank"),
                 to_long(cell("GP")).alias("gp"), to_long(cell("W")).alias("w"),
                 to_long(cell("L")).alias("l"), to_long(cell("PTS")).cast("double").alias("pts"),
                 "keys", "vals")
    r = r.filter((F.col("team_name") != "") & (F.lower("team_name") != "team"))
    key = F.when(F.col("source") == "hmhshl", stable_key("source", "team_name", length=16)) \
        .otherwise(stable_key("source", "league_id", "team_name", length=16))
    return r.withColumn("team_key", key)


def html_player_stats(rows: DataFrame, url_filter: bool = True) -> DataFrame:
    """Group scoring_leaders from players tables of the BC stats pages."""
    page = _url_has("stats_") if url_filter else F.lit(True)
    r = with_kinds(rows).filter(F.col("source").isin(BC_SOURCES) & page
                                & F.array_contains("kinds", "players"))
    r = r.withColumn("rank", data_position())
    skip = F.when(F.col("source") == "bc_basketball",
                  F.array(*[F.lit(s) for s in STAT_SKIP["bc_basketball"]])) \
        .otherwise(F.array(*[F.lit(s) for s in STAT_SKIP["bc_football"]]))
    mk, mv = entry_columns(skip)
    r = r.select("capture_id", "table_idx", "row_idx", "url", "fetched_at", "source",
                 league_param(F.col("url")).alias("league_id"),
                 F.coalesce(first_nonempty("Player", "col_1"), F.lit("")).alias("player_name"),
                 first_nonempty("Team").alias("team_name"),
                 F.lit("scoring_leaders").alias("stat_group"), "rank",
                 mk.alias("metric_keys"), mv.alias("metric_vals"))
    r = r.filter((F.col("player_name") != "") & (F.lower("player_name") != "player"))
    return r.select("*", *primary_metric_slots(F.col("metric_keys"), F.col("metric_vals"),
                                               source_sport(F.col("source"))))


def roster_stats(rows: DataFrame) -> DataFrame:
    """Group team_skaters from hockey team pages; team from the page title."""
    r = with_kinds(rows).filter((F.col("source") == "hmhshl")
                                & F.col("url").rlike(r"^[A-Za-z]+://[^/]*/teams/")
                                & F.array_contains("kinds", "skaters"))
    r = r.withColumn("rank", data_position()).withColumn("team_name", page_name("|"))
    pts = F.when(F.array_contains("keys", "Pts") & (F.coalesce(cell("Pts"), F.lit("")) != ""),
                 cell("Pts")).otherwise(cell("PTS"))
    has_pts = F.array_contains("keys", "Pts") | F.array_contains("keys", "PTS")
    cand = F.array(
        F.when(F.array_contains("keys", "G"), F.struct(F.lit("G").alias("k"), cell("G").alias("v"))),
        F.when(F.array_contains("keys", "A"), F.struct(F.lit("A").alias("k"), cell("A").alias("v"))),
        F.when(has_pts, F.struct(F.lit("PTS").alias("k"), pts.alias("v"))),
        F.when(F.array_contains("keys", "PIM"), F.struct(F.lit("PIM").alias("k"), cell("PIM").alias("v"))),
    )
    ent = F.array_compact(cand)
    r = r.select("capture_id", "table_idx", "row_idx", "url", "fetched_at", "source",
                 F.lit("hmhshl").alias("league_id"), "team_name",
                 F.coalesce(first_nonempty("Player", "col_1"), F.lit("")).alias("player_name"),
                 F.lit("team_skaters").alias("stat_group"), "rank",
                 F.transform(ent, lambda e: e["k"]).alias("metric_keys"),
                 F.transform(ent, lambda e: e["v"]).alias("metric_vals"))
    r = r.filter((F.col("player_name") != "") & (F.lower("player_name") != "player"))
    return r.select("*", *primary_metric_slots(F.col("metric_keys"), F.col("metric_vals"),
                                               F.lit("hockey")))


GAME_ALIASES = {
    "bc": {"home": ["Home", "Home Team"], "away": ["Away", "Away Team"],
           "home_score": ["Home Score", "GF"], "away_score": ["Away Score", "GF_1"],
           "venue": ["Location", "Venue"], "game_id": ["#", "Game #"]},
    "hmhshl": {"home": ["Home Team", "Home"], "away": ["Away Team", "Away"],
               "home_score": ["GF", "Home Score"], "away_score": ["GF_1", "Away Score"],
               "venue": ["Venue", "Location"], "game_id": ["Game #", "#"],
               "status": ["Type", "Status"]},
}
STATUS_ALIASES = {"bc_football": ["Type", "Result"], "bc_basketball": ["Result", "Type"],
                  "hmhshl": ["Type", "Status"]}


def schedule_page() -> Column:
    """Schedule pages of the three HTML sites."""
    return _url_has("schedules.cfm", "/schedule/", "/results/")


def has_table_games() -> Column:
    """Whether a parsed page has a games table with a row that names both teams.

    Decided inside the page's row, so that pages that need another way of reading
    are told apart without a join.
    """
    def named(vals: Column, headers: Column, aliases: list[str]) -> Column:
        h = F.slice(headers, 1, F.size(vals))
        found = F.lit(False)
        for alias in aliases:
            back = F.array_position(F.reverse(h), alias)    # a repeated header means its last column
            value = F.get(vals, (F.size(h) - back).cast("int"))
            found = found | F.coalesce((back > 0) & (value != ""), F.lit(False))
        return found

    def holds(t: Column, sites: str) -> Column:
        names = GAME_ALIASES[sites]
        return F.array_contains(table_kinds(t["headers"]), "games") & F.exists(t["rows"], lambda r: named(
            r["vals"], t["headers"], names["home"]) & named(r["vals"], t["headers"], names["away"]))

    # the sites differ only in which of two names comes first
    return F.exists(data_tables(), lambda t: holds(t, "bc"))


def html_games(rows: DataFrame) -> DataFrame:
    """Game records from games tables of schedule pages; both teams required."""
    r = with_kinds(rows).filter(schedule_page() & F.array_contains("kinds", "games")
                                & F.col("source").isin("bc_football", "bc_basketball", "hmhshl"))
    hockey = F.col("source") == "hmhshl"

    def pick(field: str) -> Column:
        return F.when(hockey, first_nonempty(*GAME_ALIASES["hmhshl"][field])).otherwise(
            first_nonempty(*GAME_ALIASES["bc"][field]))

    status = (F.when(F.col("source") == "bc_basketball", first_nonempty(*STATUS_ALIASES["bc_basketball"]))
              .when(hockey, first_nonempty(*STATUS_ALIASES["hmhshl"]))
              .otherwise(first_nonempty(*STATUS_ALIASES["bc_football"])))
    r = r.select("capture_id", "table_idx", "row_idx", "url", "fetched_at", "source",
                 page_league(F.col("source"), F.col("url")).alias("league_id"),
                 pick("game_id").alias("source_game_id"),
                 F.nullif(cell("Date"), F.lit("")).alias("date_time"),
                 pick("home").alias("home_team"), pick("away").alias("away_team"),
                 to_long(pick("home_score")).alias("home_score"),
                 to_long(pick("away_score")).alias("away_score"),
                 status.alias("status"), pick("venue").alias("venue"), "keys", "vals")
    return r.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())


def link_teams(links: DataFrame, url_filter: bool = True) -> DataFrame:
    """Teams from anchors of BC teams pages; first anchor per id wins."""
    page = F.col("url").contains("teams.cfm") if url_filter else F.lit(True)
    a = links.filter(F.col("source").isin(BC_SOURCES) & page & (F.col("text") != ""))
    href = F.col("href")
    low = F.lower(href)
    football = F.col("source") == "bc_football"
    keep = F.when(football, low.contains("teamid=") | low.contains("/team/")) \
        .otherwise(low.contains("team"))
    league = league_param(F.col("url"))
    fallback = stable_key(F.col("source"), league, F.col("text"), length=12)
    fb_id = F.coalesce(F.nullif(F.regexp_extract(href, r"[?&]teamID=([0-9]+)", 1), F.lit("")),
                       F.nullif(F.regexp_extract(href, r"(?i)team/([0-9]+)", 1), F.lit("")),
                       fallback)
    bb_id = F.coalesce(F.nullif(F.regexp_extract(href, r"(?i)teamid=([0-9]+)", 1), F.lit("")),
                       fallback)
    a = a.filter(keep).select(
        "source", league.alias("league_id"),
        F.when(football, fb_id).otherwise(bb_id).alias("team_id"),
        F.col("text").alias("name"), "fetched_at", "capture_id", "pos")
    first = F.min_by(F.col("name"), F.struct("fetched_at", "capture_id", "pos"))
    return a.groupBy("source", "league_id", "team_id").agg(
        first.alias("name"), F.min(F.struct("fetched_at", "capture_id", "pos")).alias("o"))


def html_leagues(landing_parsed: DataFrame, landing_raw: DataFrame, any_hockey: DataFrame) -> DataFrame:
    """League records of the BC landing pages plus the constant hockey league.

    ``landing_parsed`` is the parse of :func:`landing_pages`, ``landing_raw``
    the same pages with bodies, and ``any_hockey`` any usable hockey capture
    (one row is enough to emit the hockey league).
    """
    seasons = landing_raw.select("capture_id", season_label(F.col("body")).alias("season_label"))
    bc = (landing_parsed.select("capture_id", "source", "fetched_at",
                                league_param(F.col("url")).alias("league_id"),
                                page_name("-").alias("display_name"))
          .join(seasons, "capture_id")
          .select("source", "league_id", source_sport(F.col("source")).alias("sport"),
                  F.lit("BC").alias("province"), "season_label", "display_name",
                  "capture_id", "fetched_at"))
    hockey = (any_hockey.agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"),
                             F.max("fetched_at").alias("fetched_at"))
              .filter(F.col("capture_id").isNotNull())
              .select(F.lit("hmhshl").alias("source"), F.lit(HOCKEY_LEAGUE["league_id"]).alias("league_id"),
                      F.lit("hockey").alias("sport"), F.lit("NS").alias("province"),
                      F.lit(None).cast("string").alias("season_label"),
                      F.lit(HOCKEY_LEAGUE["display_name"]).alias("display_name"),
                      "capture_id", "fetched_at"))
    return bc.unionByName(hockey)


def ranking_tables(rows: DataFrame, links: DataFrame, titles: DataFrame, year: int) -> DataFrame:
    """Ranking tables of linked ranking pages as leagues with rank-only standings.

    ``links`` is :func:`pennant.operators.discovery.ranking_links` (url,
    label, page_id); ``titles`` is table_titles. Each table with rank and team
    headers becomes league ``ranking-<page id>-<slug of title>``; untitled
    tables are 'Ranking N', N counting the page's ranking tables.
    """
    def named(name: str, other: str) -> Column:
        """The cell under a header, whatever its case, else the one under ``other``."""
        at = F.array_position(F.transform("keys", lambda k: F.lower(k)), name)
        found = F.when(at > 0, F.element_at("vals", F.greatest(at, F.lit(1)).cast("int")))
        return F.coalesce(F.nullif(found, F.lit("")), F.nullif(cell(other), F.lit("")))

    r = with_kinds(rows).filter(F.array_contains("kinds", "ranking")
                                & (F.col("source") == "bc_basketball"))
    r = r.drop("title").join(links.select("url", "page_id"), "url")
    r = r.join(titles, ["capture_id", "table_idx"], "left")
    w = Window.partitionBy("capture_id").orderBy("table_idx")
    n = F.dense_rank().over(w)
    section = F.when(F.coalesce(F.col("title"), F.lit("")) == "",
                     F.concat(F.lit("Ranking "), n.cast("string"))).otherwise(F.col("title"))
    r = r.withColumn("section", section)
    team = F.coalesce(named("team", "col_2"), F.lit(""))
    out = r.select(
        "capture_id", "table_idx", "row_idx", "url", "fetched_at", "page_id", "section",
        F.concat(F.lit("ranking-"), F.col("page_id"), F.lit("-"), slug(F.col("section"))).alias("league_id"),
        clean_text(F.concat(F.lit("BC Rankings - "), F.col("section"))).alias("display_name"),
        F.lit(str(year)).alias("season_label"),
        team.alias("team_name"),
        # the hyphen of a tied rank, T-3, is no minus sign
        F.abs(to_long(named("rank", "col_1"))).alias("rank"), "keys", "vals")
    # headers repeated inside a table are no teams
    out = out.filter((F.col("team_name") != "") & (F.lower("team_name") != "team"))
    return out.withColumn("team_key", stable_key(F.lit("bc_basketball_ranking"), F.col("team_name"), length=16))
