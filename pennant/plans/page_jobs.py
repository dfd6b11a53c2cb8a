"""Jobs over the captured pages: structure, discovery and typed HTML records.

Every job reads the capture archive of a data folder, keeps the usable
bodies it needs (filters and column pruning reach the Parquet scan), and
runs the shared per-page parse only where page structure is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.operators import discovery, pages, records, textgames
from pennant.session import keep_keys, materialize, new_output_dir
from pennant.sources import captures as cap
from pennant.sources.robots import robots_filter as robots_join
from pennant.sources.tables import check_schema, read_table


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captures")


def all_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture archive together with the pages that basketball seed pages link to."""
    return _captures(spark, data_dir).unionByName(read_table(spark, data_dir, "linked_captures"))


def usable_html(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """Usable HTML captures, optionally narrowed before the body is read."""
    df = cap.usable_pages(_captures(spark, data_dir), "html")
    return df if condition is None else df.filter(condition)


def parsed(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """Parsed usable HTML pages of a data folder, optionally narrowed before the parse."""
    return pages.parse_pages(usable_html(spark, data_dir, condition))


def rows(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """Data rows of every table of the parsed pages."""
    return pages.table_rows(parsed(spark, data_dir, condition))


# --- archive -------------------------------------------------------------------

def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture with url_key, usable flag and body length.

    The stored schema is checked against the declared one before reading, and
    the unusable captures (failed fetches) are written apart as a quarantine
    table; nothing is dropped from the returned scan.
    """
    check_schema(spark, data_dir, "captures")
    scanned = materialize(cap.scan_captures(_captures(spark, data_dir)), "captures_scan")
    scanned.filter(~F.col("usable")).write.mode("overwrite").parquet(
        new_output_dir(spark, "quarantine"))
    return scanned


def latest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest capture per URL and kind, as an archive that overwrites by URL keeps."""
    return cap.latest_captures(_captures(spark, data_dir))


def robots_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured URL marked allowed or refused by its host's robots rules."""
    return robots_join(_captures(spark, data_dir).select("url"),
                       read_table(spark, data_dir, "robots_files"))


# --- page structure --------------------------------------------------------------

def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of every table of usable pages, keyed by cleaned headers."""
    return rows(spark, data_dir).select("capture_id", "table_idx", "row_idx", "headers",
                                        "keys", "vals")


def table_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of each table with data rows: the nearest heading among the 8 elements before it."""
    return pages.table_titles(parsed(spark, data_dir))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors of usable pages in order, with cleaned text and absolute target."""
    return pages.page_links(parsed(spark, data_dir)).select("capture_id", "pos", "href",
                                                            "text", "target")


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of usable pages as cleaned, non-empty, numbered lines."""
    return pages.page_lines(parsed(spark, data_dir)).select("capture_id", "line_no", "line")


def page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """League or team name from each page title, up to the site's separator."""
    p = parsed(spark, data_dir)
    return p.select("capture_id",
                    pages.page_name(pages.title_separator(F.col("source"))).alias("name"))


def redirect_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script redirect target of each usable page that has one."""
    return pages.redirect_edges(usable_html(spark, data_dir))


def embedded_league_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed league id embedded in each feed league page, with its document URL."""
    return pages.embedded_league_ids(usable_html(spark, data_dir, F.col("source") == "rseq"))


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season year of each BC page: the largest 20dd in its markup."""
    return pages.season_labels(usable_html(spark, data_dir,
                                           F.col("source").isin(records.BC_SOURCES)))


def classify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of each table by its headers; a table may have several."""
    return pages.classify_tables(rows(spark, data_dir))


# --- cell helpers over table rows -----------------------------------------------

def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table cell as an integer and a double."""
    return records.coerce_numbers(rows(spark, data_dir))


def coalesce_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team by alias and games played as the first alias that parses, per row."""
    return records.coalesce_aliases(rows(spark, data_dir))


def metric_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's entries without identity keys and empty values, in order."""
    return records.metric_entries(rows(spark, data_dir))


def primary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five metric slots per players-table row, in the page sport's priority."""
    r = records.with_kinds(rows(spark, data_dir)).filter(F.array_contains("kinds", "players"))
    entries = r.select("capture_id", "table_idx", "row_idx", "source",
                       *records.entry_columns(records.METRIC_SKIP))
    return records.primary_metrics(entries, records.source_sport(F.col("source")))


def positional_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each BC standings row: stated unless missing or zero, else its position."""
    return records.positional_rank(rows(spark, data_dir))


# --- discovery -------------------------------------------------------------------

def discover_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """League ids linked from BC seed pages, with the first capture that links each."""
    seeds = usable_html(spark, data_dir, discovery.seed_page())
    return discovery.discover_leagues(seeds).select("source", "league_id", "first_capture_id")


def resolve_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing page of each discovered league after at most two redirects."""
    leagues = discover_leagues(spark, data_dir)
    return discovery.resolve_landing(leagues, _captures(spark, data_dir))


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    cond = F.col("source").isin(records.BC_SOURCES) & F.col("url").contains("landing.cfm")
    return discovery.landing_bodies(usable_html(spark, data_dir, cond))


def league_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings, schedules, stats and teams URL of each league with a landing page."""
    return discovery.league_endpoints(_landing(spark, data_dir))


def team_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hockey team pages linked from the newest home page."""
    home = usable_html(spark, data_dir, F.col("url") == pages.HOCKEY_HOME)
    return discovery.team_page_links(home)


def ranking_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basketball ranking pages linked from basketball pages, with label and page id."""
    links = pages.page_links(parsed(spark, data_dir, F.col("source") == "bc_basketball"))
    return discovery.ranking_links(links)


def fetch_plan(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Every address that the next full run must fetch, with its robots verdict and last good capture."""
    return discovery.fetch_plan(all_captures(spark, data_dir), read_table(spark, data_dir, "robots_files"), year)


SKIPPED_MESSAGE = "Skipped league outside current season"


def current_season_filter(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Season check per basketball league; an info issue is written for each skipped one."""
    kept = materialize(discovery.current_season_filter(_landing(spark, data_dir), year),
                       "season_filter")
    issues = kept.filter(~F.col("keep")).select(
        F.lit("bc_basketball").alias("source"), F.col("league_id").alias("source_league_id"),
        F.lit("info").alias("severity"), F.lit(SKIPPED_MESSAGE).alias("message"),
        F.col("capture_id").cast("string").alias("raw_pointer"))
    issues.write.mode("overwrite").parquet(new_output_dir(spark, "season_issues"))
    return kept.select("league_id", "capture_id", "keep")


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed BC leagues, with an error issue for each written alongside.

    The records of all other leagues are written too, so that what follows
    reads nothing of a league that failed.
    """
    caps = _captures(spark, data_dir)
    leagues = materialize(discover_leagues(spark, data_dir), "leagues")
    latest = materialize(discovery.latest_by_url(caps), "latest_by_url")
    landing = discovery.resolve_landing(leagues, caps, latest)
    endpoints = league_endpoints_for(spark, data_dir, leagues)
    out = materialize(discovery.quarantine_failures(leagues, landing, endpoints, caps,
                                                    read_table(spark, data_dir, "robots_files"),
                                                    latest),
                      "quarantine")
    issues = out.filter(F.col("failed")).select(
        "source", F.col("league_id").alias("source_league_id"), "severity",
        F.format_string("League dropped: %d needed pages failed", "failed_pages").alias("message"),
        F.col("league_id").alias("raw_pointer"))
    issues.write.mode("overwrite").parquet(new_output_dir(spark, "quarantine_issues"))
    for name, found in surviving_records(spark, data_dir, out).items():
        found.write.mode("overwrite").parquet(new_output_dir(spark, f"quarantine_{name}"))
    return out


def surviving_records(spark: SparkSession, data_dir: str, leagues: DataFrame) -> dict[str, DataFrame]:
    """Standings, player statistics and games of the BC sites without those of failed leagues.

    ``leagues`` has source, league_id and ``failed``. Only pages that hold such
    records and whose league passed are parsed, once for all three.
    """
    wanted = standings_page() | records.schedule_page() | F.col("url").contains("stats_")
    league_pages = usable_html(spark, data_dir, F.col("source").isin(records.BC_SOURCES) & wanted)
    league_pages = league_pages.withColumn("league_id", records.league_param(F.col("url"))).join(
        leagues.filter("failed").select("source", "league_id"), ["source", "league_id"], "left_anti")
    found = materialize(pages.table_rows(pages.parse_pages(league_pages)), "bc_rows")
    return {"standings": records.html_standings(found).select(*STANDING_OUT),
            "player_stats": records.html_player_stats(found).select(*STAT_OUT),
            "games": records.html_games(found).select(*GAME_OUT, "league_id")}


def league_endpoints_for(spark: SparkSession, data_dir: str, leagues: DataFrame) -> DataFrame:
    """Endpoints of the given leagues: from their landing page, else templated."""
    found = league_endpoints(spark, data_dir)
    templated = discovery.league_endpoint_templates(leagues)
    missing = templated.join(found.select("source", "league_id").distinct(),
                             ["source", "league_id"], "left_anti")
    return (found.join(leagues.select("source", "league_id"), ["source", "league_id"], "left_semi")
            .unionByName(missing))


# --- typed HTML records ------------------------------------------------------------

STANDING_OUT = ["capture_id", "table_idx", "row_idx", "source", "league_id", "team_name",
                "team_key", "rank", "gp", "w", "l", "pts"]
STAT_OUT = ["capture_id", "table_idx", "row_idx", "source", "league_id", "player_name",
            "team_name", "stat_group", "rank", "metric_1", "metric_2", "metric_3", "metric_4",
            "metric_5"]
GAME_OUT = ["capture_id", "table_idx", "row_idx", "source", "source_game_id", "date_time",
            "home_team", "away_team", "home_score", "away_score", "status", "venue"]


def standings_page() -> Column:
    """Pages that hold the standings of the three HTML sites."""
    return F.col("url").contains("standings.cfm") | F.col("url").contains("/standings/")


def html_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing records of the standings tables of the three HTML sites."""
    return records.html_standings(rows(spark, data_dir, standings_page())).select(*STANDING_OUT)


def html_player_stat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """BC stats-table records with their capture order columns."""
    cond = F.col("source").isin(records.BC_SOURCES) & F.col("url").contains("stats_")
    return records.html_player_stats(rows(spark, data_dir, cond))


def html_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player statistics of the BC stats tables, group scoring_leaders."""
    return html_player_stat_records(spark, data_dir).select(*STAT_OUT)


def roster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skater rows of hockey team pages, group team_skaters."""
    p = parsed(spark, data_dir, F.col("source") == "hmhshl")
    out = records.roster_stats(pages.table_rows(p))
    return out.select("capture_id", "table_idx", "row_idx", "team_name", "player_name",
                      "stat_group", "rank", "metric_1", "metric_2", "metric_3", "metric_4",
                      "metric_5")


def html_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game records of the schedule tables of the three HTML sites."""
    return records.html_games(rows(spark, data_dir, records.schedule_page())).select(*GAME_OUT)


def link_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams from the anchors of BC teams pages."""
    cond = F.col("source").isin(records.BC_SOURCES) & F.col("url").contains("teams.cfm")
    links = pages.page_links(parsed(spark, data_dir, cond))
    return records.link_teams(links).select("source", "league_id", "team_id", "name")


def html_league_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML league records with the capture_id and fetched_at of their page."""
    landing = _landing(spark, data_dir)
    hockey = usable_html(spark, data_dir, F.col("source") == "hmhshl").select(
        "capture_id", "fetched_at")
    return records.html_leagues(pages.parse_pages(landing), landing, hockey)


def html_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """League records of the BC landing pages plus the constant hockey league."""
    return html_league_records(spark, data_dir).select(
        "source", "league_id", "sport", "province", "season_label", "display_name")


# --- text cards and the schedule fallback ------------------------------------------

def _schedule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed schedule pages that may fall back to text cards, written once."""
    p = parsed(spark, data_dir, textgames.schedule_text_pages())
    return materialize(p.withColumn("has_games", records.has_table_games()), "schedule_pages")


def text_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games from the text cards of football and hockey schedule pages."""
    return textgames.text_games(parsed(spark, data_dir, textgames.schedule_text_pages())).select(
        "capture_id", "line_no", "date_time", "away_team", "home_team", "away_score",
        "home_score", "status")


def nearest_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text card's first two score lines, the nearest line that can be a team."""
    windows = textgames.card_windows(parsed(spark, data_dir, textgames.schedule_text_pages()))
    return textgames.nearest_team(windows)


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-card candidates reduced to the first per (page, date line, away, home)."""
    windows = textgames.card_windows(parsed(spark, data_dir, textgames.schedule_text_pages()))
    candidates = textgames.card_candidates(windows).select(
        "capture_id", "line_no", "date_time", "away_team", "home_team")
    return textgames.keep_first(candidates, ["capture_id", "date_time", "away_team", "home_team"],
                                ["line_no"]).select(
        "capture_id", "line_no", "date_time", "away_team", "home_team")


def games_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule games with the text fallback; the fallback issues are written alongside."""
    sched = _schedule_pages(spark, data_dir)
    table = records.html_games(pages.table_rows(sched.where("has_games")))
    games, issues = textgames.games_with_fallback(sched, table)
    issues.write.mode("overwrite").parquet(new_output_dir(spark, "fallback_issues"))
    return games


# --- basketball rankings -------------------------------------------------------------

RANKING_YEAR = 2026


def _ranking_rows(spark: SparkSession, data_dir: str, year: int = RANKING_YEAR) -> DataFrame:
    """Ranking-table rows of the ranking pages that basketball pages link to."""
    basketball = cap.usable_pages(all_captures(spark, data_dir), "html").where("source = 'bc_basketball'")
    # only pages that name a ranking page can link to one
    linking = pages.parse_pages(basketball.where(F.col("body").contains("custom_page")))
    links = materialize(discovery.ranking_links(pages.page_links(linking)), "ranking_links")
    ranked = materialize(pages.parse_pages(keep_keys(basketball, links, "url")), "ranking_pages")
    return records.ranking_tables(pages.table_rows(ranked), links, pages.table_titles(ranked), year)


def ranking_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-only standings: one row per ranked team row, in its ranking league."""
    return _ranking_rows(spark, data_dir).select(
        "capture_id", "table_idx", "row_idx", "league_id", "team_key", "team_name", "rank")


def ranking_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking leagues (named after the last title with their slug) and their hashed teams."""
    r = _ranking_rows(spark, data_dir)
    last = F.max_by(F.struct("display_name", "season_label"),
                    F.struct("fetched_at", "capture_id", "table_idx", "row_idx"))
    leagues = r.groupBy("league_id").agg(last.alias("x"))
    teams = r.select("league_id", "team_key", "team_name").distinct()
    return leagues.join(teams, "league_id").select(
        F.lit("bc_basketball").alias("source"), "league_id", "x.display_name", "x.season_label",
        F.lit("basketball").alias("sport"), F.lit("BC").alias("province"),
        F.col("team_key").alias("team_id"), "team_name")


# --- reference SQL -----------------------------------------------------------------
#
# DuckDB SQL for the jobs above whose result a regular expression over the raw
# markup states; tests/ compare each job with its statement. Jobs that need
# the parsed page tree have no statement here.

USABLE_HTML_CTE = """
usable AS (SELECT * FROM captures
           WHERE kind = 'html' AND status = 200 AND body IS NOT NULL AND length(body) > 0)
"""

SCANNED_CAPTURES_SQL = """
SELECT capture_id, url, sha1(url) AS url_key, kind, source, status,
       timezone('UTC', fetched_at) AS fetched_at,
       coalesce(status = 200 AND body IS NOT NULL AND length(body) > 0, false) AS usable,
       length(body) AS body_chars
FROM captures
"""

LATEST_CAPTURES_SQL = """
SELECT url, kind, sha1(url) AS url_key, capture_id, status,
       timezone('UTC', fetched_at) AS fetched_at, source FROM (
    SELECT *, row_number() OVER (PARTITION BY url, kind
                                 ORDER BY fetched_at DESC, capture_id DESC) AS rn
    FROM captures) WHERE rn = 1
"""

SEASON_LABELS_SQL = "WITH " + USABLE_HTML_CTE + """
SELECT capture_id, list_max(regexp_extract_all(body, '20[0-9]{2}')) AS season_label
FROM usable WHERE source IN ('bc_football', 'bc_basketball')
"""

REDIRECT_EDGES_SQL = "WITH " + USABLE_HTML_CTE + r""",
found AS (
    SELECT capture_id, url, coalesce(
        nullif(regexp_extract(body, '(?i)this\.location\s*=\s*"([^"]+)"', 1), ''),
        nullif(regexp_extract(body, '(?i)top\.location\s*=\s*"([^"]+)"', 1), ''),
        nullif(regexp_extract(body, '(?i)window\.location\s*=\s*"([^"]+)"', 1), '')) AS target
    FROM usable)
SELECT capture_id, url, target FROM found WHERE target IS NOT NULL
"""

EMBEDDED_LEAGUE_IDS_SQL = "WITH " + USABLE_HTML_CTE + r""",
found AS (
    SELECT capture_id, url,
           nullif(regexp_extract(body, '(?i)LeagueId=([0-9a-f-]{0,36})', 1), '') AS league_id
    FROM usable WHERE source = 'rseq')
SELECT capture_id, url, league_id,
       'https://api.ligue-stats-qc.test/api/LeagueApi/GetLeagueDiffusion/?leagueId=' || league_id
           AS feed_url,
       league_id IS NULL AS warning
FROM found
"""

DISCOVERED_LEAGUES_SQL = "WITH " + USABLE_HTML_CTE + r""",
linked AS (
    SELECT source, capture_id, fetched_at,
           unnest(regexp_extract_all(body,
               '(?i)clear\.cfm\?clientid=652(?:&amp;|&)leagueid=([0-9]+)', 1)) AS league_id
    FROM usable WHERE source = 'bc_football' AND contains(url, 'front_pagePro.cfm')
    UNION ALL
    SELECT source, capture_id, fetched_at,
           unnest(regexp_extract_all(body,
               '(?i)clear\.cfm\?clientid=2192(?:&amp;|&)leagueid=([0-9]+)', 1))
    FROM usable WHERE source = 'bc_basketball'
                  AND (contains(url, 'slider.cfm') OR contains(url, 'pick_league.cfm'))),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, league_id
                                 ORDER BY fetched_at, capture_id) AS rn
    FROM linked WHERE NOT (source = 'bc_basketball' AND league_id = '0'))
SELECT source, league_id, capture_id AS first_capture_id FROM ranked WHERE rn = 1
"""

TEAM_PAGE_LINKS_SQL = "WITH " + USABLE_HTML_CTE + r""",
home AS (SELECT body FROM usable WHERE url = 'https://www.rinkhs-ns.test/'
         ORDER BY fetched_at DESC, capture_id DESC LIMIT 1),
paths AS (SELECT DISTINCT unnest(regexp_extract_all(body, '(?i)href="(/teams/[0-9]+/[^/"]*/)"', 1))
              AS path FROM home)
SELECT path,
       CASE WHEN regexp_matches(path, '^/teams/[0-9]+/')
            THEN regexp_extract(path, '^/teams/([0-9]+)/', 1)
            ELSE substr(sha1('hmhshl|' || path), 1, 12) END AS team_id,
       'https://www.rinkhs-ns.test' || path AS url
FROM paths
"""

CURRENT_SEASON_FILTER_SQL = "WITH " + USABLE_HTML_CTE + r""",
landing AS (
    SELECT nullif(regexp_extract(url, '(?i)[?&]leagueid=([^&#]*)', 1), '') AS league_id,
           capture_id, contains(body, '2026') OR contains(body, '2025') AS keep,
           row_number() OVER (PARTITION BY nullif(regexp_extract(url, '(?i)[?&]leagueid=([^&#]*)', 1), '')
                              ORDER BY fetched_at DESC, capture_id DESC) AS rn
    FROM usable WHERE source = 'bc_basketball' AND contains(url, 'landing.cfm'))
SELECT league_id, capture_id, keep FROM landing WHERE rn = 1
"""
