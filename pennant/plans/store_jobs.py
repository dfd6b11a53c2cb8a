"""Jobs over the stored tables: ledger, current views, reports and exports.

Each job takes a SparkSession and the folder that holds the stored tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs with a side
effect (CSV exports, the snapshot store) perform it before returning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.functions import columns as C
from pennant.operators import reports, runs, views
from pennant.session import new_output_dir
from pennant.sources import exports
from pennant.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run ledger without run summaries, which the views never show."""
    return runs.run_ledger(_t(spark, data_dir, "run_events"), with_summary=False)


# --- ledger and health -------------------------------------------------------

def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold run events into the ledger and write it as the current ledger table."""
    folded = runs.run_ledger(_t(spark, data_dir, "run_events"))
    path = new_output_dir(spark, "run_ledger")
    folded.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*runs.LEDGER_COLUMNS)


def latest_successful_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run or runs whose snapshots the current views show."""
    return runs.latest_successful_run(ledger(spark, data_dir))


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest start and its status per run label."""
    return runs.source_health(ledger(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest runs of the ledger."""
    return runs.recent_runs(ledger(spark, data_dir), 50)


def recent_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 300 newest issues."""
    return runs.recent_issues(_t(spark, data_dir, "issue_log"), 300)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and issue rows written per run, repeats counted."""
    return runs.run_summary(ledger(spark, data_dir), _t(spark, data_dir, "standing_snaps"),
                            _t(spark, data_dir, "game_snaps"), _t(spark, data_dir, "stat_snaps"),
                            _t(spark, data_dir, "issue_log"))


# --- current views -----------------------------------------------------------

def current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of the current run(s) with league attributes and team name."""
    return views.current_standings(ledger(spark, data_dir), _t(spark, data_dir, "standing_snaps"),
                                   _t(spark, data_dir, "league_dim"), _t(spark, data_dir, "team_dim"))


def current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games of the current run(s) with league attributes."""
    return views.current_games(ledger(spark, data_dir), _t(spark, data_dir, "game_snaps"),
                               _t(spark, data_dir, "league_dim"))


def current_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player statistics of the current run(s) with league attributes."""
    return views.current_leaders(ledger(spark, data_dir), _t(spark, data_dir, "stat_snaps"),
                                 _t(spark, data_dir, "league_dim"))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's status row: newest run, view sizes and capped issue count."""
    return views.overview(ledger(spark, data_dir), current_standings(spark, data_dir),
                          current_games(spark, data_dir), current_leaders(spark, data_dir),
                          _t(spark, data_dir, "issue_log"))


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful run's standings with the team's rank change since its previous run."""
    return views.standings_history(ledger(spark, data_dir), _t(spark, data_dir, "standing_snaps"),
                                   _t(spark, data_dir, "league_dim"),
                                   _t(spark, data_dir, "team_dim"))


def issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue counts per run, source and severity for the issues page."""
    return views.issue_breakdown(_t(spark, data_dir, "issue_log"))


# --- reports -------------------------------------------------------------------

def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current player statistics by sport, then first metric descending."""
    return reports.leaderboard(current_leaders(spark, data_dir))


def standings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current standings by sport, league name and rank."""
    return reports.standings_report(current_standings(spark, data_dir))


def games_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current games by sport, league name and date text."""
    return reports.games_report(current_games(spark, data_dir))


FACET_SELECTION = {"sport": ["basketball", "hockey"], "province": ["QC", "NS"]}


def facet_filter(spark: SparkSession, data_dir: str,
                 selections: dict | None = None) -> DataFrame:
    """Current standings narrowed by the dashboard's facet selections."""
    chosen = FACET_SELECTION if selections is None else selections
    return reports.facet_filter(current_standings(spark, data_dir), chosen).select(
        "id", "sport", "province", "source", "league_name", "team_name", "rank", "pts")


def facet_values(spark: SparkSession, data_dir: str,
                 selections: dict | None = None) -> DataFrame:
    """Choices of each facet over current standings, given earlier selections."""
    chosen = {"sport": ["basketball"]} if selections is None else selections
    return reports.facet_values(current_standings(spark, data_dir), chosen)


def player_search(spark: SparkSession, data_dir: str, text: str = "Ren") -> DataFrame:
    """Current player statistics whose name contains the search text, ignoring case."""
    return reports.player_search(current_leaders(spark, data_dir), text).select(
        "id", "player_name", "team_name", "league_name", "metric_1")


# --- exports -------------------------------------------------------------------

def _export(spark: SparkSession, view: DataFrame, kind: str, sport: str) -> DataFrame:
    rows, _ = exports.export_csv(view, kind, sport, new_output_dir(spark, "export"))
    return rows


def export_standings(spark: SparkSession, data_dir: str, sport: str = "basketball") -> DataFrame:
    """One sport's current standings written as CSV; returns the written rows."""
    return _export(spark, current_standings(spark, data_dir), "standings", sport)


def export_leaders(spark: SparkSession, data_dir: str, sport: str = "basketball") -> DataFrame:
    """One sport's current player statistics written as CSV; returns the written rows."""
    return _export(spark, current_leaders(spark, data_dir), "leaders", sport)


def export_games(spark: SparkSession, data_dir: str, sport: str = "basketball") -> DataFrame:
    """One sport's current games written as CSV; returns the written rows."""
    return _export(spark, current_games(spark, data_dir), "games", sport)


# --- snapshot store ------------------------------------------------------------

def rerun_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every run's snapshots, then store them all again as a retry.

    Returns the stored row count per (kind, run_id) after the retry, which
    equals the input count when a retry replaces rather than appends.
    """
    root = new_output_dir(spark, "snapshots")
    counted = []
    for kind, table in exports.SNAPSHOT_TABLES.items():
        facts = _t(spark, data_dir, table)
        path = f"{root}/{table}"
        exports.write_snapshots(facts, path)
        exports.write_snapshots(facts, path)
        stored = exports.read_snapshots(spark, path, table)
        counted.append(stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(kind).alias("kind"), "run_id", "rows"))
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


# --- column helpers as table jobs ----------------------------------------------

def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored league names with white space collapsed and trimmed."""
    return _t(spark, data_dir, "league_dim").select(
        "id", C.clean_text("display_name").alias("cleaned"))


def slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-style slug of each stored team name."""
    return _t(spark, data_dir, "team_dim").select("id", C.slug("name").alias("slug"))


def stable_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-1 keys of each stored team's league and name, at three lengths."""
    t = _t(spark, data_dir, "team_dim")
    return t.select("id", *[C.stable_key("league_id", "name", length=n).alias(f"key{n}")
                            for n in (12, 16, 40)])


def infer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source guessed from the shape of each stored league's site id."""
    return _t(spark, data_dir, "league_dim").select(
        "id", C.infer_source("source_league_id").alias("inferred"))


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run event's time as ISO text in UTC."""
    events = _t(spark, data_dir, "run_events")
    return (events.groupBy("event_id").agg(F.max("at").alias("at"))
            .select("event_id", C.iso_timestamp("at").alias("text")))


def canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored metrics JSON rewritten with sorted keys and compact separators."""
    return _t(spark, data_dir, "stat_snaps").select(
        "id", C.canonical_json("metrics_json").alias("canonical"))


def classify_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sport of each captured URL by the words it contains."""
    urls = _t(spark, data_dir, "captures").select("url").distinct()
    return urls.select("url", C.classify_sport("url").alias("sport"))


def expire_captures(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Apply the 30-day retention, write the retained archive, return counts per kind."""
    from pennant.sources.captures import expire_captures as expire
    kept, counts = expire(_t(spark, data_dir, "captures"), as_of, 30)
    kept.write.mode("overwrite").parquet(new_output_dir(spark, "captures"))
    return counts


# --- SQL over the store ----------------------------------------------------------

# A dashboard query: one sport's current standings, the sport bound as a parameter.
STANDINGS_FOR_SPORT = """
SELECT league_name, team_name, rank, gp, w, l, pts
FROM current_standings
WHERE sport = :sport
"""


def query_views(spark: SparkSession, data_dir: str, sql: str = STANDINGS_FOR_SPORT,
                args: dict | None = None) -> DataFrame:
    """Parameterised SQL over the stored tables and views of ``data_dir``."""
    return views.query_views(spark, data_dir, sql, args or {"sport": "basketball"})


# --- reference SQL -----------------------------------------------------------------
#
# DuckDB SQL that states what some of the jobs above return, over the same
# tables registered as views under their names. tests/ compare each job with
# its statement.

RUN_LEDGER_CTE = """
events AS (SELECT DISTINCT * FROM run_events),
ledger AS (
    SELECT run_id,
           coalesce(max(label) FILTER (WHERE event = 'start'), max(label)) AS label,
           min("at") FILTER (WHERE event = 'start') AS started_at,
           arg_max_null("at", "at") FILTER (WHERE event = 'finish') AS finished_at,
           coalesce(arg_max_null(status, "at") FILTER (WHERE event = 'finish'), 'running') AS status,
           arg_max_null(summary_json, "at") FILTER (WHERE event = 'finish') AS summary_json
    FROM events GROUP BY run_id)
"""

CURRENT_RUNS_CTE = RUN_LEDGER_CTE + """,
succeeded AS (SELECT * FROM ledger WHERE status = 'success'),
current_runs AS (
    SELECT run_id, label, started_at, status FROM succeeded
    WHERE date_trunc('second', started_at) = (SELECT max(date_trunc('second', started_at)) FROM succeeded))
"""

CURRENT_VIEWS_CTE = CURRENT_RUNS_CTE + """,
current_standings AS (
    SELECT s.id, s.run_id, s.league_id, s.team_id, s.rank, s.gp, s.w, s.l, s.pts,
           g.source, g.source_league_id, g.sport, g.province, g.display_name AS league_name,
           t.name AS team_name
    FROM standing_snaps s JOIN league_dim g ON s.league_id = g.id
    LEFT JOIN team_dim t ON t.id = s.team_id
    WHERE s.run_id IN (SELECT run_id FROM current_runs)),
current_games AS (
    SELECT s.id, s.run_id, s.league_id, s.source_game_id, s.date_time, s.home_team, s.away_team,
           s.home_score, s.away_score, s.status, s.venue,
           g.source, g.source_league_id, g.sport, g.province, g.display_name AS league_name
    FROM game_snaps s JOIN league_dim g ON s.league_id = g.id
    WHERE s.run_id IN (SELECT run_id FROM current_runs)),
current_leaders AS (
    SELECT s.id, s.run_id, s.league_id, s.player_id, s.player_name, s.team_name, s.stat_group,
           s.rank, s.metric_1, s.metric_2, s.metric_3, s.metric_4, s.metric_5,
           g.source, g.source_league_id, g.sport, g.province, g.display_name AS league_name
    FROM stat_snaps s JOIN league_dim g ON s.league_id = g.id
    WHERE s.run_id IN (SELECT run_id FROM current_runs))
"""

RUN_LEDGER_SQL = "WITH " + RUN_LEDGER_CTE + """
SELECT run_id, label, timezone('UTC', started_at) AS started_at,
       timezone('UTC', finished_at) AS finished_at, status, summary_json
FROM ledger
"""

LATEST_SUCCESSFUL_RUN_SQL = "WITH " + CURRENT_RUNS_CTE + """
SELECT run_id, label, timezone('UTC', started_at) AS started_at, status FROM current_runs
"""

SOURCE_HEALTH_SQL = "WITH " + RUN_LEDGER_CTE + """
SELECT source, timezone('UTC', last_started_at) AS last_started_at, latest_status FROM (
    SELECT label AS source, max(started_at) OVER (PARTITION BY label) AS last_started_at,
           status AS latest_status,
           row_number() OVER (PARTITION BY label ORDER BY started_at DESC NULLS LAST,
                              run_id DESC) AS rn
    FROM ledger) WHERE rn = 1
"""

CURRENT_STANDINGS_SQL = "WITH " + CURRENT_VIEWS_CTE + "SELECT * FROM current_standings"
CURRENT_GAMES_SQL = "WITH " + CURRENT_VIEWS_CTE + "SELECT * FROM current_games"
CURRENT_LEADERS_SQL = "WITH " + CURRENT_VIEWS_CTE + "SELECT * FROM current_leaders"

LEADERBOARD_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT sport, source, league_name, player_name, team_name, stat_group, rank,
       metric_1, metric_2, metric_3
FROM current_leaders ORDER BY sport, metric_1 DESC NULLS LAST
"""

STANDINGS_REPORT_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT sport, province, source, league_name, team_name, rank, gp, w, l, pts
FROM current_standings ORDER BY sport NULLS LAST, league_name NULLS LAST, rank NULLS LAST
"""

GAMES_REPORT_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT sport, source, league_name, date_time, away_team, away_score, home_team, home_score,
       status, venue
FROM current_games ORDER BY sport NULLS LAST, league_name NULLS LAST, date_time NULLS LAST
"""

RECENT_RUNS_SQL = "WITH " + RUN_LEDGER_CTE + """
SELECT row_number() OVER (ORDER BY started_at DESC NULLS LAST, run_id DESC) AS pos,
       run_id, label, timezone('UTC', started_at) AS started_at,
       timezone('UTC', finished_at) AS finished_at, status
FROM ledger ORDER BY pos LIMIT 50
"""

RECENT_ISSUES_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, ord DESC NULLS LAST, id DESC) AS pos,
       id, run_id, source, source_league_id, severity, message, raw_pointer,
       timezone('UTC', created_at) AS created_at
FROM issue_log ORDER BY pos LIMIT 300
"""

FACET_FILTER_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT id, sport, province, source, league_name, team_name, rank, pts
FROM current_standings
WHERE sport IN ('basketball', 'hockey') AND province IN ('QC', 'NS')
"""

PLAYER_SEARCH_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT id, player_name, team_name, league_name, metric_1
FROM current_leaders WHERE contains(lower(coalesce(player_name, '')), lower('Ren'))
"""

FACET_VALUES_SQL = "WITH " + CURRENT_VIEWS_CTE + """,
chosen AS (SELECT * FROM current_standings WHERE sport IN ('basketball'))
SELECT DISTINCT 'sport' AS facet, sport AS value FROM current_standings WHERE sport <> ''
UNION SELECT DISTINCT 'province', province FROM chosen WHERE province <> ''
UNION SELECT DISTINCT 'source', source FROM chosen WHERE source <> ''
UNION SELECT DISTINCT 'league_name', league_name FROM chosen WHERE league_name <> ''
UNION SELECT DISTINCT 'team_name', team_name FROM chosen WHERE team_name <> ''
"""

EXPORT_STANDINGS_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT source, league_name, team_name, rank, gp, w, l, pts
FROM current_standings WHERE sport = 'basketball'
ORDER BY source NULLS FIRST, league_name NULLS FIRST, rank NULLS FIRST
"""

EXPORT_LEADERS_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT source, league_name, player_name, team_name, stat_group, rank,
       metric_1, metric_2, metric_3, metric_4, metric_5
FROM current_leaders WHERE sport = 'basketball'
ORDER BY source NULLS FIRST, league_name NULLS FIRST, stat_group NULLS FIRST, rank NULLS FIRST
"""

EXPORT_GAMES_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT source, league_name, date_time, away_team, home_team, away_score, home_score, status, venue
FROM current_games WHERE sport = 'basketball'
ORDER BY source NULLS FIRST, league_name NULLS FIRST, date_time NULLS FIRST
"""

RUN_SUMMARY_SQL = "WITH " + RUN_LEDGER_CTE + """,
written AS (
    SELECT run_id, 'standings' AS kind FROM standing_snaps
    UNION ALL SELECT run_id, 'games' FROM game_snaps
    UNION ALL SELECT run_id, 'player_stats' FROM stat_snaps
    UNION ALL SELECT run_id, 'issues' FROM issue_log),
per_run AS (
    SELECT run_id,
           count(*) FILTER (WHERE kind = 'standings') AS standings,
           count(*) FILTER (WHERE kind = 'games') AS games,
           count(*) FILTER (WHERE kind = 'player_stats') AS player_stats,
           count(*) FILTER (WHERE kind = 'issues') AS issues
    FROM written GROUP BY run_id),
runs AS (SELECT run_id FROM ledger UNION SELECT run_id FROM per_run)
SELECT r.run_id, l.label, l.status,
       coalesce(p.standings, 0) AS standings, coalesce(p.games, 0) AS games,
       coalesce(p.player_stats, 0) AS player_stats, coalesce(p.issues, 0) AS issues,
       coalesce(p.standings, 0) + coalesce(p.games, 0) + coalesce(p.player_stats, 0)
           + coalesce(p.issues, 0) AS total
FROM runs r LEFT JOIN per_run p USING (run_id) LEFT JOIN ledger l USING (run_id)
"""

OVERVIEW_SQL = "WITH " + CURRENT_VIEWS_CTE + """,
newest AS (SELECT started_at, status FROM ledger
           ORDER BY started_at DESC NULLS LAST, run_id DESC LIMIT 1)
SELECT (SELECT timezone('UTC', started_at) FROM newest) AS last_run_at,
       (SELECT status FROM newest) AS last_status,
       (SELECT count(*) FROM current_standings) AS standings,
       (SELECT count(*) FROM current_games) AS games,
       (SELECT count(*) FROM current_leaders) AS leaders,
       least((SELECT count(*) FROM issue_log), 300) AS issues
"""

RERUN_SNAPSHOTS_SQL = """
SELECT 'standings' AS kind, run_id, count(*) AS rows FROM standing_snaps GROUP BY run_id
UNION ALL SELECT 'games', run_id, count(*) FROM game_snaps GROUP BY run_id
UNION ALL SELECT 'player_stats', run_id, count(*) FROM stat_snaps GROUP BY run_id
"""

QUERY_VIEWS_SQL = "WITH " + CURRENT_VIEWS_CTE + """
SELECT league_name, team_name, rank, gp, w, l, pts FROM current_standings
WHERE sport = 'basketball'
"""

# a run of Unicode white space, as a quoted pattern
BLANKS_SQL = (r"'[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
              r"\x{202f}\x{205f}\x{3000}]+'")

CLEANED_LEAGUE_NAMES_SQL = f"""
SELECT id, trim(regexp_replace(coalesce(display_name, ''), {BLANKS_SQL}, ' ', 'g')) AS cleaned
FROM league_dim
"""

TEAM_SLUGS_SQL = """
SELECT id, coalesce(nullif(trim(regexp_replace(lower(name), '[^a-z0-9]+', '-', 'g'), '-'), ''),
                    'unknown') AS slug
FROM team_dim
"""

TEAM_KEYS_SQL = """
SELECT id, substr(k, 1, 12) AS key12, substr(k, 1, 16) AS key16, k AS key40
FROM (SELECT id, sha1(coalesce(league_id, '') || '|' || coalesce(name, '')) AS k FROM team_dim)
"""

LEAGUE_SOURCE_GUESS_SQL = """
SELECT id, CASE
    WHEN starts_with(source_league_id, 'hmhshl') THEN 'hmhshl'
    WHEN starts_with(source_league_id, 'ranking-') THEN 'bc_basketball'
    WHEN regexp_full_match(source_league_id, '[0-9A-Fa-f-]{36}') THEN 'rseq'
    WHEN regexp_full_match(source_league_id, '[0-9]+') THEN 'bc'
    ELSE 'unknown' END AS inferred
FROM league_dim
"""

EVENT_TIMES_SQL = """
SELECT event_id, strftime(timezone('UTC', max("at")), '%Y-%m-%dT%H:%M:%SZ') AS text
FROM run_events GROUP BY event_id
"""

URL_SPORTS_SQL = """
SELECT url, CASE
    WHEN contains(lower(url), 'basket') THEN 'basketball'
    WHEN contains(lower(url), 'hockey') THEN 'hockey'
    WHEN contains(lower(url), 'football') THEN 'football'
    ELSE 'unknown' END AS sport
FROM (SELECT DISTINCT url FROM captures)
"""

EXPIRED_CAPTURES_SQL = """
SELECT kind,
       count(*) FILTER (WHERE fetched_at >= TIMESTAMPTZ '2026-11-20 00:00:00+00') AS kept,
       count(*) FILTER (WHERE fetched_at < TIMESTAMPTZ '2026-11-20 00:00:00+00') AS expired
FROM captures GROUP BY kind
"""

STANDINGS_HISTORY_SQL = "WITH " + RUN_LEDGER_CTE + """,
ok AS (SELECT run_id, started_at FROM ledger WHERE status = 'success'),
rows_ AS (
    SELECT s.id, s.run_id, o.started_at, s.league_id, g.display_name AS league_name, s.team_id,
           s.rank, s.pts
    FROM standing_snaps s JOIN ok o USING (run_id) JOIN league_dim g ON g.id = s.league_id),
per_run AS (
    SELECT league_id, team_id, run_id, started_at, min(rank) AS run_rank
    FROM rows_ WHERE team_id IS NOT NULL GROUP BY league_id, team_id, run_id, started_at),
prev AS (
    SELECT league_id, team_id, run_id,
           lag(run_id) OVER w AS prev_run_id, lag(run_rank) OVER w AS prev_rank
    FROM per_run WINDOW w AS (PARTITION BY league_id, team_id ORDER BY started_at, run_id))
SELECT r.id, r.run_id, timezone('UTC', r.started_at) AS started_at, r.league_id, r.league_name, r.team_id, t.name AS team_name,
       r.rank, r.pts, p.prev_run_id, p.prev_rank, p.prev_rank - r.rank AS rank_change
FROM rows_ r LEFT JOIN prev p USING (league_id, team_id, run_id)
LEFT JOIN team_dim t ON t.id = r.team_id
"""

ISSUE_BREAKDOWN_SQL = """
SELECT run_id, source, lower(severity) AS severity, count(*) AS issues,
       timezone('UTC', min(created_at)) AS first_at, timezone('UTC', max(created_at)) AS last_at
FROM issue_log GROUP BY run_id, source, lower(severity)
"""
