"""Current views: the snapshots of the newest successful run(s).

A snapshot row is kept when its run is current (semi join against the
handful of current run ids, which AQE turns into a broadcast) and its league
is stored (inner join against the league dimension, small next to the facts;
the planner broadcasts it when its measured size allows, and AQE splits the
hot league's partition if it falls back to a sort-merge join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.operators.runs import latest_successful_run

LEAGUE_ATTRS = ["source", "source_league_id", "sport", "province", "league_name"]

STANDING_COLUMNS = ["id", "run_id", "league_id", "team_id", "rank", "gp", "w", "l", "pts"]
GAME_COLUMNS = ["id", "run_id", "league_id", "source_game_id", "date_time", "home_team",
                "away_team", "home_score", "away_score", "status", "venue"]
LEADER_COLUMNS = ["id", "run_id", "league_id", "player_id", "player_name", "team_name",
                  "stat_group", "rank", "metric_1", "metric_2", "metric_3", "metric_4",
                  "metric_5"]


def _leagues(league_dim: DataFrame) -> DataFrame:
    return league_dim.select(F.col("id").alias("league_id"), "source", "source_league_id",
                             "sport", "province", F.col("display_name").alias("league_name"))


def _current(facts: DataFrame, ledger: DataFrame, league_dim: DataFrame,
             columns: list[str]) -> DataFrame:
    runs = latest_successful_run(ledger).select("run_id")
    current = facts.select(*columns).join(runs, "run_id", "left_semi")
    return current.join(_leagues(league_dim), "league_id", "inner").select(
        *columns, *LEAGUE_ATTRS)


def current_standings(ledger: DataFrame, standings: DataFrame, league_dim: DataFrame,
                      team_dim: DataFrame) -> DataFrame:
    """Current standings with league attributes and the stored team name."""
    view = _current(standings, ledger, league_dim, STANDING_COLUMNS)
    teams = team_dim.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    return view.join(teams, "team_id", "left").select(*STANDING_COLUMNS, *LEAGUE_ATTRS,
                                                      "team_name")


def current_games(ledger: DataFrame, games: DataFrame, league_dim: DataFrame) -> DataFrame:
    """Current games with league attributes; team names stay as scraped."""
    return _current(games, ledger, league_dim, GAME_COLUMNS)


def current_leaders(ledger: DataFrame, player_stats: DataFrame,
                    league_dim: DataFrame) -> DataFrame:
    """Current player statistics with league attributes; names from the snapshot."""
    return _current(player_stats, ledger, league_dim, LEADER_COLUMNS)


def overview(ledger: DataFrame, standings_view: DataFrame, games_view: DataFrame,
             leaders_view: DataFrame, issues: DataFrame, issue_cap: int = 300) -> DataFrame:
    """One status row: newest run (any status), view sizes, issue count capped.

    All inputs are narrowed to a tag plus the newest-run fields and unioned,
    so the whole row is one global aggregate with partial aggregation on
    every input; no join between single-row results is needed.
    """
    none_ts = F.lit(None).cast("timestamp")
    none_s = F.lit(None).cast("string")

    def tagged(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.lit(tag).alias("tag"), none_ts.alias("started_at"),
                         none_s.alias("run_id"), none_s.alias("status"))

    runs = ledger.select(F.lit("run").alias("tag"), "started_at", "run_id", "status")
    union = (runs.unionByName(tagged(standings_view, "standings"))
             .unionByName(tagged(games_view, "games"))
             .unionByName(tagged(leaders_view, "leaders"))
             .unionByName(tagged(issues, "issues")))
    is_run = F.col("tag") == "run"
    newest = F.max_by(F.when(is_run, F.struct("started_at", "status")),
                      F.when(is_run, F.struct("started_at", "run_id")))
    row = union.agg(
        newest.alias("last"),
        F.count_if(F.col("tag") == "standings").cast("bigint").alias("standings"),
        F.count_if(F.col("tag") == "games").cast("bigint").alias("games"),
        F.count_if(F.col("tag") == "leaders").cast("bigint").alias("leaders"),
        F.count_if(F.col("tag") == "issues").cast("bigint").alias("issues"))
    return row.select(F.col("last.started_at").alias("last_run_at"),
                      F.col("last.status").alias("last_status"),
                      "standings", "games", "leaders",
                      F.least("issues", F.lit(issue_cap).cast("bigint")).alias("issues"))


def register_views(spark, data_dir: str) -> list[str]:
    """Temporary views over a store: every stored table, the ledger and the current views.

    A table the store does not have yet reads as empty with its full
    schema, so every view exists and queries over a fresh store return no
    rows instead of failing.
    """
    from pennant.operators.runs import run_ledger, source_health
    from pennant.sources.tables import SCHEMAS, read_table

    tables = {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    ledger = run_ledger(tables["run_events"])
    named = dict(tables)
    named["run_ledger"] = ledger
    named["current_standings"] = current_standings(ledger, tables["standing_snaps"],
                                                   tables["league_dim"], tables["team_dim"])
    named["current_games"] = current_games(ledger, tables["game_snaps"], tables["league_dim"])
    named["current_leaders"] = current_leaders(ledger, tables["stat_snaps"], tables["league_dim"])
    named["source_health"] = source_health(ledger)
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return sorted(named)


def query_views(spark, data_dir: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL (``:name`` markers bound from ``args``) over a store's views."""
    register_views(spark, data_dir)
    return spark.sql(sql, args=args or None)


def standings_history(ledger: DataFrame, standings: DataFrame, league_dim: DataFrame,
                      team_dim: DataFrame) -> DataFrame:
    """Every successful run's standings with each team's rank in its previous successful run.

    A team's rank in a run is its best (smallest) rank there, as a page seen
    twice stores the row twice. The previous run is found with a window over
    one row per (league, team, run), so the window never sees repeated rows;
    the window partitions by league and team, which spreads even the largest
    league over many tasks. Rows without a team id have no history.
    """
    ok = (ledger.filter(F.col("status") == "success")
          .select("run_id", "started_at"))
    rows = (standings.select("id", "run_id", "league_id", "team_id", "rank", "pts")
            .join(ok, "run_id")
            .join(_leagues(league_dim).select("league_id", "league_name"), "league_id"))
    per_run = (rows.filter(F.col("team_id").isNotNull())
               .groupBy("league_id", "team_id", "run_id", "started_at")
               .agg(F.min("rank").alias("run_rank")))
    w = Window.partitionBy("league_id", "team_id").orderBy("started_at", "run_id")
    prev = per_run.select("league_id", "team_id", "run_id",
                          F.lag("run_id").over(w).alias("prev_run_id"),
                          F.lag("run_rank").over(w).alias("prev_rank"))
    teams = team_dim.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    out = (rows.join(prev, ["league_id", "team_id", "run_id"], "left")
           .join(teams, "team_id", "left"))
    return out.select("id", "run_id", "started_at", "league_id", "league_name", "team_id",
                      "team_name", "rank", "pts", "prev_run_id", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def issue_breakdown(issues: DataFrame) -> DataFrame:
    """Issues per run, source and severity (case folded), with their first and last time."""
    return (issues.groupBy("run_id", "source", F.lower("severity").alias("severity"))
            .agg(F.count(F.lit(1)).alias("issues"), F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at")))
