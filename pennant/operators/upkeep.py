"""Repairs of a store: crashed runs closed and removed, twin teams merged.

Each repair returns the new versions of the tables it changes and leaves the
stored ones alone, so that a crash on the way costs nothing: the caller writes
the new versions and switches to them when all are complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import stable_key
from pennant.operators.games import team_name_key
from pennant.operators.runs import run_ledger

SNAPSHOTS = {"standings": "standing_snaps", "games": "game_snaps", "player_stats": "stat_snaps"}


def broken_runs(run_events: DataFrame) -> DataFrame:
    """Ledger rows of runs that started and never finished."""
    ledger = run_ledger(run_events, with_summary=False)
    return ledger.where("started_at IS NOT NULL AND finished_at IS NULL").select("run_id", "label", "started_at")


def repair_runs(tables: dict[str, DataFrame], now: dt.datetime) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Close broken runs as failed, log an error for each and drop the snapshot rows they left.

    ``tables`` has run_events, issue_log and the three snapshot tables; no run may
    be active. Returns one row per broken run, with the rows removed of each kind,
    and the new versions of all five tables. Ids of new events and issues follow
    from the run, so that a repeated repair writes the same rows.
    """
    broken = broken_runs(tables["run_events"])
    found = broken.select("*", F.lit(now).cast("timestamp").alias("finished_at"), F.lit("failed").alias("status"))
    new = {}
    for kind, name in SNAPSHOTS.items():
        counts = tables[name].groupBy("run_id").agg(F.count("*").alias(kind))
        found = found.join(counts, "run_id", "left").withColumn(kind, F.coalesce(kind, F.lit(0)).cast("bigint"))
        new[name] = tables[name].join(broken, "run_id", "left_anti").select(*tables[name].columns)
    stamp = F.lit(now).cast("timestamp")
    finishes = broken.select(
        F.xxhash64(F.lit("repair"), "run_id").alias("event_id"), "run_id", "label", F.lit("finish").alias("event"),
        F.lit("failed").alias("status"), stamp.alias("at"), F.lit("{}").alias("summary_json"))
    last = tables["issue_log"].groupBy("run_id").agg(F.max("ord").alias("last"))
    place = F.locate(":", "label")
    issues = broken.join(last, "run_id", "left").select(
        stable_key(F.lit("repair"), "run_id").alias("id"), (F.coalesce("last", F.lit(-1)) + 1).alias("ord"), "run_id",
        F.when(place > 0, F.substring_index("label", ":", 1)).otherwise(F.col("label")).alias("source"),
        F.when(place > 0, F.expr("substring(label, locate(':', label) + 1)")).alias("source_league_id"),
        F.lit("error").alias("severity"), F.lit("The run broke off; its partial snapshots were removed").alias("message"),
        F.lit(None).cast("string").alias("raw_pointer"), stamp.alias("created_at"))
    new["issue_log"] = tables["issue_log"].unionByName(issues)
    new["run_events"] = tables["run_events"].unionByName(finishes)
    return found, new


def team_twins(teams: DataFrame) -> DataFrame:
    """(id, kept_id) of every stored team: the row that stands for it, itself if it has no twin.

    Rows of one league whose names are equal after cleaning, ignoring case, are
    twins. A numeric site id is kept before any other, then the smallest site id
    and id. Rows without a name have no twins.
    """
    name = F.nullif(team_name_key("name"), F.lit(""))
    t = teams.select("id", "league_id", name.alias("name"), "source_team_id")
    order = F.struct(~F.coalesce(F.col("source_team_id").rlike(r"\A[0-9]+\z"), F.lit(False)), "source_team_id", "id")
    kept = t.where("name IS NOT NULL").groupBy("league_id", "name").agg(F.min_by("id", order).alias("kept_id"))
    return t.join(kept, ["league_id", "name"], "left").select("id", F.coalesce("kept_id", "id").alias("kept_id"))


def merge_team_twins(teams: DataFrame, standings: DataFrame, players: DataFrame,
                     ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge twin teams and point standings and players to the one kept.

    Returns a row per stored team with its ``kept_id`` and the standings and
    players it had before, and the new versions of the three tables.
    """
    twins = team_twins(teams)
    report = twins
    for name, table in (("standings", standings), ("players", players)):
        counts = table.where("team_id IS NOT NULL").groupBy(F.col("team_id").alias("id")).agg(F.count("*").alias(name))
        report = report.join(counts, "id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    moved = twins.where("id != kept_id")
    gone = moved.select("id")

    def repoint(table: DataFrame) -> DataFrame:
        own = moved.withColumnRenamed("id", "team_id")
        return table.join(own, "team_id", "left").withColumn("team_id", F.coalesce("kept_id", "team_id")) \
            .select(*table.columns)

    return report, {"standing_snaps": repoint(standings), "player_dim": repoint(players),
                    "team_dim": teams.join(gone, "id", "left_anti").select(*teams.columns)}
