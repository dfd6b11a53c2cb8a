"""Checks on what the runs brought back: do standings and games agree, is anything missing?"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.operators.games import successful_runs, team_name_key, team_sides

COUNTED = ["gp", "w", "l"]


def reconcile_standings(ledger: DataFrame, standings: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Published games, wins and losses of each standing against those counted from the run's games.

    Games stored twice with the same content count once, draws count as games only.
    A standing agrees unless a published number differs from its count.
    """
    runs = successful_runs(ledger).select("run_id")
    own = standings.select("id", "run_id", "league_id", "team_id", *COUNTED).join(runs, "run_id", "left_semi").join(
        teams.select(F.col("id").alias("team_id"), team_name_key("name").alias("team")), "team_id")
    content = [c for c in games.columns if c not in ("id", "ord", "created_at")]
    played = games.where("home_score IS NOT NULL AND away_score IS NOT NULL").join(runs, "run_id", "left_semi") \
        .dropDuplicates(content)
    won, lost = F.col("scored") > F.col("conceded"), F.col("scored") < F.col("conceded")
    counts = team_sides(played, "run_id").groupBy("run_id", "league_id", "team").agg(
        F.count("*").alias("games"), F.count_if(won).alias("wins"), F.count_if(lost).alias("losses"))
    found = own.join(counts, ["run_id", "league_id", "team"], "left") \
        .fillna(0, ["games", "wins", "losses"])
    pairs = zip(COUNTED, ["games", "wins", "losses"], strict=True)
    agrees = F.lit(True)
    for published, counted in pairs:
        agrees &= F.coalesce(F.col(published) == F.col(counted), F.lit(True))
    return found.select("id", "run_id", "league_id", "team_id", *COUNTED, "games", "wins", "losses",
                        agrees.alias("agrees"))


def coverage_drops(ledger: DataFrame, facts: dict[str, DataFrame], issues: DataFrame,
                   leagues: DataFrame) -> DataFrame:
    """Leagues of which a successful run stored fewer rows of a kind than the run before.

    ``facts`` has a snapshot table per kind. The run before is the previous
    successful one of the same label. ``errors`` counts the run's error issues
    about the league; ``recovered_run_id`` is the first later run of the label
    with at least as many rows as there had been.
    """
    by_label = Window.partitionBy("label").orderBy(F.col("started_at").asc_nulls_first(), "run_id")
    runs = ledger.where(F.col("status") == "success").select(
        "run_id", "label", F.row_number().over(by_label).alias("number"))
    counts = None
    for kind, table in facts.items():
        own = table.groupBy("run_id", "league_id").agg(F.count("*").alias("records")).withColumn("kind", F.lit(kind))
        counts = own if counts is None else counts.unionByName(own)
    counts = counts.join(runs, "run_id")
    league = ["label", "league_id", "kind"]
    dropped = counts.select(*league, "number", "records").repartition(*league) \
        .sortWithinPartitions(*league, F.desc("number")).mapInArrow(_drops, DROPS)
    named = runs.select("label", "number", "run_id")
    before = named.select("label", (F.col("number") + 1).alias("number"), F.col("run_id").alias("previous_run_id"))
    later = named.select("label", F.col("number").alias("later"), F.col("run_id").alias("recovered_run_id"))
    # the row after a label's last run meets no run and falls away
    dropped = dropped.join(named, ["label", "number"]).join(before, ["label", "number"]) \
        .join(later, ["label", "later"], "left")

    errors = issues.where(F.lower("severity") == "error").groupBy("run_id", "source", "source_league_id") \
        .agg(F.count("*").alias("errors"))
    errors = errors.join(leagues.select(F.col("id").alias("league_id"), "source", "source_league_id"),
                         ["source", "source_league_id"]).select("run_id", "league_id", "errors")
    return dropped.join(errors, ["run_id", "league_id"], "left").select(
        "run_id", "league_id", "kind", "previous_run_id", "previous_records", "records",
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"), "recovered_run_id")


DROPS = "label string, league_id string, kind string, number int, previous_records long, records long, later int"


def _drops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with fewer records than the run before, for each league and kind that has any.

    Rows come league by league, latest run first. ``later`` is the next run that has as
    many records again. Only runs that exceed all nearer ones can be that, so one pass
    over a short stack finds it, and leagues may go on from batch to batch.
    """
    league, stack = None, []
    after = (0, 0)      # number and records of the row before, which is a later run
    for batch in batches:
        found = []
        for *own, number, records in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != league:
                league, stack, after = own, [], (0, 0)
            while stack and stack[-1][1] < records:
                stack.pop()
            left = after[1] if after[0] == number + 1 else 0
            if left < records:
                found.append((*own, number + 1, records, left, stack[-1][0] if stack else None))
            after = (number, records)
            stack.append(after)
        columns = list(zip(*found, strict=True)) or [[]] * 7
        kinds = [pa.string()] * 3 + [pa.int32(), pa.int64(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=[part.split()[0] for part in DROPS.split(", ")])
