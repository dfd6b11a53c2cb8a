"""Ingest runs: records of one run merged into the dimensions and stored by run.

A run writes, in this order:

1. a ``start`` event to ``run_events`` (the run shows as running);
2. its snapshots and issues, each table partitioned by run_id with dynamic
   partition overwrite, so a retried run replaces its own rows and never
   touches other runs;
3. a new version of the league, team and player dimensions in a folder of its own;
4. a ``finish`` event with the run status and its summary, which names that version.

Readers take snapshots only from successful runs and the dimensions from the
version that the newest finish event names, so nothing of a run is visible
before its finish event and a run that breaks leaves them as they were. A run
that fails or breaks stores only its error issues and a failed finish event. Every table lives under ``store_dir`` as
``<name>.parquet`` and is read back with :func:`pennant.sources.tables.read_table`.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.functions.columns import stable_key
from pennant.operators import ingest, merge
from pennant.plans.page_jobs import all_captures, discover_leagues
from pennant.session import materialize, new_output_dir
from pennant.sources.captures import expire_captures
from pennant.sources.tables import DIMENSIONS, SCHEMAS, VERSIONS, read_table

# Settings of the ingest queries: the run time and the season year they assume.
RUN_TIME = dt.datetime(2026, 12, 20, 6, 0, 0, tzinfo=dt.timezone.utc)
SEASON_YEAR = 2026

KINDS = ["leagues", "teams", "standings", "games", "player_stats", "issues"]


class RunFailed(RuntimeError):
    """Raised after a failed run has been recorded, when the caller asks for it."""


def _table(store_dir: str, name: str) -> str:
    return os.path.join(store_dir, f"{name}.parquet")


def _write_run_partition(df: DataFrame, store_dir: str, name: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(_table(store_dir, name)))


def _event(spark: SparkSession, run_id: str, label: str, event: str, status: str,
           at: dt.datetime, summary: str | None) -> DataFrame:
    row = [(run_id, label, event, status, at, summary)]
    df = spark.createDataFrame(row, "run_id string, label string, event string, status string, "
                                    "at timestamp, summary_json string")
    return df.select(F.xxhash64("run_id", "event").alias("event_id"), *df.columns)


def _append_event(df: DataFrame, store_dir: str) -> None:
    df.write.mode("append").parquet(_table(store_dir, "run_events"))


def _with_ord(df: DataFrame, run_id: str, kind: str) -> DataFrame:
    """Insertion order and id for one run's rows of one kind.

    A range-partitioned sort by the crawl order ``o`` followed by
    ``monotonically_increasing_id`` numbers the rows in that order on every
    executor at once; no single task sees all rows.
    """
    ordered = df.orderBy("o").withColumn("ord", F.monotonically_increasing_id())
    return ordered.withColumn("id", stable_key(F.lit(run_id), F.lit(kind),
                                               F.col("ord").cast("string")))


def _counts(payload: ingest.Payload) -> DataFrame:
    """Records per source and kind, before any merging, so repeats count."""
    parts = None
    for kind in KINDS:
        df = getattr(payload, kind).select("source", F.lit(kind).alias("kind"))
        parts = df if parts is None else parts.unionByName(df)
    return parts.groupBy("source").agg(
        *[F.count_if(F.col("kind") == k).cast("bigint").alias(k) for k in KINDS])


def merge_dimensions(payload: ingest.Payload, dims: dict[str, DataFrame],
                     now: dt.datetime) -> dict[str, DataFrame]:
    """New dimension versions plus the records resolved against them.

    Returns league_dim, team_dim, player_dim (each written once) and the
    keyed standings, games and player stats ready to be stamped.
    """
    league_dim, team_dim, player_dim = dims["league_dim"], dims["team_dim"], dims["player_dim"]

    # leagues: the batch, then placeholders for ids referenced but known nowhere
    batch = payload.leagues
    referenced = None
    for kind in ("teams", "standings", "games", "player_stats"):
        r = getattr(payload, kind).select("source", "source_league_id")
        referenced = r if referenced is None else referenced.unionByName(r)
    holders = merge.placeholder_leagues(referenced, batch, league_dim).select(
        "*", F.lit("{}").alias("metadata_json"),
        ingest.order(F.col("source"), 99).alias("o"))
    leagues = materialize(merge.upsert_leagues(league_dim, batch.unionByName(holders), now,
                                               ["o"]), "league_dim")
    league_ids = leagues.select(F.col("id").alias("league_key"), "source", "source_league_id")

    def keyed(df: DataFrame) -> DataFrame:
        return df.join(league_ids, ["source", "source_league_id"])

    # teams: batch teams, then teams inferred for standings that match none
    tb = keyed(payload.teams).select(
        F.col("league_key").alias("league_id"),
        merge.team_key(F.col("source_league_id"), F.col("source_team_id"), F.col("name"))
        .alias("source_team_id"), "name", "short_code", "o")
    teams = merge.upsert_teams(team_dim, tb, now, ["o"])
    st = keyed(payload.standings).withColumnRenamed("source_team_id", "site_team_id")
    first = merge.resolve_teams(st, teams)
    inferred = merge.infer_teams(first.filter(F.col("team_id").isNull()))
    teams = materialize(merge.upsert_teams(teams, inferred, now, ["o"]), "team_dim")
    standings = merge.resolve_teams(st, teams)

    # players: site id, else a hash of league, team and name; team by name only
    ps = keyed(payload.player_stats).select("*", F.lit(None).cast("string").alias("site_team_id"))
    ps = merge.resolve_teams(ps, teams)
    ps = ps.withColumn("source_player_key", F.coalesce(
        F.col("source_player_id"),
        merge.player_key(F.col("source_league_id"), F.col("team_name"), F.col("player_name"))))
    pb = ps.select("source", "source_player_key", "source_player_id",
                   F.col("player_name").alias("name"), "team_id", "o")
    players = materialize(merge.upsert_players(player_dim, pb, now, ["o"]), "player_dim")
    ps = ps.join(players.select(F.col("id").alias("player_id"), "source", "source_player_key"),
                 ["source", "source_player_key"], "left")
    return {"league_dim": leagues, "team_dim": teams, "player_dim": players,
            "standings": standings, "games": keyed(payload.games), "player_stats": ps}


def stamp_snapshots(merged: dict[str, DataFrame], run_id: str,
                    now: dt.datetime) -> dict[str, DataFrame]:
    """Snapshot rows of one run: run id, stored league and team ids, order, id and time."""
    stamp = F.lit(now).cast("timestamp")
    rid = F.lit(run_id)
    return {
        "standing_snaps": _with_ord(merged["standings"], run_id, "standings").select(
            "id", "ord", rid.alias("run_id"), F.col("league_key").alias("league_id"), "team_id",
            "rank", "gp", "w", "l", "pts", "custom_json", stamp.alias("created_at")),
        "game_snaps": _with_ord(merged["games"], run_id, "games").select(
            "id", "ord", rid.alias("run_id"), F.col("league_key").alias("league_id"),
            "source_game_id", "date_time", "home_team", "away_team", "home_score", "away_score",
            "status", "venue", "custom_json", stamp.alias("created_at")),
        "stat_snaps": _with_ord(merged["player_stats"], run_id, "player_stats").select(
            "id", "ord", rid.alias("run_id"), F.col("league_key").alias("league_id"),
            "player_id", "player_name", "team_name", "stat_group", "rank", "metric_1",
            "metric_2", "metric_3", "metric_4", "metric_5", "metrics_json",
            stamp.alias("created_at")),
    }


def stamp_issues(issues: DataFrame, run_id: str, now: dt.datetime) -> DataFrame:
    """Issue rows of one run with run id, insertion order, id and creation time."""
    return _with_ord(issues, run_id, "issues").select(
        "id", "ord", F.lit(run_id).alias("run_id"), "source", "source_league_id", "severity",
        "message", "raw_pointer", F.lit(now).cast("timestamp").alias("created_at"))


def write_run_tables(tables: dict[str, DataFrame], store_dir: str) -> None:
    """Store one run's rows of each run-partitioned table (a retry replaces them)."""
    for name, df in tables.items():
        _write_run_partition(df.select(*SCHEMAS[name].fieldNames()), store_dir, name)


def write_dimensions(merged: dict[str, DataFrame], store_dir: str, run_id: str) -> str:
    """Store a version of the dimensions that nobody reads yet; returns its name."""
    version = f"{run_id}-{uuid.uuid4().hex[:12]}"
    for name in DIMENSIONS:
        merged[name].select(*SCHEMAS[name].fieldNames()).write.parquet(
            _table(os.path.join(store_dir, VERSIONS, version), name))
    return version


def clear_run(spark: SparkSession, store_dir: str, run_id: str) -> None:
    """Replace what a broken run stored of its snapshots by nothing."""
    for name in ("standing_snaps", "game_snaps", "stat_snaps"):
        if read_table(spark, store_dir, name).where(F.col("run_id") == run_id).isEmpty():
            continue
        schema = T.StructType([f for f in SCHEMAS[name].fields if f.name != "run_id"])
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(
            os.path.join(_table(store_dir, name), f"run_id={run_id}"))


def persist(spark: SparkSession, payload: ingest.Payload, dims: dict[str, DataFrame],
            store_dir: str, run_id: str, now: dt.datetime) -> str:
    """Merge one run's records into the dimensions and store its snapshots and issues.

    Returns the name of the new version of the dimensions.
    """
    merged = merge_dimensions(payload, dims, now)
    tables = stamp_snapshots(merged, run_id, now)
    tables["issue_log"] = stamp_issues(payload.issues, run_id, now)
    write_run_tables(tables, store_dir)
    return write_dimensions(merged, store_dir, run_id)


def run_records(captures: DataFrame, robots: DataFrame, scope: ingest.Scope,
                year: int = SEASON_YEAR, enabled: dict[str, bool] | None = None) -> ingest.Payload:
    """The records of one run, each kind computed once and written to the shared folder."""
    spark = captures.sparkSession
    fetched = materialize(ingest.fetch_table(captures, robots), "fetched")
    payload = ingest.run_payload(spark, fetched, None, scope, year, fetched=fetched,
                                 enabled=enabled)
    written = {k: materialize(getattr(payload, k), f"run_{k}") for k in KINDS}
    # the fatal reasons are read once, to decide the run's status
    return ingest.Payload(fatal=payload.fatal, **written)


def _close_failed(reasons: DataFrame, scope: ingest.Scope, store_dir: str, run_id: str,
                  now: dt.datetime) -> str:
    """Store an error issue for each reason and a failed finish event; returns the first message."""
    issues = reasons.select(
        "source", F.lit(scope.league_id).cast("string").alias("source_league_id"),
        F.lit("error").alias("severity"), "message", "raw_pointer",
        F.struct("source", "message", "raw_pointer").alias("o"))
    write_run_tables({"issue_log": stamp_issues(issues, run_id, now)}, store_dir)
    message = reasons.agg(F.min_by("message", F.struct("source", "message"))).first()[0]
    _append_event(_event(reasons.sparkSession, run_id, scope.label, "finish", "failed", now,
                         json.dumps({"error": message}, ensure_ascii=False)), store_dir)
    return message


def run(spark: SparkSession, captures: DataFrame, robots: DataFrame,
        dims:dict[str, DataFrame], store_dir: str, scope: ingest.Scope,
        run_id: str | None = None, now: dt.datetime | None = None, year: int = SEASON_YEAR,
        raise_on_failure: bool = False, enabled: dict[str, bool] | None = None) -> DataFrame:
    """One ingest run; returns its summary: records per source and kind, and the status.

    ``scope`` is checked when it is built, so an unknown source fails before
    a run is started. ``dims`` are the stored dimensions to merge into.
    ``enabled`` maps source names to False to leave them out of a run over
    all sources. ``run_id`` may hold letters, digits, dots, hyphens and
    underscores. The stored summary also counts the captures that are past
    retention, ready for :func:`pennant.plans.store_jobs.expire_captures`.
    """
    run_id = run_id or str(uuid.uuid4())
    if not re.fullmatch(r"[\w.-]+", run_id, re.ASCII):
        raise ValueError(f"Not a run id: {run_id!r}")
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    _append_event(_event(spark, run_id, scope.label, "start", "running", now, None), store_dir)

    try:
        payload = run_records(captures, robots, scope, year, enabled)
        fatal = materialize(payload.fatal.distinct(), "fatal")
        failed = not fatal.isEmpty()
        if not failed:
            version = persist(spark, payload, dims, store_dir, run_id, now)
            # one row per source: small and bounded by the number of sources
            counts = [r.asDict() for r in _counts(payload).collect()]
            expired = expire_captures(captures, now)[1].agg(F.sum("expired")).first()[0] or 0
    except Exception as error:
        # a run that breaks must not stay in the ledger as running
        reason = spark.createDataFrame(
            [(scope.source or "all", f"{type(error).__name__}: {error}".splitlines()[0], None)],
            "source string, message string, raw_pointer string")
        clear_run(spark, store_dir, run_id)
        _close_failed(reason, scope, store_dir, run_id, now)
        raise
    if failed:
        message = _close_failed(fatal, scope, store_dir, run_id, now)
        if raise_on_failure:
            raise RunFailed(message)
        return _summary_frame(spark, run_id, scope.label, "failed", [])

    totals = {k: sum(int(r[k]) for r in counts) for k in KINDS}
    _append_event(_event(spark, run_id, scope.label, "finish", "success", now,
                         json.dumps(totals | {"expired_captures": expired, "dimensions": version})), store_dir)
    return _summary_frame(spark, run_id, scope.label, "success", counts)


def _summary_frame(spark: SparkSession, run_id: str, label: str, status: str,
                   counts: list[dict]) -> DataFrame:
    rows = [(run_id, label, status, r["source"], *[int(r[k]) for k in KINDS]) for r in counts]
    total = [(run_id, label, status, "total",
              *[sum(int(r[k]) for r in counts) for k in KINDS])]
    schema = ("run_id string, label string, status string, source string, "
              + ", ".join(f"{k} bigint" for k in KINDS))
    return spark.createDataFrame(rows + total, schema)


# --- queries ---------------------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, dict]:
    dims = {n: read_table(spark, data_dir, n) for n in ("league_dim", "team_dim", "player_dim")}
    return all_captures(spark, data_dir), read_table(spark, data_dir, "robots_files"), dims


def _run_query(spark: SparkSession, data_dir: str, scope: ingest.Scope) -> DataFrame:
    caps, robots, dims = _inputs(spark, data_dir)
    store = new_output_dir(spark, "store")
    return run(spark, caps, robots, dims, store, scope, now=RUN_TIME)


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run over all four sources into a fresh store seeded with the stored dimensions."""
    return _run_query(spark, data_dir, ingest.Scope())


def ingest_source(spark: SparkSession, data_dir: str, source: str = "bc_basketball") -> DataFrame:
    """One run over one named source (basketball by default)."""
    return _run_query(spark, data_dir, ingest.Scope(source))


def ingest_league(spark: SparkSession, data_dir: str, source: str = "bc_football",
                  league_id: str | None = None) -> DataFrame:
    """One league run; by default the first league the football seed pages link."""
    if league_id is None:
        found = (discover_leagues(spark, data_dir).filter(F.col("source") == source)
                 .agg(F.min("league_id").alias("league_id")).collect())
        league_id = found[0]["league_id"] or "0"
    return _run_query(spark, data_dir, ingest.Scope(source, league_id))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run over the league feed: pages, embedded ids, documents, records."""
    return _run_query(spark, data_dir, ingest.Scope("rseq"))


def hockey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run over the hockey site's standings, team pages and schedules."""
    return _run_query(spark, data_dir, ingest.Scope("hmhshl"))


def football_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run over the football site: seed, discovery, redirects, league pages, text fallback."""
    return _run_query(spark, data_dir, ingest.Scope("bc_football"))


def basketball_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run over the basketball site: seed and pickers, season filter, league pages, rankings."""
    return _run_query(spark, data_dir, ingest.Scope("bc_basketball"))


def _payload(spark: SparkSession, data_dir: str, scope: ingest.Scope) -> tuple[ingest.Payload, dict]:
    caps, robots, dims = _inputs(spark, data_dir)
    return run_records(caps, robots, scope, SEASON_YEAR), dims


def append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp one run's parsed standings, games and player stats and append them to a store.

    Nothing is de-duplicated: a record parsed twice is stored twice. Returns
    the stored rows of the run with their kind.
    """
    payload, dims = _payload(spark, data_dir, ingest.Scope())
    run_id = "append-" + RUN_TIME.strftime("%Y%m%dT%H%M%S")
    merged = merge_dimensions(payload, dims, RUN_TIME)
    store = new_output_dir(spark, "store")
    write_run_tables(stamp_snapshots(merged, run_id, RUN_TIME), store)
    kinds = {"standing_snaps": "standings", "game_snaps": "games", "stat_snaps": "player_stats"}
    out = None
    for table, kind in kinds.items():
        df = read_table(spark, store, table).select(
            F.lit(kind).alias("kind"), "id", "ord", "run_id", "league_id", "created_at")
        out = df if out is None else out.unionByName(df)
    return out


def log_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one run's issues to an issue log and return the stored rows."""
    payload, _ = _payload(spark, data_dir, ingest.Scope())
    run_id = "issues-" + RUN_TIME.strftime("%Y%m%dT%H%M%S")
    store = new_output_dir(spark, "store")
    write_run_tables({"issue_log": stamp_issues(payload.issues, run_id, RUN_TIME)}, store)
    return read_table(spark, store, "issue_log")
