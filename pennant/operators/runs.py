"""The run ledger and the questions asked of it.

Run events arrive as an append-only stream of start and finish rows, some
delivered twice and not in time order. Every fold here is a grouped
aggregate that is insensitive to exact repeats (min, max, max_by), so no
separate de-duplication shuffle is needed and partial aggregation happens
map-side before the shuffle on run_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["run_id", "label", "started_at", "finished_at", "status", "summary_json"]


def run_ledger(run_events: DataFrame, with_summary: bool = True) -> DataFrame:
    """One row per run: label, start, and the latest finish (else running).

    Several finish events resolve to the one with the latest ``at`` (then the
    greatest event_id), so re-delivered or retried finishes are harmless.
    Without ``with_summary`` the summary column is NULL and never read, so a
    scan of the events skips that column.
    """
    is_start = F.col("event") == "start"
    is_finish = F.col("event") == "finish"
    summary = F.col("summary_json") if with_summary else F.lit(None).cast("string")
    finish = F.when(is_finish, F.struct("at", "status", summary.alias("summary_json")))
    finish_order = F.when(is_finish, F.struct("at", "event_id"))
    folded = run_events.groupBy("run_id").agg(
        F.coalesce(F.max(F.when(is_start, F.col("label"))), F.max("label")).alias("label"),
        F.min(F.when(is_start, F.col("at"))).alias("started_at"),
        F.max_by(finish, finish_order).alias("f"))
    return folded.select(
        "run_id", "label", "started_at",
        F.col("f.at").alias("finished_at"),
        F.coalesce(F.col("f.status"), F.lit("running")).alias("status"),
        F.col("f.summary_json").alias("summary_json"))


def latest_successful_run(ledger: DataFrame) -> DataFrame:
    """Successful runs whose start, cut to whole seconds, is the newest one.

    Runs that start in the same second all qualify. The newest second is a
    one-row aggregate joined back, which the planner broadcasts.
    """
    ok = (ledger.filter(F.col("status") == "success")
          .withColumn("started_sec", F.date_trunc("second", "started_at")))
    newest = ok.agg(F.max("started_sec").alias("started_sec"))
    return (ok.join(newest, "started_sec", "left_semi")
            .select("run_id", "label", "started_at", "status"))


def source_health(ledger: DataFrame) -> DataFrame:
    """Per run label: newest start and the status of that run (ties: greatest run_id)."""
    return ledger.groupBy(F.col("label").alias("source")).agg(
        F.max("started_at").alias("last_started_at"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("latest_status"))


def newest_first(df: DataFrame, n: int, *order) -> DataFrame:
    """Top ``n`` rows by ``order`` with a 1-based ``pos``.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge of at most ``n`` rows per partition, so the window that numbers the
    rows only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def recent_runs(ledger: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest runs, any status, newest first."""
    order = [F.col("started_at").desc_nulls_last(), F.col("run_id").desc()]
    return newest_first(ledger, n, *order).select(
        "pos", "run_id", "label", "started_at", "finished_at", "status")


def recent_issues(issues: DataFrame, n: int = 300) -> DataFrame:
    """The ``n`` newest issues by creation time, then insertion order, then id."""
    order = [F.col("created_at").desc_nulls_last(), F.col("ord").desc_nulls_last(),
             F.col("id").desc()]
    return newest_first(issues, n, *order).select(
        "pos", "id", "run_id", "source", "source_league_id", "severity", "message",
        "raw_pointer", "created_at")


def run_summary(ledger: DataFrame, standings: DataFrame, games: DataFrame,
                player_stats: DataFrame, issues: DataFrame) -> DataFrame:
    """Rows written per run and kind, repeats counted, with ledger label and status.

    Each fact table is first reduced to (run_id, count) by a partial
    aggregate, so only one small row per run and table reaches the union.
    Runs that appear only in a fact table are kept with NULL label and status.
    """
    kinds = {"standings": standings, "games": games, "player_stats": player_stats,
             "issues": issues}
    parts = []
    for name, df in kinds.items():
        counted = df.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.select("run_id", *[
            (F.col("n") if other == name else F.lit(0).cast("bigint")).alias(other)
            for other in kinds]))
    parts.append(ledger.select("run_id", *[F.lit(0).cast("bigint").alias(k) for k in kinds]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("run_id").agg(*[F.sum(k).cast("bigint").alias(k) for k in kinds])
    total = sum((F.col(k) for k in kinds), F.lit(0).cast("bigint"))
    return (counts.join(ledger.select("run_id", "label", "status"), "run_id", "left")
            .select("run_id", "label", "status", *kinds, total.alias("total")))
