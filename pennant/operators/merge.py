"""Dimension merges and team resolution.

Dimensions are type-1: a batch record replaces the stored values of its
key, the last record of the batch (by capture order) winning, while the
stored surrogate id and creation time are kept. Each merge is one grouped
``max_by`` over the batch (partial aggregation before the shuffle, so a
key repeated across many captures costs one row per partition) followed by
one full outer join with the stored dimension on the natural key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import stable_key

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Fold A-Z to a-z only, as a database's ASCII lower() does."""
    return F.translate(c, UPPER, LOWER)


def type1_merge(dim: DataFrame, batch: DataFrame, key: list[str], values: list[str],
                order: list[str], now: dt.datetime, new_id: Column,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Merge ``batch`` into ``dim`` on ``key``; the last batch record per key wins.

    ``values`` are replaced (NULLs included, but for those in ``keep``, where
    the stored value outlives a NULL) for keys in the batch;
    ``updated_at`` becomes ``now``. Stored rows keep id and created_at; new
    keys get ``new_id`` (an expression over the key columns) and ``now``.
    Columns of ``dim`` outside key and values pass through for stored keys.
    """
    last = batch.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_b"))
    stamp = F.lit(now).cast("timestamp")
    merged = dim.alias("d").join(last.alias("n"), key, "full")
    in_batch = F.col("_b").isNotNull()
    kept = [c for c in dim.columns if c not in key and c not in values
            and c not in ("id", "created_at", "updated_at")]
    return merged.select(
        F.coalesce(F.col("d.id"), new_id).alias("id"),
        *key,
        *[F.when(in_batch & (F.lit(v not in keep) | F.col(f"_b.{v}").isNotNull()), F.col(f"_b.{v}"))
          .otherwise(F.col(f"d.{v}")).alias(v) for v in values],
        *[F.col(f"d.{c}").alias(c) for c in kept],
        F.coalesce(F.col("d.created_at"), stamp).alias("created_at"),
        F.when(in_batch, stamp).otherwise(F.col("d.updated_at")).alias("updated_at"))


def league_key(source: Column, source_league_id: Column) -> Column:
    """Stored league id: 16 hex of SHA-1 of source|source_league_id."""
    return stable_key(source, source_league_id, length=16)


LEAGUE_VALUES = ["sport", "province", "season_label", "display_name", "metadata_json"]


def upsert_leagues(dim: DataFrame, batch: DataFrame, now: dt.datetime,
                   order: list[str] | None = None) -> DataFrame:
    """``batch``: source, source_league_id, the league values and the order columns."""
    b = batch
    if "metadata_json" not in b.columns:
        b = b.withColumn("metadata_json", F.lit(None).cast("string"))
    out = type1_merge(dim, b, ["source", "source_league_id"], LEAGUE_VALUES,
                      order or ["fetched_at", "capture_id"], now,
                      league_key(F.col("source"), F.col("source_league_id")),
                      keep=("metadata_json",))
    return out.select("id", "source", "source_league_id", "sport", "province", "season_label",
                      "display_name", "metadata_json", "created_at", "updated_at")


def team_key(source_league_id: Column, source_team_id: Column, name: Column) -> Column:
    """Natural team key: the site id, else 16 hex of SHA-1 of the site's league id and the name."""
    return F.coalesce(source_team_id, stable_key(source_league_id, name, length=16))


def new_team_id() -> Column:
    """Id of a team created by a merge: SHA-1 of its league and site key."""
    return stable_key(F.lit("team"), F.col("league_id"), F.col("source_team_id"))


def upsert_teams(dim: DataFrame, batch: DataFrame, now: dt.datetime,
                 order: list[str] | None = None) -> DataFrame:
    """``batch``: league_id, source_team_id, name, short_code and the order columns."""
    out = type1_merge(dim, batch, ["league_id", "source_team_id"], ["name", "short_code"],
                      order or ["fetched_at", "capture_id", "pos"], now, new_team_id())
    return out.select("id", "league_id", "source_team_id", "name", "short_code",
                      "created_at", "updated_at")


def player_key(source_league_id: Column, team_name: Column, player_name: Column) -> Column:
    """Natural key of a player without a site id: SHA-1 of the site's league id, team and name."""
    return stable_key(source_league_id, F.coalesce(team_name, F.lit("")), player_name)


def upsert_players(dim: DataFrame, batch: DataFrame, now: dt.datetime,
                   order: list[str]) -> DataFrame:
    """``batch``: source, source_player_key, source_player_id, name, team_id, order columns."""
    new_id = stable_key(F.lit("player"), F.col("source"), F.col("source_player_key"))
    out = type1_merge(dim, batch, ["source", "source_player_key"],
                      ["source_player_id", "name", "team_id"], order, now, new_id,
                      keep=("team_id",))
    return out.select("id", "source", "source_player_key", "source_player_id", "name",
                      "team_id", "created_at", "updated_at")


def placeholder_leagues(referenced: DataFrame, known: DataFrame, dim: DataFrame) -> DataFrame:
    """Referenced (source, source_league_id) pairs known neither in the batch nor stored."""
    keys = ["source", "source_league_id"]
    missing = (referenced.select(*keys).distinct()
               .join(known.select(*keys), keys, "left_anti")
               .join(dim.select(*keys), keys, "left_anti"))
    return missing.select(*keys, F.lit("unknown").alias("sport"),
                          F.lit("unknown").alias("province"),
                          F.lit(None).cast("string").alias("season_label"),
                          F.col("source_league_id").alias("display_name"))


def resolve_teams(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Attach ``team_id`` and ``matched_by`` to records with league_key, site_team_id, team_name.

    First by site id within the league, else by ASCII-folded name within the
    league (smallest source_team_id among equal names), else NULL. Both sides
    of the dimension are reduced to one row per join key first, so the joins
    never multiply records.
    """
    by_id = (teams.groupBy(F.col("league_id").alias("league_key"),
                           F.col("source_team_id").alias("site_team_id"))
             .agg(F.min("id").alias("id_match")))
    by_name = (teams.groupBy(F.col("league_id").alias("league_key"),
                             ascii_lower(F.col("name")).alias("folded"))
               .agg(F.min_by("id", F.struct("source_team_id", "id")).alias("name_match")))
    r = (records.withColumn("folded", ascii_lower(F.col("team_name")))
         .join(by_id, ["league_key", "site_team_id"], "left")
         .join(by_name, ["league_key", "folded"], "left"))
    return (r.withColumn("team_id", F.coalesce("id_match", "name_match"))
            .withColumn("matched_by", F.when(F.col("id_match").isNotNull(), "id")
                        .when(F.col("name_match").isNotNull(), "name"))
            .drop("folded", "id_match", "name_match"))


def infer_teams(unmatched: DataFrame) -> DataFrame:
    """New teams for standings that matched no team.

    ``unmatched``: league_key, source_league_id, site_team_id, team_name and an
    order column ``o``. The key is the site id, else a hash of the league and name. The
    first standing per key names the team, and a later standing whose folded
    name equals an earlier new team's is not a new team, as a row-by-row
    insert that looks each standing up before inserting would find it.
    """
    keyed = unmatched.withColumn(
        "source_team_id", team_key(F.col("source_league_id"), F.col("site_team_id"), F.col("team_name")))
    first_by_key = (keyed.groupBy("league_key", "source_team_id")
                    .agg(F.min_by("team_name", "o").alias("name"), F.min("o").alias("o")))
    first_by_name = (first_by_key.groupBy("league_key", ascii_lower(F.col("name")).alias("folded"))
                     .agg(F.min_by(F.struct("source_team_id", "name"), "o").alias("t"),
                          F.min("o").alias("o")))
    return first_by_name.select(F.col("league_key").alias("league_id"), "t.source_team_id",
                                "t.name", F.lit(None).cast("string").alias("short_code"), "o")


def merge_payloads(html_standings: DataFrame, feed_standings: DataFrame, *carried: str) -> DataFrame:
    """UNION ALL of HTML and feed standing records with a record id that keeps their order.

    ``carried`` names further columns of both that stay.
    """
    html = html_standings.select(
        F.concat_ws(":", F.lit("h"), F.col("capture_id").cast("string"),
                    F.col("table_idx").cast("string"), F.col("row_idx").cast("string")).alias("rec"),
        "source", F.col("league_id").cast("string").alias("league_id"), "team_name", "rank", "pts", *carried)
    fed = feed_standings.select(
        F.concat_ws(":", F.lit("f"), F.col("capture_id").cast("string"),
                    F.col("pos").cast("string")).alias("rec"),
        F.lit("rseq").alias("source"), "league_id", "team_name", "rank", "pts", *carried)
    return html.unionByName(fed)
