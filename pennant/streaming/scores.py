"""Live scores: a table of games kept up to date while captured pages and feeds arrive.

Every micro-batch of captures becomes one small partition of partial results: per
game its newest scores, when it was first scored, and the least and greatest pair
of scores seen. These fold together in any order and may be repeated, so a batch
that is run again after a failure replaces its own partition, and captures that
come late or twice give the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pennant.operators import feed, pages, records, textgames
from pennant.session import materialize
from pennant.sources.captures import usable_pages
from pennant.sources.tables import SCHEMAS

GAME = ["source", "league_id", "date_time", "home_team", "away_team"]
PARTIAL = ("source string, league_id string, date_time string, home_team string, away_team string, "
           "newest struct<at: struct<fetched_at: timestamp, capture_id: bigint, place: bigint, row: bigint>, "
           "home_score: bigint, away_score: bigint>, first_scored timestamp, "
           "least struct<home_score: bigint, away_score: bigint>, greatest struct<home_score: bigint, away_score: bigint>")


def scored_games(captures: DataFrame) -> DataFrame:
    """Every game that a capture shows with both scores, with its place in the archive as ``at``.

    Games come from schedule tables, from text cards on pages without such a
    table, and from feed documents.
    """
    parsed = materialize(pages.parse_pages(usable_pages(captures, "html").where(records.schedule_page()))
                         .withColumn("has_games", records.has_table_games()), "schedule_pages")
    text_pages = parsed.where(textgames.schedule_text_pages() & ~F.col("has_games"))

    def shaped(games: DataFrame, place: str, row: str) -> DataFrame:
        at = F.struct("fetched_at", "capture_id", F.col(place).cast("bigint").alias("place"), F.col(row).cast("bigint").alias("row"))
        return games.where("home_score IS NOT NULL AND away_score IS NOT NULL").select(
            "source", "league_id", F.coalesce("date_time", F.lit("")).alias("date_time"), "home_team", "away_team",
            at.alias("at"), F.struct("home_score", "away_score").alias("score"))

    cards = textgames.text_games(text_pages).withColumn("league_id", records.page_league(F.col("source"), F.col("url")))
    documents = feed.feed_games(feed.feed_documents(captures)).withColumn("source", F.lit(feed.FEED_SOURCE))
    return shaped(records.html_games(pages.table_rows(parsed)), "table_idx", "row_idx").unionByName(
        shaped(cards, "line_no", "line_no")).unionByName(shaped(documents, "pos", "pos"))


def partial_scores(games: DataFrame) -> DataFrame:
    """One row per game of a batch, ready to be folded with those of other batches."""
    newest = F.max(F.struct("at", "score.home_score", "score.away_score"))
    return games.groupBy(*GAME).agg(newest.alias("newest"), F.min("at.fetched_at").alias("first_scored"),
                                    F.min("score").alias("least"), F.max("score").alias("greatest"))


def follow_scores(captures: DataFrame, table_dir: str, checkpoint: str, **trigger: object) -> StreamingQuery:
    """Start keeping the score table in ``table_dir`` up to date with a stream of captures.

    ``trigger`` goes to the stream's writer, such as ``processingTime="1 minute"``.
    """
    def update(batch: DataFrame, number: int) -> None:
        partial_scores(scored_games(batch)).write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={number}"))

    return captures.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The score table as it stands: one row per game with its newest scores."""
    partial = spark.read.schema(PARTIAL).parquet(table_dir)
    folded = partial.groupBy(*GAME).agg(
        F.max("newest").alias("newest"), F.min("first_scored").alias("first_scored"),
        (F.min("least") != F.max("greatest")).alias("corrected"))
    return folded.select(*GAME, "newest.home_score", "newest.away_score", "first_scored", "corrected")


def arriving_captures(spark: SparkSession, data_dir: str, files_at_once: int = 64) -> DataFrame:
    """The capture archive of a data folder as a stream of its files.

    The path is a pattern that only the archive matches: a stream takes a plain
    path to be a folder, and the archive may be a single file.
    """
    return (spark.readStream.schema(SCHEMAS["captures"]).option("maxFilesPerTrigger", files_at_once)
            .parquet(os.path.join(data_dir, "captures.parque[t]")))
