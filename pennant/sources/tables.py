"""Readers for the stored tables, each with its declared schema.

Reading with an explicit schema (not inference) means a file whose columns
drift fails at read time instead of producing silently different types, and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "captures": _schema(("capture_id", L), ("url", S), ("kind", S), ("source", S),
                        ("status", I), ("fetched_at", TS), ("body", S)),
    # pages that the basketball seed pages link to, stored apart
    "linked_captures": _schema(("capture_id", L), ("url", S), ("kind", S), ("source", S),
                               ("status", I), ("fetched_at", TS), ("body", S)),
    "robots_files": _schema(("host", S), ("status", I), ("body", S), ("fetched_at", TS)),
    "run_events": _schema(("event_id", L), ("run_id", S), ("label", S), ("event", S),
                          ("status", S), ("at", TS), ("summary_json", S)),
    "league_dim": _schema(("id", S), ("source", S), ("source_league_id", S), ("sport", S),
                          ("province", S), ("season_label", S), ("display_name", S),
                          ("metadata_json", S), ("created_at", TS), ("updated_at", TS)),
    "team_dim": _schema(("id", S), ("league_id", S), ("source_team_id", S), ("name", S),
                        ("short_code", S), ("created_at", TS), ("updated_at", TS)),
    "player_dim": _schema(("id", S), ("source", S), ("source_player_key", S),
                          ("source_player_id", S), ("name", S), ("team_id", S),
                          ("created_at", TS), ("updated_at", TS)),
    "standing_snaps": _schema(("id", S), ("ord", L), ("run_id", S), ("league_id", S),
                              ("team_id", S), ("rank", L), ("gp", L), ("w", L), ("l", L),
                              ("pts", D), ("custom_json", S), ("created_at", TS)),
    "game_snaps": _schema(("id", S), ("ord", L), ("run_id", S), ("league_id", S),
                          ("source_game_id", S), ("date_time", S), ("home_team", S),
                          ("away_team", S), ("home_score", L), ("away_score", L),
                          ("status", S), ("venue", S), ("custom_json", S),
                          ("created_at", TS)),
    "stat_snaps": _schema(("id", S), ("ord", L), ("run_id", S), ("league_id", S),
                          ("player_id", S), ("player_name", S), ("team_name", S),
                          ("stat_group", S), ("rank", L), ("metric_1", D), ("metric_2", D),
                          ("metric_3", D), ("metric_4", D), ("metric_5", D),
                          ("metrics_json", S), ("created_at", TS)),
    "issue_log": _schema(("id", S), ("ord", L), ("run_id", S), ("source", S),
                         ("source_league_id", S), ("severity", S), ("message", S),
                         ("raw_pointer", S), ("created_at", TS)),
}


DIMENSIONS = ("league_dim", "team_dim", "player_dim")
VERSIONS = "dimensions"     # folder of a store that holds a subfolder for each version of them


def _published(spark: SparkSession, data_dir: str) -> str:
    """The folder that holds the dimensions: that of the version named by the newest finish event, if any."""
    versions = os.path.join(data_dir, VERSIONS)
    if not _exists(spark, versions):
        return data_dir
    done = read_table(spark, data_dir, "run_events").where("event = 'finish' AND status = 'success'").select(
        F.get_json_object("summary_json", f"$.{VERSIONS}").alias("version"), "at", "event_id").where("version IS NOT NULL")
    newest = done.agg(F.max_by("version", F.struct("at", "event_id"))).first()[0]
    return os.path.join(versions, newest) if newest else versions


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table from ``<data_dir>/<name>.parquet`` (file or folder).

    In a store that ingest runs write, dimensions are read in the version that the
    newest successful run published. A table that does not exist yet reads as an
    empty DataFrame with its full schema, so views over a fresh store return no
    rows instead of failing.
    """
    schema = SCHEMAS[name]
    if name in DIMENSIONS:
        data_dir = _published(spark, data_dir)
    path = os.path.join(data_dir, f"{name}.parquet")
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ValueError when a stored table's columns or types differ from its declaration.

    Only the file footers are read. A table that does not exist yet passes.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    if not _exists(spark, path):
        return
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wanted = {f.name: f.dataType for f in SCHEMAS[name].fields}
    wrong = sorted(n for n, t in wanted.items() if n in found and found[n] != t)
    missing = sorted(set(wanted) - set(found))
    if wrong or missing:
        raise ValueError(f"{name}: columns with other types {wrong}, missing columns {missing}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Store:
    """The stored tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
