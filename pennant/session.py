"""Session settings and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pennant") -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC, Arrow, no web UI."""
    spark = (SparkSession.builder.master(master).appName(app_name)
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.execution.arrow.pyspark.enabled", "true")
             # pages reach the parse in Arrow batches; bodies can be hundreds of KB, so a
             # batch of 256 pages keeps a Python worker's memory bounded
             .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.driver.memory", "8g")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session without one gets
    a fresh local folder; a cluster session without one is an error, as
    executors could not read each other's local folders.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="pennant-")
        spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job's written tables."""
    return os.path.join(shared_dir(spark), "pennant", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Used where an expensive result (such as parsed pages) feeds several
    branches of one job: it is computed once, and lineage is cut, so a lost
    executor re-reads the table instead of re-running the parse.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    # the schema is known, so no footer needs to be read to infer it
    return spark.read.schema(df.schema).parquet(path)


# Most bytes that keep_keys broadcasts, with KEY_OVERHEAD for each key's place in the hash table.
BROADCAST_KEY_BYTES = 128 << 20
KEY_OVERHEAD = 32


def keep_keys(big: DataFrame, keys: DataFrame, key: str,
              max_bytes: int = BROADCAST_KEY_BYTES) -> DataFrame:
    """Rows of ``big`` whose ``key`` is in ``keys``, without shuffling ``big`` when possible.

    The size of ``keys`` is added up first; up to ``max_bytes`` it is broadcast,
    so the large side (such as capture bodies) never moves. Beyond that the semi
    join is left to the planner, which shuffles both sides.
    """
    bounded = keys.select(key)
    length = F.coalesce(F.octet_length(F.col(key).cast("string")), F.lit(0))
    if (bounded.agg(F.sum(length + KEY_OVERHEAD)).first()[0] or 0) <= max_bytes:
        bounded = F.broadcast(bounded)
    return big.join(bounded, key, "left_semi")
