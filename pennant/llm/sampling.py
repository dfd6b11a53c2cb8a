"""Bounded random samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 30


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int,
                     seed: int = 7) -> DataFrame:
    """About ``per_class`` rows of each class, all of them where there are fewer.

    Rows are chosen by a hash of ``key``, so that a rerun takes the same ones.
    Rows with a null label belong to no class.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    share = F.lit(0)
    for row in sizes.collect():     # one row per class
        share = F.when(F.col(label) == F.lit(row[0]),
                       F.lit(int(SCALE * min(1.0, per_class / row["count"])))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SCALE)) < share)
