"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it left, as a DataFrame with
the columns of ``documents``, and returns its own. ``run`` writes every stage's
result to the shared checkpoint folder and reads it back, so that a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm import bpe, lines, mixing, near_duplicates, toxicity
from pennant.llm.jobs import vocabulary_path
from pennant.session import materialize


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew where there is one."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.char_length("text").cast(kind))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labelled ones among them, lets pass."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.train_on(docs, labels))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    return _like(docs, lines.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions wanted of their sources; those taken twice come twice."""
    taken, _, _ = mixing.mix_sources(docs, F.array("source"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return taken.where("copies > 0").select("doc", times).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the check that they decode to its text."""
    encoded = bpe.encode_texts(docs.withColumn("_sum", F.xxhash64(F.coalesce("text", F.lit("")))), vocabulary_path())
    return encoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                          (F.xxhash64("decoded") == F.col("_sum")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
