"""From raw documents to packed training batches, one stage after the other.

Every stage takes all documents that its predecessor kept and returns those that it keeps, with their
columns; the last returns the batches. A stage's result is written as Parquet and read again before the
next one starts, so a lost executor never sets the pipeline back by more than a stage. No documents give no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm import decontamination, near_duplicates, packing, quality, toxicity
from surveyspark.session import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of good quality is below 0.3."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.column(F.col("text")) >= 0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of being toxic is 0.5 or more."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.column(F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-equal texts.

    Of rows that share an id, one stays. Null texts and documents without an id are no copies.
    """
    classes = near_duplicates.near_duplicates(docs)
    kept = docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of two words or more; a single word proves nothing."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.col("text").rlike(r"\S\s+\S"))
    with Workspace(spark) as ws:
        leaks = ws.result(decontamination.find_leaks(docs, items))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal all remaining text to training batches of similar length."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    with Workspace(spark) as ws:
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
        for _, stage in STAGES[:-1]:
            docs = ws.table(stage(spark, docs, sf_dir))
        return ws.result(STAGES[-1][1](spark, docs, sf_dir))
