"""Each corpus operator applied to its whole table below a folder: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm import (decontamination, filter_audit, language, licenses, manifest, near_duplicates, near_vectors,
                             neighbours, packing, quality, sharding, toxicity, warc)
from surveyspark.llm.labelled import fold
from surveyspark.session import Workspace


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    with Workspace(spark) as ws:
        index = neighbours.build_index(vectors, ws)
        return ws.result(neighbours.search(index, vectors.where("vec_id % 100 = 0")))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-equal texts of every document."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, with other numbers and names too."""
    return decontamination.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def packed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch and slot of every piece of every document."""
    return packing.pack(_table(spark, base_dir, "documents"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in documents and how their wording differs from the standard one."""
    return licenses.scan_licenses(_table(spark, base_dir, "documents"))


def _judged(docs: DataFrame, score: Column, least: float) -> DataFrame:
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality; good from 0.3."""
    docs = _table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, base_dir, "labels"))
    return _judged(docs, model.column(F.col("text")), 0.3)


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from three of four folds."""
    docs = _table(spark, base_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    samples = language.language_samples(docs.where(~held_out), "doc_id", "text", "lang")
    return (language.identify_language(docs, samples)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic; toxic from 0.5."""
    docs = _table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, base_dir, "labels"))
    return _judged(docs, model.column(F.col("text")), 0.5)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty contiguous shards of nearly equal size in bytes."""
    placed = sharding.assign_shards(_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, checking every payload against its digest."""
    path = Workspace(spark).folder()
    warc.archive_pages(_table(spark, base_dir, "pages"), path)
    records = spark.read.format("warc").option("payload", "check").load(path)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes",
                          F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
                          page("refers_to").alias("refers_to"))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly parallel vectors that share a label."""
    return near_vectors.near_vectors(_table(spark, base_dir, "embeddings"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle proof of every document, and a trial: one in seven has its length changed and must fail its proof."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    altered = F.when(chosen, manifest.digest(*[manifest.framed(c) for c in changed]))
    rows = manifest.merkle_manifest(_table(spark, base_dir, "documents"), fields, carry={"altered": altered})
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("path"))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return filter_audit.audit_filters(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
