"""Every stage of the corpus pipeline on small tables with nulls, repeated rows and none at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surveyspark.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
QUESTION = "How many apples does Tom have after he gives three of his nine apples to his sister Ann on Monday?"


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    """The small tables, with further documents that are made up for the test."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select(*[x.name for x in spark.createDataFrame([], SCHEMA).schema])
    odd = [(900_001, "one two three four five six seven", "en", "x", 1)] * 2 + [
        (900_002, None, None, None, None), (900_003, "", "en", "x", 0), (900_004, "Read this. " + QUESTION, "en", "x", 1),
        (900_005, "Tom", "en", "x", 3), (9_007_199_254_740_993, "a very large id", "en", "x", 3)]
    docs.unionByName(spark.createDataFrame(odd, SCHEMA).withColumn("n_chars", F.col("n_chars").cast(docs.schema["n_chars"].dataType))) \
        .write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, "Tom"), (3, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{root}/labels.parquet")
    return root


def test_filters_keep_whole_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema.names == docs.schema.names
        assert kept.exceptAll(docs).isEmpty() and 0 < kept.count() < docs.count()
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_copies_and_leaks(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id > 900000")
    ids = lambda rows: sorted(r["doc_id"] for r in rows.select("doc_id").collect())
    assert ids(corpus_pipeline.drop_copies(spark, docs, tables)) == [*range(900_001, 900_006), 9_007_199_254_740_993]
    assert ids(corpus_pipeline.drop_leaks(spark, docs, tables)) == [
        900_001, 900_001, 900_002, 900_003, 900_005, 9_007_199_254_740_993]


def test_batches_hold_what_the_filters_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() > 0 and packed.join(docs, "doc_id", "left_anti").isEmpty()
    assert packed.where("doc_id = 900004").isEmpty()


def test_thresholds_and_folds_of_the_queries(spark, tables):
    fold = F.crc32(F.col("doc_id").cast("string"))
    n = spark.read.parquet(f"{tables}/documents.parquet").count()
    for query, least in ((queries.document_quality, 0.3), (queries.document_toxicity, 0.5)):
        rows = query(spark, tables)
        assert rows.columns == ["doc_id", "held_out", "score", "predicted"] and rows.count() == n
        wrong = (F.col("held_out") != (fold % 5 == 0)) | (F.col("predicted") != (F.col("score") >= least).cast("int"))
        assert rows.where(wrong | ~F.col("score").between(0, 1)).isEmpty()
