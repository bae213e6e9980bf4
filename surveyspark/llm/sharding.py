"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.running import running_totals
from surveyspark.session import Workspace

OVERHEAD = 16  # bytes that every document takes besides its text


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard of every document: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Documents stand in order of a hash of their text, then of their id, so that a shard is a fair mix
    and equal texts stand side by side. The total size is cut at equal steps; a document belongs
    where its middle falls. Shard sizes thus differ by one document at most. ``slot`` counts a shard's
    documents from 0. A null text has size ``OVERHEAD`` and no checksum. Texts are read once and not moved:
    only sizes and checksums are.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + OVERHEAD
    rows = docs.select(id_col, size.alias("size"), F.crc32(F.encode(text_col, "UTF-8")).alias("text_crc32"),
                       F.xxhash64(text_col).alias("mixed"))
    with Workspace(docs.sparkSession) as ws:
        rows = ws.table(rows)
        placed = running_totals(rows, ["mixed", id_col], "size", ws)
        total = rows.agg(F.sum("size")).first()[0] or 1
        middle = (F.col("before") + F.col("size") / 2) * shards / total
        placed = ws.table(placed.withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int")))
        first = placed.groupBy("shard").agg(F.min("place").alias("first"))
        return ws.result(placed.join(F.broadcast(first), "shard")
                         .select(id_col, "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole documents as Parquet, one folder ``shard=N`` each, in slot order."""
    placed = assign_shards(docs, shards, id_col, text_col).select(id_col, "shard", "slot")
    whole = docs.join(placed.dropDuplicates([id_col]), id_col)
    whole.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
