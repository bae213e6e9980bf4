"""Structured Streaming upserts of arriving deliveries into current tables.

The stream's checkpoint records which files were consumed, and merging a batch twice changes nothing, so a
restart neither loses nor repeats rows. Late rows are never dropped: the current row is chosen by its own
order columns, not by arrival time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.store import is_file, merge_into, read_current


def stream_upsert(spark: SparkSession, source: str, schema: T.StructType, root: str, key: Sequence[str],
                  order: Sequence[str], partition_cols: Sequence[str],
                  transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge all files of ``source`` that have not been consumed yet into the table below ``root``, and
    return the table.

    ``source`` is a Parquet file, a folder of them or a pattern of folders. The table and the stream's
    progress lie below ``root``: the next call with the same ``root`` goes on where this one stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        source, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    stream = transform(reader.parquet(source))
    table = f"{root}/table"
    query = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{root}/progress") \
        .foreachBatch(lambda batch, _: merge_into(spark, table, batch, key, order, partition_cols)).start()
    query.awaitTermination()
    return read_current(spark, table, stream.schema, partition_cols)
