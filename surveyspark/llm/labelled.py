"""Labelled training texts, and a check of how documents are split into learned and held-out ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, label) of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Fold 0 of 5 is never among them, so that it can measure what was learned. Rows with a null
    label, id or text are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & (fold(id_col, 5) != 0))
              .select(F.col(id_col).alias("id"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "id")
