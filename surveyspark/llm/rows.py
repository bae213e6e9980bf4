"""Rows with ids through pandas functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_by_id(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
              columns: str) -> DataFrame:
    """``rows.mapInPandas`` for rows with an ``id``, which ``function`` gets and returns as text.

    pandas turns whole numbers beside a null into floating point, which would change large ids.
    """
    text = rows.withColumn("id", F.col("id").cast("string"))
    return text.mapInPandas(function, f"id string, {columns}").withColumn("id", F.col("id").cast(rows.schema["id"].dataType))
