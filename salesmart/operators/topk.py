"""Top-k with a total order and ranks 1..k.

``orderBy(...).limit(k)`` plans as a distributed take-ordered (each partition keeps its own k best, the
driver merges k per partition), so only k rows are ranked in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (which must be total), with ``rank`` 1..k."""
    if k is None:
        raise ValueError("k must be given; rank whole tables with ranking.global_rank")
    limited = df.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return limited.withColumn(rank_name, F.row_number().over(w).cast("int"))
