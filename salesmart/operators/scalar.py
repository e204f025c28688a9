"""Attaching small aggregates to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the columns of a one-row aggregate (a total, an anchor date, thresholds) to every row.

    An equi-join on a constant key: the one-row side is broadcast by its measured size, and with
    ``how="left"`` an empty aggregate leaves NULLs instead of dropping rows.
    """
    return df.withColumn("_one", F.lit(1)).join(totals.withColumn("_one", F.lit(1)), "_one", how).drop("_one")
