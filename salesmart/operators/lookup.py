"""Name-to-id resolution and small distribution helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_by_name(lines: DataFrame, name: Column, catalogue: DataFrame, cat_name: str, cat_id: str) -> DataFrame:
    """Resolve a name on each line to a catalogue id, case-insensitively.

    Adds ``match_count``, ``status`` ('RESOLVED' with exactly one match, 'NOT_FOUND' with none, 'AMBIGUOUS'
    with several) and ``resolved_id`` (NULL unless resolved). The catalogue is first reduced to one row per
    lower-cased name (count and least id), so a name shared by many records never multiplies the lines.
    """
    cat = (catalogue.where(F.col(cat_name).isNotNull()).groupBy(F.lower(cat_name).alias("_k"))
           .agg(F.count(F.lit(1)).alias("_n"), F.min(cat_id).alias("_id")))
    j = lines.withColumn("_k", F.lower(name)).join(cat, "_k", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (j.withColumn("match_count", n)
            .withColumn("status", F.when(n == 1, "RESOLVED").when(n == 0, "NOT_FOUND").otherwise("AMBIGUOUS"))
            .withColumn("resolved_id", F.when(n == 1, F.col("_id")))
            .drop("_k", "_n", "_id"))


def value_counts_map(df: DataFrame, col: str, name: str = "distribution") -> DataFrame:
    """One row holding a map value -> count (the distribution of a low-cardinality column)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col(col).isNotNull())
    return counts.agg(F.map_from_entries(F.collect_list(F.struct(F.col(col), F.col("_n")))).alias(name))
