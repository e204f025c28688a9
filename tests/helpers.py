"""Small hand-built source tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A source table with its declared schema; columns missing from a row are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def empty_sources(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: table(spark, name, []) for name in SCHEMAS}


def sources(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    out = empty_sources(spark)
    for name, rows in tables.items():
        out[name] = table(spark, name, rows)
    return out
