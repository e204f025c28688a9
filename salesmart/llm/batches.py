"""Small helpers shared by the operators: stable sampling and splits, and bounded batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read again.

    Lost executors do not replay what led to it, and Spark knows its size when it chooses between
    broadcasting and shuffling.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """A written table of a few numbers a row, marked for broadcast if it has no more than ``rows``; Spark shuffles larger ones."""
    return F.broadcast(table) if table.count() <= rows else table


def id_remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def hash_share(*columns: str) -> Column:
    """A number in [0, 1) that depends only on the row's values, for repeatable samples."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def text_chunks(texts: Iterable, chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null as empty) of about ``chars`` characters together, each with its first position.

    Memory stays bounded by the chunk, or by one text where that is longer.
    """
    chunk: list[str] = []
    start = size = 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if chunk and size + len(text) > chars:
            yield start, chunk
            chunk, start, size = [], i, 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield start, chunk
