"""Exact top-k inner products by aggregating sorted lists without random access.

The queries are written once to the shared folder, where every worker maps them into memory; the candidates stay
where they are. A worker sorts each component of its candidates into a list. All queries read the lists from their
best ends at the same pace, and every candidate has a lowest and a highest score that are still possible. A query
stops when few candidates can reach its k best lower bounds; their scores are then completed. The best of each
worker are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .batches import read_table, written
from .shared_arrays import map_array, save_array

QUERY_BLOCK = 256
CANDIDATE_BLOCK = 32768
DEPTHS = (0.5, 1.0)  # shares of the lists after which queries may stop


def best_of_block(vectors: np.ndarray, queries: np.ndarray, tie: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and places and scores of the k best vectors; equal scores go to the smaller ``tie``."""
    lists, left = np.sort(vectors, axis=0), np.arange(len(queries))
    exact = np.abs(vectors).max(initial=0).astype(float) * np.abs(queries).max(initial=0) * max(1, queries.shape[1])
    slack = exact * 1e-12 if exact >= 2**53 else 0  # scores up to 2^53 are exact in floating point
    for depth in DEPTHS:
        read = max(1, int(len(vectors) * depth))
        top, bottom = lists[-read], lists[read - 1]
        # positive components read their list from the top, negative ones from the bottom; what is unread lies beyond the last value read
        parts = np.concatenate([np.maximum(queries[left], 0), np.minimum(queries[left], 0)], axis=1).T.astype(float)
        high = np.concatenate([np.maximum(vectors, top), np.minimum(vectors, bottom)], axis=1).astype(float) @ parts
        low = high if depth == 1 else np.concatenate([np.where(vectors >= top, vectors, lists[0]), np.where(vectors <= bottom, vectors, lists[-1])], axis=1).astype(float) @ parts
        going = []
        for i, query in enumerate(left):
            bar = np.partition(low[:, i], -k)[-k] if len(vectors) > k else -np.inf
            open_ = np.flatnonzero(high[:, i] >= bar - slack)
            if depth < 1 and len(open_) > 4 * k:
                going.append(query)
                continue
            scores = vectors[open_] @ queries[query]
            best = np.lexsort((tie[open_], -scores))[:k]
            yield query, open_[best], scores[best]
        left = np.array(going, int)
        if not len(left):
            return


def search(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the k vectors with the largest inner product with each query row but itself.

    Vectors are arrays of long. Ties go to the smaller id. Rows with a null id, vector or component take no
    part. Every repeated row is a vector of its own; shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<bigint>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = written(rows.where("id is not null and v is not null and not exists(v, x -> x is null)").withColumn("row", F.monotonically_increasing_id()), "vectors")
    sizes = rows.agg(F.count_if("asks").alias("queries"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width")).first()
    width, blocks = sizes["width"], 1 + sizes["queries"] // QUERY_BLOCK
    # one array of numbers for each row: its number, its id and its components
    numbers = rows.select("asks", "row", F.concat(F.array("row", F.col("id").cast("long")), "v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))).alias("v"))
    folder = new_run_dir(spark, "queries")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def save(block: pd.DataFrame) -> pd.DataFrame:
        save_array(folder, f"queries-{block['block'].iloc[0]}", np.stack(block["v"]).astype(np.int64))
        return block[["block"]].head(1)

    asked = numbers.where("asks").select(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), "v")
    saved = [r["block"] for r in asked.groupBy("block").applyInPandas(save, "block int").collect()]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in candidate_blocks(batches, width + 2):
            for block in saved:
                queries = map_array(folder, f"queries-{block}", np.int64).reshape(-1, width + 2)
                parts = [np.empty((0, 4), np.int64)]
                for query, at, scores in best_of_block(given[:, 2:], queries[:, 2:], given[:, 1], k + 1):  # one more, for the query itself
                    pairs = np.column_stack([np.broadcast_to(queries[query, :2], (len(at), 2)), given[at, 1], scores])
                    parts.append(pairs[given[at, 0] != queries[query, 0]])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(parts).T.copy()], ["query_row", "query_id", "id", "score"])

    best = numbers.select("v").mapInArrow(found, "query_row long, query_id long, id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def candidate_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Rows of numbers, in blocks of a bounded size."""
    waiting, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), CANDIDATE_BLOCK):
            waiting.append(batch.column(0).slice(start, CANDIDATE_BLOCK).flatten().to_numpy().reshape(-1, width))
            size += len(waiting[-1])
            if size >= CANDIDATE_BLOCK:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if size:
        yield np.concatenate(waiting)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, on components scaled to whole 1024ths."""
    rows = read_table(spark, data_dir, "embeddings").where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("embedding"))
    return search(whole, F.col("vec_id") % 100 == 0).withColumnRenamed("id", "vec_id")
