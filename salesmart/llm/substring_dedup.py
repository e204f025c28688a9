"""Remove passages that occur more than once in a corpus, found by difference-cover anchors.

Two equal passages can start at any two places, but a difference cover contains, for every pair of starts,
places at the same distance into both. So short runs of words are hashed at those places only, and
whatever repeats anywhere must show up as a repeated anchor. Around repeated anchors the match is
extended: all full-length windows that contain one are compared by 96-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import read_table, text_chunks
from .word_hashes import run_hashes, word_hashes

WINDOW = 35
# every difference modulo the period occurs between two places of its cover
COVERS = {21: (0, 1, 4, 14, 16), 7: (0, 1, 3), 3: (0, 1), 1: (0,)}


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves an anchor of a third of the window at least."""
    return next((p, c) for p, c in COVERS.items() if window - p + 1 >= max(1, window // 3))


def each_text(texts: list[str]) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for _, chunk in text_chunks(texts):
        hashes, sizes = word_hashes(chunk)
        yield from np.split(hashes, np.cumsum(sizes)[:-1])


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of one text; none if it is shorter than a window."""
    period, cover = cover_for(window)
    runs = run_hashes(words if len(words) >= window else words[:0], window - period + 1)
    places = np.flatnonzero(np.isin(np.arange(period), cover)[np.arange(len(runs)) % period])
    return places, runs[places]


def near_anchors(words: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that contain one of the repeated anchors."""
    places, hashes = anchors(words, window)
    places = places[np.isin(hashes, repeated)]
    steps = np.zeros(len(words) + 2, np.int64)
    np.add.at(steps, np.maximum(places - cover_for(window)[0] + 1, 0), 1)
    np.add.at(steps, places + 1, -1)
    return np.flatnonzero(np.cumsum(steps)[: max(0, len(words) - window + 1)] > 0)


def emit(rows: list[int], found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One row for each different hash of each text, with how often it occurs there (2: twice or more)."""
    columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in names]
    for row, hashes in zip(rows, found):
        _, first, n = np.unique(hashes[0], return_index=True, return_counts=True)
        for column, values in zip(columns, (np.full(len(first), row), np.minimum(n, 2), *(h[first] for h in hashes))):
            column.append(values)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)


def small_batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of the batches with the word hashes of their texts, packed or plain; memory is bounded by some hundred texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            yield part, list(each_text([unpack(t).decode() if isinstance(t, bytes) else t or "" for t in part[text].to_pylist()]))


def unpack(packed: bytes) -> bytes:
    return zstandard.decompress(packed) if packed else b""


def lists(part: pa.RecordBatch, column: str) -> list[np.ndarray]:
    return [np.array(v.as_py() or [], np.int64) for v in part[column]]


def repeated(hashes: DataFrame, *keys: str) -> DataFrame:
    """(row, found): the hashes of each text that occur more than once over all texts."""
    total = F.sum("n").over(Window.partitionBy(*keys))
    return hashes.withColumn("total", total).where("total > 1").groupBy("row").agg(F.collect_set(keys[0]).alias("found"))


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, n_removed and kept: the words outside every passage of ``window`` words that also starts elsewhere.

    Kept words are joined by one space; null and empty texts have no words. Every row is a document of its
    own, so the passages of repeated rows are repeated too. Columns of these names are replaced.
    """

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:  # texts are moved twice, so they travel compressed
        return pd.Series([zstandard.compress((t or "").encode(), 5) for t in texts], dtype=object)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in small_batches(batches, "text"):
            yield emit(part["row"].to_pylist(), [(anchors(w, window)[1],) for w in words], ["row", "n", "hash"])

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in small_batches(batches, "packed"):
            starts = [near_anchors(w, known, window) for w, known in zip(words, lists(part, "found"))]
            yield emit(part["row"].to_pylist(), [(run_hashes(w, window)[s], run_hashes(w, window, 2)[s] & 0xFFFFFFFF) for w, s in zip(words, starts)], ["row", "n", "hash", "check"])

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(packed: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for data, known in zip(packed, found):
            data = unpack(data)
            words, keep = data.split(), None
            if known is not None and len(known):
                hashes = run_hashes(next(each_text([data.decode()])), window)
                steps = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(np.isin(hashes, np.asarray(known)))
                steps[starts] += 1
                steps[starts + window] -= 1
                keep = np.cumsum(steps)[:-1] == 0
            left = words if keep is None else list(compress(words, keep))
            out.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    names = ("n_words", "n_removed", "kept")
    rest = docs.drop(*names, text)
    row = F.xxhash64(*docs.columns).alias("row")
    plain = docs.select(row, F.col(text).alias("text"))
    same_anchors = repeated(plain.mapInArrow(find_anchors, "row long, n long, hash long"), "hash")
    # both joins take the same columns, so that Spark shuffles the texts once for the two
    packed = docs.select(row, F.struct(*rest.columns).alias("rest"), pack(F.col(text)).alias("packed"))
    windows = packed.join(same_anchors, "row").mapInArrow(find_windows, "row long, n long, hash long, check long")
    done = packed.join(repeated(windows, "hash", "check"), "row", "left").select("rest.*", cut("packed", "found").alias("__cut"))
    return done.select(*rest.columns, *(F.col("__cut")[n].alias(n) for n in names))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to passages found elsewhere, and a digest of the rest."""
    done = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
