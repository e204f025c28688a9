"""Phrases whose words stand together more often than chance would have it, per language.

Frequent phrases are found in two passes. The first deals the documents into a fixed number of shards and counts
all phrases of each shard by hash. A phrase that is frequent in all documents reaches its share of the support in
one shard at least, so what reaches it nowhere is left out. The second pass spells out and counts what remains in
all documents, which makes the counts exact. Scores are worked out with Spark's decimals.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .batches import read_table, text_chunks, written
from .ngram_lm import PACKED, find, merged, packed_rows
from .shared_arrays import map_array, pack_counts, save_array
from .word_hashes import mix, powers, run_hashes

LONGEST = 5
MIN_COUNT = 100
SHARDS = 8
CHARS_PER_SLICE = 3_000_000  # of a shard; each slice of its hashes is summed in a task of its own
SLICES_PER_FILE = 64
KEY_BITS = 48
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
BLANK, BREAK = b" \n"


class Phrases:
    """All phrases of some texts in one language, by hash; a phrase lies within one piece between punctuation marks or line ends."""

    def __init__(self, texts: list[str], language: str):
        self.data = re.sub(rb"  +", b" ", b"\n".join([b"", *map(str.encode, texts), b""]).translate(PLAIN))
        data = np.frombuffer(self.data, np.uint8)
        gap = (data == BLANK) | (data == BREAK)
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        up, down = powers(len(data), 0)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up)])
        words = mix((sums[self.ends] - sums[self.starts]) * down[self.starts])
        pieces = np.cumsum(data == BREAK)[self.starts]
        hashes, places = [], []
        for length in range(1, LONGEST + 1):
            whole = np.flatnonzero(pieces[length - 1:] == pieces[:max(0, len(pieces) - length + 1)])
            hashes.append(run_hashes(words, length)[whole].view(np.uint64) ^ np.uint64(zlib.crc32(language.encode()) << 31))
            places.append(whole * (LONGEST + 1) + length)
        self.hashes, self.places = np.concatenate(hashes), np.concatenate(places)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, chosen: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The different ones of the chosen phrases, and how often each occurs."""
        _, first, counts = np.unique(self.hashes[chosen], return_index=True, return_counts=True)
        at, length = np.divmod(self.places[chosen][first], LONGEST + 1)
        return [self.data[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at + length - 1].tolist())], counts


def phrases_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, Phrases]]]:
    """The phrases of each chunk of (lang, text) rows."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for start, chunk in text_chunks(batch.column(1).to_pylist(), 3 << 20):
            texts = defaultdict(list)
            for language, text in zip(languages[start:], chunk):
                texts[language].append(text)
            yield [(language, Phrases(own, language)) for language, own in texts.items()]


def locally_frequent(docs: DataFrame, min_count: int, shards: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test, for use in Spark's workers, of which of some phrases' hashes are frequent in a shard at least."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 1 + chars // (shards * CHARS_PER_SLICE)
    files = 1 + slices // SLICES_PER_FILE
    folder = new_run_dir(docs.sparkSession, "phrases")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for chunk in phrases_by_language(batches):
            keys, counts = np.unique(np.concatenate([p.hashes for _, p in chunk]) >> np.uint64(64 - KEY_BITS), return_counts=True)
            keys = keys.view(np.int64)
            yield packed_rows("phrases", keys, counts, shard * slices + (keys * slices >> KEY_BITS))

    def keep(part: int, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        kept = keys[counts * shards >= min_count]
        return pd.DataFrame({"kind": ["frequent"], "shard": [part % slices * files // slices], "counts": [pack_counts(kept, np.ones(len(kept)))]})

    def save(file: int, keys: np.ndarray, _: np.ndarray) -> pd.DataFrame:
        save_array(folder, f"frequent-{file}", keys)
        return pd.DataFrame({"file": [file]})

    frequent = written(merged(docs.mapInArrow(count, PACKED), keep, PACKED), "frequent")
    merged(frequent, save, "file int").collect()

    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        keys = (hashes >> np.uint64(64 - KEY_BITS)).view(np.int64)
        file, out = (keys * slices >> KEY_BITS) * files // slices, np.zeros(len(keys), bool)
        for i in np.unique(file):
            own = np.flatnonzero(file == i)
            out[own] = find(map_array(folder, f"frequent-{i}", np.int64), keys[own])[1]
        return out

    return is_frequent


def phrase_counts(docs: DataFrame, min_count: int, shards: int) -> DataFrame:
    """(lang, phrase, count) of all phrases with that count at least, and the number of words of each language under the empty phrase."""
    is_frequent = locally_frequent(docs, min_count, shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in phrases_by_language(batches):
            for language, phrases in chunk:
                spelled, counts = phrases.spelled(np.flatnonzero(is_frequent(phrases.hashes)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([language] * (len(spelled) + 1)), pa.array([b"", *spelled], pa.binary()).cast(pa.string()),
                    pa.array(np.append(len(phrases), counts))], ["lang", "phrase", "count"])

    counts = docs.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return written(counts.where((F.col("count") >= min_count) | (F.col("phrase") == "")), "counts")


def collocations(docs: DataFrame, k: int = 2000, min_count: int = MIN_COUNT, covered_percent: int = 100,
                 text: str = "text", language: str = "lang", shards: int = SHARDS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's k best phrases of two to five words.

    ``a`` counts the phrase, ``n`` all words of the language, ``l`` and ``r`` the two parts of the phrase at the cut
    with the lowest score, 1000 a n / (l r) rounded down. A phrase within a longer one that occurs in at least
    ``covered_percent`` of its places is left out. A null language counts as ``und``; a null or empty text has no
    words; repeated rows count each time. Equal scores are ordered by ``a``, then by the bytes of the phrase.
    """
    texts = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = phrase_counts(texts, min_count, shards)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    phrases = counts.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")

    def run_of(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cut = cut.select("lang", "phrase", "a", "cut", run_of(F.lit(1), F.col("cut")).alias("left"), run_of(F.col("cut") + 1, F.size("words")).alias("right"))
    cut = cut.join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(cast(1000 * a as decimal(18, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    inner = phrases.where("size(words) > 2").select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("first"))
    covers = inner.select("lang", "a", run_of(F.col("first"), F.col("length")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered_percent} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand strongest phrases of each language of the documents."""
    found = collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
    return found.withColumn("rank", F.col("rank").cast("long"))
