"""Log probability of texts under an interpolated modified Kneser-Ney bigram model of the corpus itself.

The model is counted with Spark. Workers send compressed counts to shards, and each shard is merged on its
own and written as sorted arrays to the shared folder. The workers that score map these files into memory,
so the model may be larger than the memory of any of them. Words are known by their rank in the sorted hash
array of the vocabulary, bigrams by the ranks of both words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .batches import id_remainder, read_table, text_chunks, written
from .shared_arrays import add_counts, map_array, pack_counts, save_array
from .word_hashes import word_hashes

END = 0  # stands for the end of a text, and for what comes before its first word
CHARS_PER_SHARD = 20_000_000
PACKED = "kind string, shard int, counts binary"


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative hashes of the words of each text and its end, led by one more end for all; and the tokens per text."""
    hashes, sizes = word_hashes([lower_ascii(t) for t in texts])
    hashes = (hashes >> np.uint64(1)).view(np.int64)
    return np.concatenate([[END], np.insert(hashes, np.cumsum(sizes), END)]), sizes + 1


def discounts(kinds: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many n-grams have the counts 1 to 4."""
    n = np.maximum(kinds, 1).astype(float)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(i - (i + 1) * y * n[i] / n[i - 1], 0.1 * i, 0.95 * i) for i in (1, 2, 3))])


class BigramModel:
    """Where the arrays lie, how many words each shard of the vocabulary has, and the discounts."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards
        self.offsets = np.zeros(shards + 1, np.int64)
        self.tokens = 0
        self.maps: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def array(self, name: str, dtype: type = np.int64) -> np.ndarray:
        if name not in self.maps:
            self.maps[name] = map_array(self.folder, name, dtype)
        return self.maps[name]

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        """Shards are ranges of hashes, so that ranks run through all of them in order."""
        return (hashes >> 32) * self.shards >> 31

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word in the vocabulary, -1 for unknown ones. Hashes are sorted and different."""
        out, shard = np.full(len(hashes), -1, np.int64), self.word_shard(hashes)
        for s in np.unique(shard):
            own = slice(*np.searchsorted(shard, [s, s + 1]))
            at, found = find(self.array(f"word-{s}"), hashes[own])
            out[own] = np.where(found, at + self.offsets[s], -1)
        return out

    def of_words(self, name: str, words: np.ndarray) -> np.ndarray:
        """A value that is stored for each word, 0 for unknown ones. Ranks are sorted."""
        out, shard = np.zeros(len(words), np.int64), np.searchsorted(self.offsets, words, "right") - 1
        for s in np.unique(shard[words >= 0]):
            own = slice(*np.searchsorted(shard, [s, s + 1]))
            out[own] = self.array(f"{name}-{s}")[words[own] - self.offsets[s]]
        return out

    def bigrams(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Of the tokens of all texts: the word before, the word, and tokens per text; then all words' hashes, as (sorted, ranks)."""
        hashes, sizes = token_hashes(texts)
        known, of = np.unique(hashes, return_inverse=True)
        ranks = self.words(known)
        return ranks[of[:-1]], ranks[of[1:]], sizes

    def score(self, texts: list[str]) -> pd.DataFrame:
        before, word, sizes = self.bigrams(texts)
        words, of = np.unique(word, return_inverse=True)
        count = self.of_words("count", words)
        kinds = self.of_words("kinds", words)
        vocabulary = self.offsets[-1]
        base = np.log10((count + 1) / (self.tokens + vocabulary + 1))
        single = (kinds - self.less_kinds[np.minimum(kinds, 3)]) / self.bigram_kinds + self.left_kinds / (vocabulary + 1)
        p = single[of]

        contexts, of_context = np.unique(before, return_inverse=True)
        total, left = self.of_words("count", contexts), np.ones(len(contexts))
        pairs, of_pair = np.unique(np.where((before >= 0) & (word >= 0), before << 32 | word, -1), return_inverse=True)
        seen = np.zeros(len(pairs), np.int64)
        shard_of_context = np.where(contexts >= 0, contexts % self.shards, -1)
        shard_of_pair = np.where(pairs >= 0, (pairs >> 32) % self.shards, -1)
        for s in np.unique(shard_of_context[contexts >= 0]):
            own = np.flatnonzero(shard_of_context == s)
            at, found = find(self.array(f"context-{s}"), contexts[own])
            followers = self.array(f"followers-{s}").reshape(-1, 3)[at[found]]
            left[own[found]] = followers @ self.less[1:] / total[own[found]]
            own = np.flatnonzero(shard_of_pair == s)
            at, found = find(self.array(f"pair-{s}"), pairs[own])
            seen[own[found]] = self.array(f"times-{s}", np.int32)[at[found]]
        p = left[of_context] * p + (seen - self.less[np.minimum(seen, 3)])[of_pair] / np.maximum(total, 1)[of_context]

        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in ((count > 0)[of].astype(np.int64), base[of], np.log10(p))]
        return pd.DataFrame({"n_tokens": sizes, "n_known": sums[0], "base_score": sums[1], "score": sums[2]})


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted keys in a sorted array, and which are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def counted(docs: DataFrame, count: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], kind: str) -> DataFrame:
    """Packed counts of what ``count`` finds in each batch of texts (sorted keys, counts and the shard of each key)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch.column(0).to_pylist(), 1 << 23):
                yield packed_rows(kind, *count(texts))

    return docs.mapInArrow(run, PACKED)


def packed_rows(kind: str, keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shard, kind="stable")
    keys, counts, shard = keys[order], counts[order], shard[order]
    shards, first = np.unique(shard, return_index=True)
    rows = [pack_counts(k, c) for k, c in zip(np.split(keys, first[1:]), np.split(counts, first[1:]))] if len(shards) else []
    return pa.RecordBatch.from_pydict({"kind": [kind] * len(rows), "shard": shards.astype(np.int32), "counts": pa.array(rows, pa.binary())})


def merged(rows: DataFrame, merge: Callable[[int, np.ndarray, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """``merge`` called once for each shard with the sum of its packed counts."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return merge(int(pdf["shard"].iloc[0]), *add_counts(list(pdf["counts"])))

    return rows.groupBy("shard").applyInPandas(run, schema)


def train(docs: DataFrame, text: str = "text") -> BigramModel:
    """Count the model over all texts; null counts as empty. At most 2^31 different words."""
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    folder = new_run_dir(docs.sparkSession, "bigrams")
    model = BigramModel(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}", 1 + chars // CHARS_PER_SHARD)

    def count_words(chunk: list[str]) -> tuple[np.ndarray, ...]:
        hashes, counts = np.unique(token_hashes(chunk)[0][1:], return_counts=True)
        return hashes, counts, model.word_shard(hashes)

    def save_words(shard: int, hashes: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        save_array(model.folder, f"word-{shard}", hashes)
        save_array(model.folder, f"count-{shard}", counts)
        return pd.DataFrame({"shard": [shard], "words": [len(hashes)], "tokens": [counts.sum()]})

    sizes = np.zeros(model.shards, np.int64)
    for r in merged(counted(texts, count_words, "word"), save_words, "shard int, words long, tokens long").collect():
        sizes[r["shard"]] = r["words"]
        model.tokens += r["tokens"]
    model.offsets[1:] = np.cumsum(sizes)

    def count_pairs(chunk: list[str]) -> tuple[np.ndarray, ...]:
        before, word, _ = model.bigrams(chunk)
        pairs, counts = np.unique(before << 32 | word, return_counts=True)
        return pairs, counts, (pairs >> 32) % model.shards

    def save_pairs(shard: int, pairs: np.ndarray, times: np.ndarray) -> pd.DataFrame:
        contexts, of = np.unique(pairs >> 32, return_inverse=True)
        followers = np.stack([np.bincount(of, np.minimum(times, 3) == k, len(contexts)) for k in (1, 2, 3)], 1).astype(np.int64)
        for name, values in (("pair", pairs), ("times", np.minimum(times, 2**31 - 1).astype(np.int32)), ("context", contexts), ("followers", followers)):
            save_array(model.folder, f"{name}-{shard}", values)
        # each different word before a word counts once for it
        words, kinds = np.unique(pairs & 0xFFFFFFFF, return_counts=True)
        rows = packed_rows("kinds", words, kinds, np.searchsorted(model.offsets, words, "right") - 1).to_pandas()
        totals = pack_counts(np.arange(5), np.bincount(np.minimum(times, 5), minlength=6)[1:])
        return pd.concat([rows, pd.DataFrame({"kind": ["totals"], "shard": [0], "counts": [totals]})])

    found = written(merged(counted(texts, count_pairs, "pair"), save_pairs, PACKED), "kinds")
    totals = sum((add_counts([r["counts"]])[1] for r in found.where("kind = 'totals'").collect()), np.zeros(5, np.int64))
    model.bigram_kinds, model.less = max(1, int(totals.sum())), discounts(totals[:4])

    def save_kinds(shard: int, words: np.ndarray, kinds: np.ndarray) -> pd.DataFrame:
        own = np.zeros(sizes[shard], np.int64)
        own[words - model.offsets[shard]] = kinds
        save_array(model.folder, f"kinds-{shard}", own)
        return pd.DataFrame([np.bincount(np.minimum(own, 5), minlength=6)[1:]], columns=list("abcde"))

    rows = merged(found.where("kind = 'kinds'"), save_kinds, "a long, b long, c long, d long, e long").collect()
    totals = np.array(rows, np.int64).reshape(-1, 5).sum(0)
    model.less_kinds = discounts(totals[:4])
    model.left_kinds = float(model.less_kinds[1:] @ [*totals[:2], totals[2:].sum()] / model.bigram_kinds)
    return model


def with_log_probability(docs: DataFrame, model: BigramModel, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens (words and one end), n_known, base_score (unigrams, one added to each count) and score, both log10.

    A null or empty text is scored for its end alone. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ("n_tokens", "n_known", "base_score", "score")

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        parts = [shared.value.score(chunk) for _, chunk in text_chunks(texts, 1 << 22)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=names)

    kept = docs.drop(*names)
    return kept.withColumn("__lm", score(F.col(text))).select(*kept.columns, *(F.col("__lm")[n].alias(n) for n in names))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the six sevenths of ids that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", id_remainder("doc_id", 7) == 2)
    model = train(docs.where(~F.col("held_out")))
    scored = with_log_probability(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
