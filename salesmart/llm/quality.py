"""Text quality by compression: which of two dictionaries, of good or of bad texts, packs a text better.

Two zstandard dictionaries are built from texts labelled good and bad. Every text is compressed whole, in
pieces, with each of them; the difference of the two sizes, divided by their sum, becomes a probability by a
logistic curve fitted to labelled texts that are not in the dictionaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import hash_share, id_remainder, read_table, written

SAMPLE_PER_LABEL = 3000  # labelled texts of each kind to learn from, about
DICTIONARY_BYTES = 32 << 10
TRAINING_PIECE = 2000
PIECE = 1500  # bytes compressed at a time, so that the dictionary counts throughout a long text
GOOD_FROM = 0.3


def build_dictionary(texts: list[str]) -> bytes:
    pieces = [t[i : i + TRAINING_PIECE] for t in map(str.encode, texts) for i in range(0, len(t), TRAINING_PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to find common parts: the texts themselves serve
        return b"".join(pieces)[-DICTIONARY_BYTES:]


class QualityModel:
    """The two dictionaries, and slope and offset of the logistic curve."""

    def __init__(self, good: bytes, bad: bytes, slope: float = 1.0, offset: float = 0.0):
        self.good, self.bad, self.slope, self.offset = good, bad, slope, offset
        self.packers = None

    def __reduce__(self):
        return QualityModel, (self.good, self.bad, self.slope, self.offset)

    def difference(self, text: str | None) -> float:
        """From -1 to 1: above 0 if the dictionary of good texts packs the text better."""
        if self.packers is None:
            self.packers = [zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False).compress for d in (self.good, self.bad)]
        data = (text or "").encode()
        pieces = [data[i : i + PIECE] for i in range(0, max(1, len(data)), PIECE)]
        good, bad = (sum(len(pack(p)) for p in pieces) for pack in self.packers)
        return (bad - good) / (bad + good)

    def calibrate(self, texts: list[str], labels: list[int]) -> None:
        """Fit the logistic curve by Newton steps, with a weak pull to zero that keeps separable labels finite.

        A step that would fit worse is halved until it does not, so the steps cannot run past the best curve.
        """
        x = np.column_stack([[self.difference(t) * 100 for t in texts], np.ones(len(texts))])
        y, w = np.array(labels, float), np.zeros(2)

        def loss(w: np.ndarray) -> float:
            return np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)).sum() + 0.005 * w @ w

        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (y - p) - 0.01 * w)
            while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
                step = step / 2
            w += step
        self.slope, self.offset = float(w[0] * 100), float(w[1])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from about ``sample`` labelled texts of each kind, chosen by a hash of their id.

    Half of them build the dictionaries, half fit the curve. Null ids, texts and labels do not count.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).alias("label")).dropna().distinct()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = hash_share("id")
    chosen = known.where(F.coalesce(*(F.when(F.col("label") == k, share < min(1.0, sample / n)) for k, n in sizes.items()), F.lit(False)))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).dropna().join(written(chosen, "labels"), "id")
    rows = sorted(texts.select("id", "text", "label").distinct().toLocalIterator(), key=lambda r: (r["label"], r["id"], r["text"]))
    first, second = rows[::2], rows[1::2]
    model = QualityModel(*(build_dictionary([r["text"] for r in first if r["label"] == k]) for k in (1, 0)))
    if second:
        model.calibrate([r["text"] for r in second], [r["label"] for r in second])
    return model


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a text is good; null counts as empty. A ``to`` column there is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype(float)

    return docs.withColumn(to, score(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of the four fifths of ids that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    learn = read_table(spark, data_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    scored = with_quality(docs, train(docs, learn))
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
