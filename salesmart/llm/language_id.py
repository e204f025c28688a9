"""Language identification with one Kneser-Ney character model per language.

Each language gets an interpolated Kneser-Ney model over letters (other characters count as one space),
fitted on a bounded sample of labelled texts. The models are merged into sorted arrays of n-gram hashes
with one column of log probabilities per language, so a text is scored for every language in one pass. The
language with the lowest cross-entropy per character wins. A text that fits even its best language worse
than nearly all of that language's own texts fit a model of the others is marked as rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import hash_share, id_remainder, read_table, text_chunks

ORDER = 4
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"
SLACK = 8.0  # the fit of short texts varies more
FOLDS = 5
CHUNK = 1 << 18  # characters scored at a time; each takes a row of numbers for every language
MARGIN = 0.75  # most texts in a language that was not learned fit 1.4 or more below the worst twentieth, mixed ones up to 0.7
UNSEEN_LOG = float(np.log(1e-5))
NOT_LETTERS = re.compile(r"[\W\d_]+")
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MODEL_SCHEMA = "lang string, kind int, gram long, context long, suffix long, value double"


def letters(text: str) -> str:
    """Lower-cased text with every run of other characters as one space; empty if there is no letter."""
    found = NOT_LETTERS.sub(" ", text.lower()).strip()
    return found if any(map(str.isalpha, found)) else ""


def gram_hashes(texts: list[str], order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the 0- to ``order``-grams ending at every character, the predicted places, and their texts.

    Each text is led by ``order - 1`` spaces of context and closed by one space, which is predicted too.
    """
    pad = " " * (order - 1)
    codes = np.frombuffer("".join(pad + t + " " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(t) + order for t in texts])
    hashes = [np.zeros(len(codes), np.uint64)]
    for n in range(order):
        # the n-th character back, weighted by a multiplier of its own
        hashes.append(hashes[-1].copy())
        hashes[-1][n:] += (codes[: len(codes) - n] + np.uint64(1)) * MULTIPLIERS[n]
    owner = np.repeat(np.arange(len(texts)), lengths)
    first = np.cumsum(lengths) - lengths
    predicted = np.flatnonzero(np.arange(len(codes)) - first[owner] >= order - 1)
    return [h.view(np.int64) for h in hashes], predicted, owner[predicted]


def fit_language(texts: list[str], order: int) -> pd.DataFrame:
    """Interpolated Kneser-Ney model of one language.

    ``kind`` n holds log P(last character | the n - 1 before it) of each n-gram seen; ``kind`` -n holds the
    log weight that a context of n-grams leaves to the next shorter ones.
    """
    hashes, at, _ = gram_hashes(texts, order)
    grams, first, counts = {}, {}, {}
    places = at
    for n in range(order, 0, -1):
        # below the top order an n-gram counts once for each different character before it
        grams[n], index, counts[n] = np.unique(hashes[n][places], return_index=True, return_counts=True)
        first[n] = places = places[index]
    out, lower_grams, lower_p = [], np.zeros(1, np.int64), np.full(1, np.exp(UNSEEN_LOG))
    for n in range(1, order + 1):
        # the context is the (n-1)-gram that ends one character earlier
        context = hashes[n - 1][first[n] - 1] if n > 1 else np.zeros(len(first[n]), np.int64)
        suffix = hashes[n - 1][first[n]]
        contexts, of = np.unique(context, return_inverse=True)
        total, kinds = np.bincount(of, counts[n]), np.bincount(of)
        ones, twos = (counts[n] == 1).sum(), (counts[n] == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        left = discount * kinds / total
        p = (counts[n] - discount) / total[of] + left[of] * lower_p[np.searchsorted(lower_grams, suffix)]
        out.append(pd.DataFrame({"kind": n, "gram": grams[n], "context": context, "suffix": suffix, "value": np.log(p)}))
        out.append(pd.DataFrame({"kind": -n, "gram": contexts, "context": 0, "suffix": 0, "value": np.log(left)}))
        lower_grams, lower_p = grams[n], p
    return pd.concat(out)


class LanguageModels:
    """The merged models: for each order, sorted hashes and a row of log values with one column per language."""

    def __init__(self, fitted: pd.DataFrame, order: int):
        self.order, self.languages = order, sorted(fitted["lang"].unique())
        self.grams, self.backoff, self.limits = {}, {}, np.empty(0)
        if not self.languages:  # nothing to learn from: every text is undetermined
            return
        column = {lang: i for i, lang in enumerate(self.languages)}
        for n in range(1, order + 1):
            for kind, to in ((-n, self.backoff), (n, self.grams)):
                rows = fitted[fitted["kind"] == kind]
                keys, first, of = np.unique(rows["gram"].to_numpy(), return_index=True, return_inverse=True)
                values = np.full((len(keys), len(self.languages)), np.nan if kind > 0 else 0.0)
                if kind > 0:  # a language that never saw the n-gram backs off to the shorter one
                    context, suffix = rows["context"].to_numpy()[first], rows["suffix"].to_numpy()[first]
                    values[:] = self.find(self.backoff[n], context)[0] + self.lower(n, suffix)
                values[of, rows["lang"].map(column).to_numpy()] = rows["value"].to_numpy()
                to[n] = keys, values.astype(np.float32)
        limits = fitted[fitted["kind"] == 0].set_index("lang")["value"]
        self.limits = limits.reindex(self.languages).fillna(-np.inf).to_numpy(float)

    @staticmethod
    def find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the keys (zero where absent) and which keys were found."""
        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
        found = table[0][at] == keys
        return np.where(found[:, None], table[1][at], np.float32(0)), found

    def lower(self, n: int, suffix: np.ndarray) -> np.ndarray | float:
        return self.find(self.grams[n - 1], suffix)[0] if n > 1 else UNSEEN_LOG

    def fit_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean log probability per character of each text under each language, and the characters counted."""
        hashes, at, owner = gram_hashes(texts, self.order)
        total = np.zeros((len(at), len(self.languages)), np.float32)
        open_ = np.arange(len(at))
        for n in range(self.order, 0, -1):
            values, found = self.find(self.grams[n], hashes[n][at[open_]])
            total[open_] += values
            open_ = open_[~found]
            if not len(open_):
                break
            context = hashes[n - 1][at[open_] - 1] if n > 1 else np.zeros(len(open_), np.int64)
            total[open_] += self.find(self.backoff[n], context)[0]
        total[open_] += UNSEEN_LOG
        chars = np.bincount(owner, minlength=len(texts))
        starts = np.cumsum(chars) - chars
        return np.add.reduceat(total, starts, axis=0, dtype=np.float64) / chars[:, None], chars

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        out = []
        for _, chunk in text_chunks(texts, CHUNK):
            chunk = [letters(t) for t in chunk]
            rows = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}, index=range(len(chunk)))
            known = [i for i, t in enumerate(chunk) if t]
            if known and self.languages:
                fit, chars = self.fit_of([chunk[i] for i in known])
                best = fit.argmax(1)
                # neighbouring characters are not independent: the evidence grows with the root of the length
                odds = np.exp((fit - fit.max(1, keepdims=True)) * np.sqrt(chars)[:, None])
                rows.loc[known, "lang_pred"] = np.array(self.languages, object)[best]
                rows.loc[known, "score"] = 1 / odds.sum(1)
                rows.loc[known, "rejected"] = fit.max(1) + SLACK / np.sqrt(chars) < self.limits[best]
            out.append(rows)
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})


def rejection_limit(texts: list[str], order: int) -> float:
    """A fit just below that of nearly all texts of a language under models that have not seen them.

    A fifth of the texts is set aside for this; where that gives few, every fifth takes its turn. The worst
    texts do not count, as some may be junk or in another language. A single text sets no limit.
    """
    fits = []
    for fold in range(FOLDS if len(texts) < 20 * FOLDS else 1):
        held, others = texts[fold::FOLDS], [t for i, t in enumerate(texts) if i % FOLDS != fold]
        if held and others:
            model = LanguageModels(fit_language(others, order).assign(lang=""), order)
            for _, chunk in text_chunks(held, CHUNK):
                fit, chars = model.fit_of(chunk)
                fits.append(fit[:, 0] + SLACK / np.sqrt(chars))
    return float(np.quantile(np.concatenate(fits), 0.05, method="higher")) - MARGIN if fits else -np.inf


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """Fit one model per language on about ``sample`` different texts of each, or all it has.

    Rows with a null text or language do not count, and copies of a text count once.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("texts")).collect()}
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen = chosen | ((F.col("lang") == name) & (hash_share("text") < min(1.0, sample / size)))
    rows = rows.where(chosen).dropDuplicates(["lang", "text"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in map(letters, pdf.sort_values(["place", "text"])["text"]) if t]
        if not texts:
            return pd.DataFrame(columns=["lang", "kind", "gram", "context", "suffix", "value"])
        limit = pd.DataFrame({"kind": [0], "gram": 0, "context": 0, "suffix": 0, "value": rejection_limit(texts, order)})
        return pd.concat([fit_language(texts, order), limit]).assign(lang=pdf["lang"].iloc[0])[["lang", "kind", "gram", "context", "suffix", "value"]]

    fitted = rows.withColumn("place", F.xxhash64("text", F.lit("place"))).groupBy("lang").applyInPandas(fit, MODEL_SCHEMA).toPandas()
    return LanguageModels(fitted, order)


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected; columns of these names are replaced.

    A null text, or one without a letter, is ``und`` with score 0 and rejected. Equal fits go to the
    language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    names = ("lang_pred", "score", "rejected")
    kept = docs.drop(*names)
    hidden = "__language"
    return kept.withColumn(hidden, predict(F.col(text))).select(*kept.columns, *(F.col(hidden)[n].alias(n) for n in names))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters of ids that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    found = identify(docs, train(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
