"""Fill-in-the-middle training texts: a document cut in two places and written in another order.

Cuts lie between units (words, each with the white space before it, or single characters). Where the units of
a text end is kept as a compressed set of offsets, so that a cut after the k-th unit is one lookup. Which
texts are changed, and where they are cut, depends on the document id and a seed alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACES = np.array([9, 10, 11, 12, 13, 32])
ARRAY, BITMAP, RUNS = range(3)
BITMAP_BYTES = 1 << 13


class OffsetSet:
    """Increasing offsets in containers of 2^16 each: a list, a bitmap or runs, whichever is smallest.

    Every container knows how many offsets come before it, so the k-th offset is found without unpacking.
    """

    def __init__(self, offsets: np.ndarray):
        self.keys, first = np.unique(offsets >> 16, return_index=True)
        self.before = np.append(first, len(offsets))
        self.containers = [self.packed((part & 0xFFFF).astype(np.uint16)) for part in np.split(offsets, first[1:])] if len(offsets) else []

    @staticmethod
    def packed(low: np.ndarray) -> tuple[int, np.ndarray, np.ndarray | None]:
        starts = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
        if 4 * len(starts) < min(2 * len(low), BITMAP_BYTES):
            return RUNS, low[starts], starts
        if 2 * len(low) <= BITMAP_BYTES:
            return ARRAY, low, None
        bits = np.zeros(1 << 16, np.uint8)
        bits[low] = 1
        words = np.packbits(bits).view(np.uint64)
        return BITMAP, words, np.cumsum(np.bitwise_count(words)) - np.bitwise_count(words)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The k-th offset, counted from 0."""
        at = int(np.searchsorted(self.before, k, "right")) - 1
        (kind, values, counts), k = self.containers[at], k - int(self.before[at])
        if kind == ARRAY:
            low = int(values[k])
        else:  # the last run, or word of the bitmap, with no more than k offsets before it
            part = int(np.searchsorted(counts, k, "right")) - 1
            k -= int(counts[part])
            low = int(values[part]) + k if kind == RUNS else 64 * part + int(np.flatnonzero(np.unpackbits(values[part : part + 1].view(np.uint8)))[k])
        return (int(self.keys[at]) << 16) + low


def unit_ends(text: str, unit: str) -> np.ndarray:
    """Where each unit of a text ends, in code points. White space at the end of a text is a unit of its own."""
    if unit == "characters":
        return np.arange(1, len(text) + 1)
    space = np.append(np.isin(np.frombuffer(text.encode("utf-32-le"), np.uint32), SPACES), True)
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.append(ends, len(text)) if len(text) and space[-2] else ends


def cuts(text: str | None, first: int, second: int, unit: str) -> tuple[int, int, int]:
    """Number of units, and the code points before the two cuts that two random numbers choose."""
    ends = OffsetSet(unit_ends(text or "", unit))
    at = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    return len(ends), *(ends.select(k - 1) if k else 0 for k in at)


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text: str = "text", unit: str = "words",
                   changed_percent: int = 50, suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` with n_units, form, prefix_chars, middle_chars and fim_text (replaced if there).

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``. Texts that are
    null, empty or hold a marker stay plain: their fim_text is the text (null as empty) and their cuts are null.
    Repeated rows are changed alike; a null id counts as an empty one.
    """

    @F.pandas_udf("n long, first long, second long")
    def cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cuts(*row, unit) for row in zip(texts, first, second)], columns=["n", "first", "second"], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    random = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = (whole == "") | (random[2] % 100 >= changed_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains(whole, F.lit(marker))
    form = F.when(plain, "plain").when(random[3] % 100 < suffix_first_percent, "spm").otherwise("psm")

    kept = docs.drop("n_units", "form", "prefix_chars", "middle_chars", "fim_text")
    out = kept.withColumn("__cut", cut(F.col(text), random[0], random[1])).withColumn("form", form)
    first, second = F.col("__cut.first").cast("int"), F.col("__cut.second").cast("int")
    prefix, middle, suffix = F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first), F.substring(whole, second + 1, F.length(whole))
    moved = F.when(F.col("form") == "plain", whole).when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    moved = moved.otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    is_cut = F.col("form") != "plain"
    return out.select(
        *kept.columns, F.col("__cut.n").alias("n_units"), "form", F.when(is_cut, F.col("__cut.first")).alias("prefix_chars"),
        F.when(is_cut, F.col("__cut.second") - F.col("__cut.first")).alias("middle_chars"), moved.alias("fim_text"))


def restored(changed: str = "fim_text", form: str = "form") -> Column:
    """The text that a changed text was made from."""
    part = F.split(changed, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm, spm = F.concat(part[1], part[3], part[2]), F.concat(part[2], part[3], part[1])
    return F.when(F.col(form) == "plain", F.col(changed)).when(F.col(form) == "psm", psm).otherwise(spm)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text restored from it."""
    changed = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return changed.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"), F.sha2(restored().cast("binary"), 256).alias("restored_sha256"))
