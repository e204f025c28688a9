"""Near-duplicate documents by SimHash fingerprints at a small Hamming distance.

A fingerprint is cut into so few segments that two close fingerprints must have one segment that differs by
one bit at most. Every segment is indexed once as it is and once for each bit with that bit left out;
fingerprints that share such a signature are compared in full, and the links are joined into groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_table, written
from .components import connected_components

BITS = 64


def fingerprint_of(text: str | None, shingle: int) -> int:
    """64 bits, each set if more than half of the text's word shingles have it set in their XXH64 (seed 42).

    Words are parted by ASCII white space after A-Z are lower-cased. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
        part = hashes[start : start + (1 << 16), None].view(np.uint8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: str, shingle: int):
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprint(F.col(text))


def signatures(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, key, bit): a key for every segment, whole (bit null) and without each of its bits (bit: the one left out)."""
    parts = max_bits // 2 + 1
    bounds = [BITS * i // parts for i in range(parts + 1)]
    segments = F.array(*(F.struct(F.lit(i).alias("part"), F.lit(b - a).alias("width"), F.expr(f"shiftrightunsigned(fp, {a}) & {(1 << (b - a)) - 1 if b - a < 64 else -1}L").alias("value")) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))))
    each = prints.select("fp", F.explode(segments).alias("s")).select("fp", "s.*")
    each = each.select("fp", "part", "value", "width", F.explode(F.expr("sequence(0, width)")).alias("out"))
    return each.select(
        "fp", (F.col("part") * (BITS + 1) + F.col("out")).alias("slot"),
        F.expr("if(out = width, value, value & ~shiftleft(1L, out))").alias("key"),
        F.expr("if(out = width, null, cast(shiftright(value, out) & 1 as int))").alias("bit"))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in ``max_bits`` bits at most."""
    signed = signatures(prints, max_bits)
    # without the left-out bit: one side has it clear, the other set; whole segments: smaller against larger
    zero = signed.where("bit is null or bit = 0").select(F.col("fp").alias("a"), "slot", "key", F.col("bit").alias("bit_a"))
    one = signed.where("bit is null or bit = 1").select(F.col("fp").alias("b"), "slot", "key")
    # Spark sizes exploded rows by the fingerprints they come from, so it would broadcast all signatures of a large table
    pairs = zero.join(one.hint("merge"), ["slot", "key"]).where(f"(bit_a = 0 or a < b) and bit_count(a ^ b) <= {max_bits}")
    return pairs.select("a", "b")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, row_hash (of all its columns), fp and component_id, the smallest id it is linked to.

    Documents with equal fingerprints are linked, null and empty texts among them. Null ids take part; a
    group of nothing but null ids has a null component_id. Repeated rows stay repeated.
    """
    marked = docs.select(F.col(id_column).alias("id"), F.xxhash64(*docs.columns).alias("row_hash"), fingerprints(text, shingle).alias("fp"))
    marked = written(marked, "fingerprints")
    roots = connected_components(close_pairs(marked.select("fp").distinct(), max_bits))
    groups = marked.groupBy("fp").agg(F.min("id").alias("least")).join(roots, F.col("fp") == F.col("node"), "left")
    groups = written(groups.select("fp", "least", F.coalesce("root", "fp").alias("root")), "groups")
    # a few numbers a row on both sides: shuffled, so that no whole column of them passes through the driver's memory
    least = groups.groupBy("root").agg(F.min("least").alias("component_id")).hint("merge")
    members = groups.join(least, "root").select("fp", "root", "component_id").hint("merge")
    return marked.join(members, "fp").select(F.col("id").alias(id_column), "row_hash", "fp", "root", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest id of each group (null ids last; then by content)."""
    found = near_duplicates(docs, id_column, text, shingle, max_bits).withColumnRenamed(id_column, "id")
    rows = found.groupBy("root", "id", "row_hash").count()
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_hash", "count")).alias("k"))
    first = written(first.select(F.col("k.row_hash").alias("__row"), F.col("k.count").alias("__copies")), "kept")
    kept = docs.withColumn("__row", F.xxhash64(*docs.columns)).join(first, "__row")
    # a row that is repeated as a whole stays once
    single, repeated = kept.where("__copies = 1"), kept.where("__copies > 1").dropDuplicates(["__row"])
    return single.union(repeated).select(*docs.columns)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
