"""Document fingerprints by consistent weighted sampling, on built-in functions only.

A text's terms are its words, weighted by how often they occur. Each of a fingerprint's places draws for every
term two gamma and one uniform number from the term's hash, turns them and the weight into a rank, and keeps the
lowest. Two texts agree at a place with a probability equal to the generalised Jaccard similarity of their word
counts: the sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import cumulative_positions
from .batches import read_table, written

PLACES = 32
DIGITS = 4  # hexadecimal digits for each place


def uniform(bits: Column, first: int, count: int) -> Column:
    """A number between 0 and 1 from some bits of a hash."""
    return (F.shiftrightunsigned(bits, first).bitwiseAND((1 << count) - 1).cast("double") + 0.5) * 0.5**count


def lowest_rank(place: int) -> Column:
    """The lowest rank that a text's (term, log_weight) rows have at a place.

    It stands for the sampled term and its quantised weight, since no other pair has the same rank.
    """
    drawn, other = F.xxhash64("term", F.lit(2 * place)), F.xxhash64("term", F.lit(2 * place + 1))
    gamma = -F.ln(uniform(drawn, 0, 32) * uniform(drawn, 32, 32))
    step = -F.ln(uniform(other, 0, 16) * uniform(other, 16, 16))
    shift = uniform(other, 32, 32)
    return F.min(F.ln(gamma) - step * (F.floor(F.col("log_weight") / step + shift) + 1 - shift))


def weighted_terms(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys, term, log_weight) of each different word; a text without words has one row of nulls."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
    hashed = texts.select(*keys, F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias("terms"))
    firsts = F.filter(F.sequence(F.lit(0), F.size("terms") - 1), lambda i: (i == 0) | (F.get("terms", i) != F.get("terms", i - 1)))
    hashed = hashed.withColumn("firsts", F.when(F.size("terms") > 0, firsts))
    counted = F.transform("firsts", lambda first, i: F.struct(
        F.get("terms", first).alias("term"), (F.coalesce(F.get("firsts", i + 1), F.size("terms")) - first).alias("weight")))
    return hashed.select(*keys, F.explode_outer(counted).alias("t")).select(*keys, "t.term", F.ln("t.weight").alias("log_weight"))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", places: int = PLACES) -> DataFrame:
    """(keys, fingerprint) of each text; ``keys`` tell the texts apart. Four hexadecimal digits stand for each place.

    Texts with the same words equally often have equal fingerprints. Null and empty texts, and those of white
    space alone, share one fingerprint.
    """
    lowest = weighted_terms(texts, keys, text).groupBy(*keys).agg(*(lowest_rank(i).alias(f"p{i}") for i in range(places)))
    digits = F.transform(F.array(*(F.col(f"p{i}") for i in range(places))), lambda rank: F.lpad(F.hex(F.xxhash64(rank).bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0"))
    return lowest.select(*keys, F.lower(F.array_join(digits, "")).alias("fingerprint"))


def likeness(a: str, b: str, places: int = PLACES) -> Column:
    """Share of places at which two fingerprints agree, an estimate of the similarity of their texts."""
    same = F.filter(F.sequence(F.lit(0), F.lit(places - 1)), lambda i: F.substring(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(places))


def with_next_document(docs: DataFrame) -> DataFrame:
    """(id, mark, doc_id, n_chars, copies, place, next_place, next_id, next_mark) of each different row, by falling id.

    After the last comes the first. ``id`` and ``mark``, a hash of the row, are never null.
    """
    rows = docs.groupBy("id", "mark").agg(F.max("doc_id").alias("doc_id"), F.max(F.length("text")).cast("long").alias("n_chars"), F.count("*").alias("copies"))
    placed = written(cumulative_positions(rows, [F.desc("id"), F.asc("mark")]).withColumnRenamed("_pos_end", "place"), "places")
    following = placed.select(F.col("place").alias("next_place"), F.col("id").alias("next_id"), F.col("mark").alias("next_mark"))
    return placed.withColumn("next_place", F.col("place") % F.lit(max(1, placed.count())) + 1).join(following, "next_place")


def edited_document_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the fingerprints of each document, of an edited copy and of the next document are.

    In the edited copy the last third is replaced by the start of the next document by falling id. Rows that are
    repeated as a whole count as one document here, and each of them is returned.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("id", F.coalesce("doc_id", F.lit(-1))).withColumn("mark", F.xxhash64("doc_id", "text"))
    links = written(with_next_document(docs), "links")

    texts = docs.groupBy("id", "mark").agg(F.first("text").alias("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    asked = links.select(F.col("id").alias("of_id"), F.col("mark").alias("of_mark"), F.col("next_id").alias("id"), F.col("next_mark").alias("mark"), third.alias("third"))
    starts = texts.join(asked, ["id", "mark"]).select(F.col("of_id").alias("id"), F.col("of_mark").alias("mark"), "third", F.left("text", F.col("third")).alias("start"))
    edited = F.concat(F.left("text", F.length("text") - F.col("third")), "start")
    both = texts.join(starts, ["id", "mark"]).select("id", "mark", F.explode(F.array(
        F.struct(F.lit("").alias("edited_sha256"), "text"), F.struct(F.sha2(edited.cast("binary"), 256).alias("edited_sha256"), edited.alias("text")))).alias("version"))
    versions = both.select("id", "mark", "version.*")
    prints = written(fingerprints(versions, ["id", "mark", "edited_sha256"]), "fingerprints")

    own = prints.where("edited_sha256 = ''").drop("edited_sha256")
    changed = prints.where("edited_sha256 != ''").withColumnRenamed("fingerprint", "edited_fingerprint")
    following = own.select(F.col("id").alias("next_id"), F.col("mark").alias("next_mark"), F.col("fingerprint").alias("next_fingerprint"))
    out = links.join(own, ["id", "mark"]).join(changed, ["id", "mark"]).join(following, ["next_id", "next_mark"])
    out = out.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return out.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))
