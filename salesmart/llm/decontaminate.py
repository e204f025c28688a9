"""Find and drop documents that contain passages of a benchmark.

Every benchmark item is cut into windows of consecutive words. The words of a window are ordered by how
rare they are in the documents, and only the rarest one is looked up there: a document that contains the
window must contain that word. The word's place then fixes where the window would start, windows that would
not fit are dropped, and the rest is compared word by word. Everything runs on built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_table, written

WINDOW = 10
WINDOWS_PER_PASS = 100_000  # bounds what one pass over the documents broadcasts
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, NOT_WORD), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, window: int, id_column: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, words): each run of ``window`` words of an item; a shorter item is one window, one without words none."""
    cut = items.select(F.col(id_column).alias("item_id"), words_of(F.col(text)).alias("all")).where("size(all) > 0")
    starts = cut.select("item_id", "all", F.explode(F.expr(f"sequence(1, greatest(1, size(all) - {window - 1}))")).alias("at"))
    return starts.select("item_id", F.slice("all", F.col("at"), F.lit(window)).alias("words"))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each different window with its rarest word and that word's place; windows with a word that no document has are left out."""
    each = windows.select("window", F.posexplode("words").alias("place", "word"))
    vocabulary = written(each.select("word").distinct(), "vocabulary")
    seen = docs.select(F.explode_outer("words").alias("word")).join(vocabulary, "word", "left_semi").groupBy("word").count()
    ranked = each.join(seen, "word", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("r"))
    return windows.join(ranked.where("r.count > 0"), "window").select("window", "words", F.col("r.word").alias("word"), F.col("r.place").alias("place"))


def find_windows(docs: DataFrame, probes: DataFrame) -> DataFrame:
    """(key, window, start, length) of every occurrence of a window in ``docs`` (key, words)."""
    probes = written(probes.withColumn("pass", F.pmod("window", F.lit(1 << 20))), "windows")
    passes = -(-probes.count() // WINDOWS_PER_PASS)
    placed = docs.select("key", F.col("words").alias("all"), F.posexplode_outer("words").alias("at", "word"))
    found = None
    for i in range(max(1, passes)):
        part = probes.where(F.col("pass") % max(1, passes) == i).drop("pass")
        start = F.col("at") - F.col("place")
        hits = placed.join(F.broadcast(part), "word").where((start >= 0) & (start + F.size("words") <= F.size("all")))
        hits = hits.where(F.slice("all", start + 1, F.size("words")) == F.col("words")).select("key", "window", start.alias("start"), F.size("words").alias("length"))
        found = hits if found is None else found.union(hits)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: id, text_hash, n_words, n_hit (words inside any window found), item_ids (sorted as text) and contaminated.

    Null and empty texts have no words. Repeated documents each get their row, repeated items count once,
    and items with a null id still mark words but are not listed.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")).alias("key")
    cut = docs.select(key, words_of(F.col(text)).alias("words"))
    of_items = item_windows(items, window, item_id, item_text).withColumn("window", F.xxhash64("words"))
    of_items = written(of_items, "items")
    probes = rarest_words(of_items.select("window", "words").dropDuplicates(["window"]), cut)
    hits = written(find_windows(cut, probes).distinct(), "hits")
    # spans in order of their start: each adds the words beyond the furthest end so far
    spans = F.array_sort(F.collect_list(F.struct("start", F.expr("start + length").alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")), lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["end"]))).alias("n"), F.greatest(s["end"], x["end"]).alias("end")))
    n_hit = hits.groupBy("key").agg(covered["n"].alias("n_hit"))
    listed = hits.select("key", "window").distinct().join(of_items.select("window", "item_id").distinct(), "window")
    listed = listed.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    sizes = docs.select(key, F.size(F.array_remove(F.split(text, NOT_WORD_ANY_CASE), "")).cast("long").alias("n_words"))
    found = sizes.join(n_hit, "key", "left").join(listed, "key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return found.select(
        F.col("key.id").alias(id_column), F.col("key.text_hash").alias("text_hash"), F.greatest("n_words", F.lit(0).cast("long")).alias("n_words"),
        n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs."""
    found = written(contamination(docs, items, window, id_column, text).where("contaminated").select(F.col(id_column).alias("__id"), F.col("text_hash").alias("__hash")).distinct(), "contaminated")
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__hash"))
    return docs.join(found, same, "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document, and which benchmark items, occur in it."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
