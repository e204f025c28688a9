"""Remove lines that nearly repeat an earlier line, of the same document or another, by an exact similarity join.

A line's tokens are its five-word shingles; two lines match if the Jaccard similarity of their token sets
reaches a threshold. Tokens are ordered by how rare they are. Matching lines must then share one of their
first few tokens, so only those are joined. Pairs that cannot reach the threshold by their lengths or by the
places of the shared token are dropped, and the rest is compared in full. Everything runs on built-in
functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import broadcast_if_small, read_table, written

SHINGLE = 5
SIMILARITY = 0.8
COUNTERS = 1 << 16  # words are counted in so many groups, whatever the size of the corpus
CROWDED = 64  # lines that share a token; beyond it they are first compared with the earliest of them only
OTHER_SPACES = "\t\x0b\x0c\r"


def spaced(text: str) -> Column:
    """The text with a blank for all white space inside lines; splitting at one character needs no regular expression."""
    plain = F.col(text)
    for space in OTHER_SPACES:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return plain


def lines_of(docs: DataFrame, text: str, *others: Column) -> DataFrame:
    """(row, *others, no, words, line) of each line with a word; ``line`` is the hash of its words."""
    each = docs.select(F.xxhash64(*docs.columns).alias("row"), *others, F.posexplode_outer(F.split(spaced(text), "\n")).alias("no", "said"))
    each = each.where(F.trim("said") != "").withColumn("words", F.array_remove(F.split("said", " "), "")).drop("said")
    return each.withColumn("line", F.xxhash64("words"))


def word_rarity(docs: DataFrame, text: str) -> Column:
    """log2 of how often the words of each counter occur, as a constant array."""
    words = docs.select(F.explode(F.split(F.replace(spaced(text), F.lit("\n"), F.lit(" ")), " ")).alias("w")).where("w != ''")
    counts = words.groupBy(F.xxhash64("w").bitwiseAND(F.lit(COUNTERS - 1)).alias("k")).count()
    logs = [0] * COUNTERS
    for k, n in counts.collect():  # one row for each counter at most
        logs[k] = n.bit_length()
    return F.from_json(F.lit(json.dumps(logs)), "array<int>")


def with_tokens(lines: DataFrame, rarity: Column, shingle: int) -> DataFrame:
    """(line, tokens): the different shingles, rarest first: the count of the first word in the top bits, then a hash.

    A shingle is never more frequent than its first word. A line of fewer words is one shingle.
    """
    hashed = lines.select("line", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    starts = F.slice("hashes", F.lit(1), F.greatest(F.lit(1), F.size("hashes") - (shingle - 1)))

    def token(word: Column, i: Column) -> Column:
        count = F.coalesce(F.get(rarity, word.bitwiseAND(F.lit(COUNTERS - 1)).cast("int")), F.lit(0))  # never null, so that numbers are sorted as such
        run = F.xxhash64(word, *(F.get("hashes", i + k) for k in range(1, shingle)))  # places past the end are null and left out
        return F.shiftleft(count.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(run, 8))

    return hashed.select("line", F.sort_array(F.array_distinct(F.transform(starts, token))).alias("tokens"))


def shared_tokens(lines: DataFrame, rarity: Column, shingle: int, similarity: float) -> DataFrame:
    """(token, line, size, place) for the first tokens of each line that another line has among its first ones too."""
    tokens = with_tokens(lines, rarity, shingle)
    first = F.expr(f"slice(tokens, 1, size(tokens) - cast(ceil({similarity} * size(tokens)) as int) + 1)")
    each = tokens.select("line", F.size("tokens").alias("size"), F.posexplode(first).alias("place", "token")).repartition("token").distinct()
    same = Window.partitionBy("token")
    return each.withColumn("low", F.min("line").over(same)).withColumn("high", F.max("line").over(same)).where("low < high").select("token", "line", "size", "place")


def sets_of(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """The token sets of the given lines (a written table) only, so that the long sets of all others are not shuffled."""
    return sets.join(broadcast_if_small(lines.select("line")), "line", "left_semi")


def ordered_by_count(lines: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(token, line, size, place, free, first) for the first tokens of the given lines, rarest among these lines first.

    ``free`` counts the tokens that another of the lines has too; the others come before them and are left out.
    """
    each = sets_of(lines, sets).select("line", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    held = each.join(counts, "token").groupBy("line", "size").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("held"))
    held = held.withColumn("free", F.size("held"))
    first = F.expr(f"slice(held, 1, greatest(0, free - cast(ceil({similarity} * size) as int) + 1))")
    placed = held.select("line", "size", "free", F.posexplode(first).alias("no", "token"))
    return placed.join(lines, "line").select("token.token", "line", "size", (F.col("size") - F.col("free") + F.col("no")).alias("place"), "free", "first")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (line, earlier) whose token sets are similar enough."""
    pairs = written(pairs, "pairs")
    sets = sets_of(written(pairs.select(F.explode(F.array("line", "earlier")).alias("line")).distinct(), "paired"), sets)
    both = pairs.join(sets.select("line", "tokens"), "line").join(sets.select(F.col("line").alias("earlier"), F.col("tokens").alias("others")), "earlier")
    common = F.size(F.array_intersect("tokens", "others"))
    return both.where(common >= similarity * (F.size("tokens") + F.size("others") - common)).select("line", "earlier")


def repeated_lines(docs: DataFrame, id_column: str, text: str, shingle: int, similarity: float) -> DataFrame:
    """(row, no) of every line to remove: one that repeats an earlier line, or is similar to one.

    Earlier means a smaller document id (null first), then the document's content, then the place in it.
    """
    lines = lines_of(docs, text)
    rarity = word_rarity(docs, text)
    placed = written(lines_of(docs, text, F.col(id_column).alias("id")).select("id", "row", "no", "line"), "lines")
    first = placed.groupBy("line").agg(F.min(F.struct("id", "row", "no")).alias("first"))

    shared = written(shared_tokens(lines, rarity, shingle, similarity), "shared")
    known = shared.select("line").distinct().join(first, "line").select("line", "first.row", "first.no")
    known = broadcast_if_small(written(known, "known"))
    sets = written(with_tokens(lines.join(known, ["line", "row", "no"], "left_semi"), rarity, shingle), "sets")
    if sets.count() > known.count():  # documents that are repeated as a whole give their lines again
        sets = written(sets.dropDuplicates(["line"]), "sets")
    # tokens that no other of these lines has can never be common
    alone = sets.select("line", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), F.min("line").alias("line"))
    alone = alone.where("n = 1").groupBy("line").agg(F.count("*").alias("alone"))
    shared = shared.join(alone, "line", "left").withColumn("free", F.col("size") - F.coalesce("alone", F.lit(0))).drop("alone")
    shared = written(shared.where(f"free >= {similarity} * size").join(first, "line"), "shared")
    crowds = shared.groupBy("token").agg(F.count("*").alias("n"), F.min("first").alias("head"))
    crowded = crowds.where(f"n > {CROWDED}").select("token", "head")
    few = crowds.where(f"n between 2 and {CROWDED}").select("token")

    # a pair is found at its first common token: from there on, enough tokens must be left on both sides
    left = "least(free, earlier_free, size - place, earlier_size - earlier_place)"
    possible = F.expr(f"{left} >= {similarity} / (1 + {similarity}) * (size + earlier_size) - 1e-9")

    def candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
        earlier = earlier.select("token", *(F.col(c).alias(f"earlier_{c}") for c in ("line", "size", "place", "free", "first")))
        pairs = later.join(earlier, "token").where((F.col("earlier_first") < F.col("first")) & possible)
        return pairs.select("line", F.col("earlier_line").alias("earlier")).distinct()

    in_crowd = shared.join(crowded, "token")
    heads = in_crowd.where("first = head").drop("head")
    pairs = candidates(shared.join(few, "token"), shared.join(few, "token")).union(candidates(in_crowd.drop("head"), heads)).distinct()
    similar = written(similar_pairs(pairs, sets, similarity).select("line").distinct(), "similar")
    # lines of a crowd that its earliest line did not settle are compared by the tokens that are rare within the crowds
    crowd = written(ordered_by_count(written(in_crowd.select("line", "first").distinct(), "crowded"), sets, similarity), "crowd")
    rest = similar_pairs(candidates(crowd.join(similar, "line", "left_anti"), crowd), sets, similarity).select("line").distinct()
    similar = similar.union(rest).distinct().withColumn("similar", F.lit(True))

    decided = first.join(similar, "line", "left")
    return placed.join(decided, "line").where("similar or struct(id, row, no) > first").select("row", "no").distinct()


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with every line gone that repeats or nearly repeats an earlier one, and n_lines and n_removed (replaced if there).

    Lines without words stay. A null text stays null; a text that loses all its lines is empty. Rows that
    are repeated as a whole count as one document and keep the same lines.
    """
    removed = repeated_lines(docs, id_column, text, shingle, similarity).groupBy("row").agg(F.collect_set("no").alias("__removed"))
    removed = removed.withColumnRenamed("row", "__row")
    kept = docs.withColumn("__row", F.xxhash64(*docs.columns)).join(written(removed, "removed"), "__row", "left")
    lines = F.split(text, "\n")
    left = F.array_join(F.filter(lines, lambda line, no: ~F.array_contains("__removed", no)), "\n")
    kept = kept.withColumn("n_lines", F.greatest(F.size(lines), F.lit(0))).withColumn("n_removed", F.greatest(F.size("__removed"), F.lit(0)))
    return kept.withColumn(text, F.when(F.col("n_removed") > 0, left).otherwise(F.col(text))).drop("__row", "__removed")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat earlier ones."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
