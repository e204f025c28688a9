import os
import random

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import language_id, ngram_lm, quality


def test_languages_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(docs):
    words = {"xx": "aba bab abba", "yy": "cdc dcd cddc"}
    table = docs([(f"{words[k]} {words[k][i % 9:]}", k) for k in words for i in range(30)], "text string, lang string")
    models = language_id.train(table)
    rows = language_id.identify(docs([(1, "abab", "s"), (2, "cdcd" * 5000, "s"), (3, None, "s"), (4, "12 !", "s"), (5, "", "s")], "doc_id long, text string, score string"), models).collect()
    assert {r.doc_id: r.lang_pred for r in rows} == {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r.score <= 1 for r in rows) and [r.rejected for r in rows if r.doc_id > 2] == [True] * 3


def test_languages_whose_texts_have_many_copies(spark):
    copied = spark.range(10 * 20_000).selectExpr("concat('aba bab abba ', repeat('ab', id % 10)) text", "'xx' lang")
    other = spark.range(100).selectExpr("concat('cdc dcd cddc ', repeat('cd', id)) text", "'yy' lang")
    assert language_id.train(copied.union(other)).languages == ["xx", "yy"]


def test_rejection_of_a_language_not_learned(docs):
    pick = random.Random(8)
    # made-up languages, each with syllables of its own
    syllables = {"xx": "ba be bi lo la lu ma mi".split(), "yy": [a + b + c for a in "tkdpr" for b in "oiea" for c in "rnsk"], "other": "ab eb ib ol al ul ik ir".split()}
    text = lambda k: " ".join("".join(pick.choices(syllables[k], k=pick.randint(1, 4))) for _ in range(40))
    junk = ["".join(pick.choices("abilomuqz", k=300)) for _ in range(6)]  # made up, under a wrong label
    new = docs([(i, text(k), k) for k in syllables for i in range(30)], "doc_id long, text string, lang string")
    for rare, wrong in ((8, []), (40, junk)):
        table = docs([(text("xx"), "xx") for _ in range(300)] + [(t, "xx") for t in wrong] + [(text("yy"), "yy") for _ in range(rare)], "text string, lang string")
        found = language_id.identify(new, language_id.train(table)).collect()
        assert [(r.lang, r.lang_pred) for r in found if r.rejected != (r.lang == "other")] == []


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, folder).where("held_out").join(truth, "doc_id")
    right = found.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("share")).collect()
    assert all(r["share"] > 0.7 for r in right) and len(right) == 2


def test_quality_of_odd_texts(docs):
    labels = docs([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    table = docs([(i, ("good calm words " if i % 2 else "BAD!! ") * 20 + str(i)) for i in range(40)] + [(50, None), (51, "")])
    scores = {r.doc_id: r.score for r in quality.with_quality(table, quality.train(table, labels)).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[50] == scores[51] and all(0 <= s <= 1 for s in scores.values())


def test_bigram_probabilities_sum_to_one(docs):
    texts = ["a b a c", "a b b", "The cat", None, "", "a b a c"] + [f"a w{i} b" for i in range(30)] + ["a b"] * 3
    model = ngram_lm.train(docs(list(enumerate(texts))))
    words = ["a", "b", "c", "the", "cat", *(f"w{i}" for i in range(30))]
    after = lambda before, word: model.score([f"{before} {word}".strip()])["score"][0] - model.score([before])["score"][0]
    # P(text) ends with the end token, so compare texts by the words in front of it
    table = ngram_lm.with_log_probability(docs([(1, "a b"), (2, None), (3, "zz")]), model).collect()
    found = {r.doc_id: r for r in table}
    assert (found[1].n_tokens, found[1].n_known, found[2].n_tokens, found[3].n_known) == (3, 3, 1, 1)
    ends = sum(10 ** model.score([w])["score"][0] for w in ["", *words, "unseen"])
    assert 0 < ends < 1 and np.isfinite(after("a", "b"))
    assert model.tokens == sum(len((t or "").split()) + 1 for t in texts)


def test_languages_without_anything_to_learn_from(docs):
    for rows in ([], [("some text", None), (None, "xx"), ("12", "xx")]):
        models = language_id.train(docs(rows, "text string, lang string"))
        found = language_id.identify(docs([(1, "some text"), (2, None)]), models).collect()
        assert [(r.lang_pred, r.score, r.rejected) for r in found] == [("und", 0, True)] * 2


def test_quality_curve_rises_with_few_or_one_sided_labels():
    pick = random.Random(9)
    # made-up texts: good ones in words, bad ones in noise
    words = "the report shows how rising demand for energy changed prices across several markets last year".split()
    good = [" ".join(pick.choices(words, k=60)) for _ in range(24)]
    bad = ["".join(pick.choices("qxzjkvw#&%0123 ", k=300)) for _ in range(24)]
    model = quality.QualityModel(*(quality.build_dictionary(t[:8]) for t in (good, bad)))
    for n_good, n_bad in ((10, 10), (5, 1), (1, 5), (10, 0)):
        model.calibrate(good[8:8 + n_good] + bad[8:8 + n_bad], [1] * n_good + [0] * n_bad)
        assert model.score(good[-1]) > model.score(bad[-1]) and (model.score(good[-1]) > 0.5 or n_good < n_bad)
