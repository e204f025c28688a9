import hashlib
import random
from collections import Counter

from salesmart.llm import weighted_fingerprint as wf


def similarity(a, b):
    """Generalised Jaccard similarity of two texts' word counts."""
    a, b = Counter((a or "").split()), Counter((b or "").split())
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_estimates_the_similarity_of_word_counts(docs):
    pick = random.Random(3)
    texts = []
    for i in range(400):  # pairs of texts with repeated words, from unlike to nearly equal; each pair has words of its own
        words = [f"{i}w{j}" for j in range(30)]
        a = pick.choices(words, weights=range(30, 0, -1), k=60)
        keep = pick.randrange(61)
        texts.append((" ".join(a), " ".join(a[:keep] + pick.choices(words, k=60 - keep))))
    rows = [(2 * i + j, pair[j]) for i, pair in enumerate(texts) for j in (0, 1)]
    prints = {r.doc_id: r.fingerprint for r in wf.fingerprints(docs(rows), ["doc_id"]).collect()}
    agreed = [sum(prints[2 * i][k:k + 4] == prints[2 * i + 1][k:k + 4] for k in range(0, 4 * wf.PLACES, 4)) / wf.PLACES for i in range(400)]
    errors = [got - similarity(*pair) for got, pair in zip(agreed, texts)]
    assert abs(sum(errors) / 400) < 0.02  # unbiased
    assert (sum(e * e for e in errors) / 400) ** 0.5 < 0.1  # and as close as so many draws can be


def test_odd_texts(docs):
    rows = [(1, "b a  a\tc"), (2, "a b\na c"), (3, "a b c"), (4, None), (5, ""), (6, " \n"), (7, "b a  a\tc"), (8, "word " * 100_000)]
    prints = {r.doc_id: r.fingerprint for r in wf.fingerprints(docs(rows), ["doc_id"]).collect()}
    assert prints[1] == prints[2] == prints[7] != prints[3]
    assert prints[4] == prints[5] == prints[6] != prints[3]
    assert all(len(p) == 4 * wf.PLACES and set(p) <= set("0123456789abcdef") for p in prints.values()) and len(prints) == 8


def test_edited_copies_take_their_end_from_the_next_document(docs, tmp_path):
    spark = docs([]).sparkSession
    texts = {1: "naïve words of the first text", 4: None, 5: "x", 9: "日本語 text which shares no word", 12: "a b c d e f g h i j k l"}
    rows = [*texts.items(), (12, texts[12])]  # one row twice
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    out = wf.edited_document_likeness(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == [1, 4, 5, 9, 12, 12]
    following = {12: 9, 9: 5, 5: 4, 4: 1, 1: 12}
    for r in out:
        own, other = texts[r.doc_id] or "", texts[following[r.doc_id]] or ""
        third = len(own) // 3
        edited = own[:len(own) - third] + other[:third]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (sorted(own.split()) == sorted(edited.split()))
        assert r.near_next == 0 and 0 <= r.near_edited <= 1
    for name, few in (("none", []), ("one", [(3, "alone in its table")])):
        docs(few).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert [r.near_next for r in wf.edited_document_likeness(spark, f"{tmp_path}/{name}").collect()] == [1.0] * len(few)
