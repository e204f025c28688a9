import random
import re
from collections import Counter

from salesmart.llm import collocations as co


def expected(rows, k, min_count, covered=100):
    """The same phrases by counting everything in dictionaries."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in count.items() if a >= min_count and len(p[1]) > 1}
    covers = Counter()
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                covers[lang, words[i:i + n]] = max(covers[lang, words[i:i + n]], a)
    found = {}
    for (lang, words), a in frequent.items():
        if not 100 * covers[lang, words] >= covered * a:
            cuts = [(1000 * a * total[lang] // (l * r), i, l, r) for i in range(1, len(words)) for l, r in [(count[lang, words[:i]], count[lang, words[i:]])]]
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, total[lang]))
    return [(lang, rank, p.decode(), -a, l, r, n, -score) for lang, all_ in found.items() for rank, (score, a, p, l, r, n) in enumerate(sorted(all_)[:k], 1)]


def test_phrases_against_counting_everything(spark):
    pick = random.Random(5)
    words = ["new", "York", "city", "of", "the", "hall", "état", "数", "a", "b"]
    rows = [(pick.choice(["en", "fr", None]), "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(pick.randrange(60)))) for _ in range(400)]
    rows += [("en", "New York city hall opens"), ("en", None), ("en", ""), (None, " . ")] + [("fr", "Deux mots")] * 60 + [("en", "tick tock " * 20_000)]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    for k, min_count, covered in ((2000, 20, 100), (15, 5, 60)):
        found = co.collocations(table, k, min_count, covered).collect()
        assert sorted(map(tuple, found)) == sorted(expected(rows, k, min_count, covered))


def test_products_past_64_bits(spark, monkeypatch):
    counts = [("en", "", 9 * 10**14), ("en", "a", 10**13), ("en", "b", 3 * 10**12), ("en", "a b", 2 * 10**12)]
    monkeypatch.setattr(co, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, count long"))
    row = co.collocations(spark.createDataFrame([], "lang string, text string")).collect()[0]
    assert row.score == 1000 * 2 * 10**12 * 9 * 10**14 // (10**13 * 3 * 10**12)


def test_empty_table_and_other_columns(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    table = spark.createDataFrame([("en", "so be it", 1, "x")] * 3, "lang string, text string, a int, phrase string")
    assert [(r.phrase, r.a, r.n) for r in co.collocations(table, min_count=3).collect()] == [("so be it", 3, 9)]
