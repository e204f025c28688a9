import random

from salesmart.llm import decontaminate as d

ITEM = "Which of the seven moons is the largest one seen from here"


def hits(docs, items, **kw):
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in d.contamination(docs, items, **kw).collect()}


def test_windows_odd_rows_and_repeats(docs):
    items = docs([(1, ITEM), (1, ITEM), (2, "Short item"), (3, None), (4, "..."), (None, "no id here")], "item_id long, text string")
    rows = [(1, "x " + ITEM.upper() + " y"), (2, "of the seven moons"), (3, None), (4, ""), (5, "a short, ITEM and short item"), (None, "short item"), (6, "No-id here"), (1, "x " + ITEM.upper() + " y")]
    found = hits(docs(rows), items)
    assert found[1] == (14, 12, ["1"], True) and found[2] == (4, 0, [], False)
    assert found[3] == found[4] == (0, 0, [], False)
    assert found[5] == (6, 4, ["2"], True) and found[None] == (2, 2, ["2"], True) and found[6] == (3, 3, [], True)
    assert d.contamination(docs(rows), items).count() == len(rows)


def test_against_brute_force(docs):
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice("a b c d é F".split()) for _ in range(n))
    items = [(i, text(pick.randint(1, 7))) for i in range(6)]
    rows = [(i, text(pick.randint(0, 60))) for i in range(40)]
    found = hits(docs(rows), docs(items, "item_id long, text string"), window=4)
    for i, t in rows:
        words, hit, ids = t.lower().split(), set(), set()
        for item, said in items:
            said = said.lower().split()
            for start in range(max(1, len(said) - 3)):
                window = said[start : start + 4]
                for at in range(len(words)):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        assert found[i] == (len(words), len(hit), sorted(ids), bool(hit))


def test_drop_keeps_clean_documents_and_columns(docs):
    table = docs([(1, ITEM, "a"), (2, "clean", "b"), (None, None, "c")], "doc_id long, text string, word string")
    kept = d.drop_contaminated(table, docs([(1, ITEM)], "item_id long, text string"))
    assert sorted(r.word for r in kept.collect()) == ["b", "c"] and kept.columns == table.columns
    assert d.drop_contaminated(table.limit(0), docs([], "item_id long, text string")).count() == 0
