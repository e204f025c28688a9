import random

from salesmart.llm import line_dedup


def expected(rows, similarity):
    sets, out = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            tokens = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
            if not words or not any(len(tokens & s) >= similarity * len(tokens | s) for s in sets):
                kept.append(line)
            if words:
                sets.append(tokens)
        out[doc_id] = "\n".join(kept)
    return out


def test_against_brute_force_with_a_crowd_of_variants(docs):
    pick = random.Random(2)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        line = list(base)
        for _ in range(pick.randint(0, 3)):
            line[pick.randrange(60)] = f"v{pick.randrange(1000)}"
        rows.append((i, " ".join(line) + "\n\n" + " ".join(pick.choice("abcdef") for _ in range(pick.randint(1, 9)))))
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs(rows)).collect()}
    assert found == expected(rows, 0.8)


def test_odd_rows_and_clashing_columns(docs):
    rows = [(1, "a b\n\na  b", 7), (2, None, 7), (None, "a b", 7), (3, "", 7), (4, "new", 7), (4, "new", 7)]
    table = docs(rows, "doc_id long, text string, n_lines int")
    found = line_dedup.remove_repeated_lines(table)
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_removed) for r in found.collect() if r.text is not None) == [
        ("1", "", 3, 2), ("3", "", 1, 0), ("4", "new", 1, 0), ("4", "new", 1, 0), ("None", "a b", 1, 0)]
    assert line_dedup.remove_repeated_lines(docs([])).count() == 0
