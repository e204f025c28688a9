import hashlib
import random
import re

import numpy as np
import pytest

from salesmart.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, changed=50, suffix_first=80):
    """The same rules, on plain strings."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    n = len(ends) - 1
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= changed:
        return n, "plain", None, None, text
    first, second = (ends[k] for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h[3] % 100 < suffix_first:
        return n, "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("kind, offsets", [
    (fill_middle.ARRAY, range(0, 60_000, 97)),
    (fill_middle.BITMAP, [i for i in range(60_000) if i % 7 in (0, 2, 5)]),
    (fill_middle.RUNS, [*range(10, 5000), *range(9000, 65_536)]),
])
def test_every_offset_is_found_in_each_kind_of_container(kind, offsets):
    offsets = np.array([*offsets, *(70_000 + np.array(offsets)), 1 << 20])
    packed = fill_middle.OffsetSet(offsets)
    assert packed.containers[0][0] == kind and len(packed) == len(offsets)
    assert [packed.select(k) for k in range(0, len(offsets), 13)] == offsets[::13].tolist()
    assert packed.select(len(offsets) - 1) == 1 << 20


def test_odd_texts_against_the_rules_on_plain_strings(docs):
    pick = random.Random(4)
    odd = [None, "", " ", "\n\t ", "word", " word ", "a <P> marker", "<S", "ends in <", "naïve 日本語 \U0001f600 text here", "a b " * 40_000, "x" * 200_000]
    texts = odd * 3 + ["".join(pick.choices(["a", "é", " ", "\n", "<", "P>", "word"], k=pick.randrange(40))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id at all, but some words"), (7, texts[7]), (7, texts[7])]
    out = fill_middle.fill_in_middle(docs(rows)).withColumn("back", fill_middle.restored()).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.fim_text) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_characters_as_units_and_clashing_columns(spark):
    table = spark.createDataFrame([(i, "éa b", "old", 3) for i in range(30)], "doc_id long, text string, form string, n_units int")
    out = fill_middle.fill_in_middle(table, unit="characters", changed_percent=100).withColumn("back", fill_middle.restored()).collect()
    assert all(r.n_units == 4 and r.form != "plain" and r.back == "éa b" for r in out)
    assert len({r.prefix_chars for r in out}) > 2


def test_digests_of_a_table(docs, tmp_path):
    docs([(i, f"some words of text {i}") for i in range(20)] + [(20, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark = docs([]).sparkSession
    for r in fill_middle.document_middles(spark, str(tmp_path)).collect():
        text = f"some words of text {r.doc_id}" if r.doc_id < 20 else ""
        n, form, prefix, middle, changed = expected(r.doc_id, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    docs([]).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert fill_middle.document_middles(spark, f"{tmp_path}/none").count() == 0
