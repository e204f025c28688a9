import random

from salesmart.llm import simhash
from salesmart.llm.components import connected_components


def test_components_of_a_long_path_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_close_pairs_are_all_pairs_within_the_distance(spark):
    pick = random.Random(1)
    prints = {pick.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for bits in (1, 2, 3):
            prints.add(p ^ sum(1 << b for b in pick.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    for distance in (1, 2, 3):
        found = {frozenset((r.a, r.b)) for r in simhash.close_pairs(table, distance).collect()}
        expected = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        assert found == expected


def test_close_pairs_never_gather_the_signatures_in_one_place(spark):
    pairs = simhash.close_pairs(spark.createDataFrame([(1,), (3,)], "fp long").distinct(), 2)
    assert [tuple(r) for r in pairs.distinct().collect()] == [(1, 3)]
    pairs.collect()  # the plan that counts is the one chosen while it ran
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_group_members_never_gather_in_one_place(docs):
    found = simhash.near_duplicates(docs([(1, "one two three four"), (2, "one two three four"), (3, "x")]))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 3)]
    # the links between fingerprints may be few enough to send around; the groups themselves are as many as the texts
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=merge") >= 2


def test_groups_with_nulls_empty_texts_and_repeats(docs):
    rows = [(5, "one two three four"), (3, "ONE two  three\tfour"), (9, None), (8, ""), (None, "one two three four"), (7, "x"), (7, "x")]
    found = simhash.near_duplicates(docs(rows)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [("3", 3), ("5", 3), ("7", 7), ("7", 7), ("8", 8), ("9", 8), ("None", 3)]
    kept = simhash.keep_one_of_each_group(docs(rows)).collect()
    assert sorted(r.doc_id for r in kept) == [3, 7, 8]
    assert simhash.near_duplicates(docs([])).count() == 0


def test_fingerprint_bits():
    assert simhash.fingerprint_of(None, 3) == simhash.fingerprint_of(" \n", 3) == 0
    import xxhash
    assert simhash.fingerprint_of("A b", 3) == xxhash.xxh64_intdigest(b"a b", 42)
