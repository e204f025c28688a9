import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators.ranking import exact_quantiles, global_rank
from salesmart.operators.topk import top_k


def values(seed, n, distinct):
    rng = np.random.default_rng(seed)
    return rng.integers(0, distinct, n).astype(float) / 7.0


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_global_rank_matches_sort_for_any_partitioning(spark, partitions):
    v = values(1, 500, 40)
    df = spark.createDataFrame([(float(x), i) for i, x in enumerate(v)], "v double, id long").repartition(partitions)
    r = {row.id: row.rank for row in global_rank(df, ["v", "id"]).collect()}
    expected = {int(i): k + 1 for k, i in enumerate(np.lexsort((np.arange(len(v)), v)))}
    assert r == expected


def test_global_rank_with_descending_columns(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c"), (3, "d")], "x int, k string")
    r = global_rank(df, [F.col("x").desc_nulls_last(), F.col("k").desc()], "pos").orderBy("pos").collect()
    assert [x.k for x in r] == ["d", "c", "a", "b"]


@pytest.mark.parametrize("seed,n,distinct", [(2, 1, 1), (3, 2, 2), (4, 12, 5), (5, 999, 3), (6, 1000, 1000)])
def test_exact_quantiles_match_numpy_linear(spark, seed, n, distinct):
    v = values(seed, n, distinct)
    rows = [(float(x), "g" if i % 3 else None) for i, x in enumerate(v)] + [(None, "g")]
    df = spark.createDataFrame(rows, "v double, g string")
    probs = [0.0, 0.01, 0.2, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs).first()
    assert got["n"] == n
    for i, p in enumerate(probs):
        assert got[f"q{i}"] == pytest.approx(np.quantile(v, p), abs=1e-9)
    by = {r["g"]: r for r in exact_quantiles(df, "v", [0.5], by=["g"]).collect()}
    for g, mask in (("g", np.arange(n) % 3 != 0), (None, np.arange(n) % 3 == 0)):
        if mask.any():
            assert by[g]["q0"] == pytest.approx(np.median(v[mask]), abs=1e-9)


def test_top_k_is_total_and_ranked(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", None)], "k string, v int")
    out = top_k(df, [F.col("v").desc_nulls_last(), F.col("k")], 3).collect()
    assert [(r.rank, r.k) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_neighbours_within_a_hot_group(spark):
    from salesmart.operators.ranking import with_neighbours
    rows = [("hot", i, f"v{i}") for i in range(300)] + [("cold", i, f"c{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(8)
    out = {(r.k, r.t): (r._pos, r.prev_v, r.next_v) for r in
           with_neighbours(df, "k", ["t"], ["v"], previous=True, following=True).collect()}
    assert out[("hot", 0)] == (1, None, "v1")
    assert out[("hot", 150)] == (151, "v149", "v151")
    assert out[("hot", 299)] == (300, "v298", None)
    assert out[("cold", 2)] == (3, "c1", None)
    assert len(out) == 303
