"""Distributed operators against brute-force pandas versions on generated rows (NULLs and repeats included)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators.dedup import latest_per_key
from salesmart.operators.lookup import resolve_by_name, value_counts_map
from salesmart.operators.ranking import global_rank

T = dt.datetime(2024, 1, 1)
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 2),
              st.one_of(st.none(), st.sampled_from(["x", "y"]))),
    min_size=0, max_size=25)


def brute_latest(rows, nulls_first):
    best = {}
    for k, u, load, v in rows:
        if k is None:
            continue
        # ordering tuple: (null flag for the timestamp, timestamp, load, whole row with NULL lowest)
        ts_key = ((u is None) if nulls_first else (u is not None), -1 if u is None else u)
        whole = tuple((0, "") if x is None else (1, x) for x in (k, u, load, v))
        key = (ts_key, load, whole)
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, u, load, v))
    return sorted(v for _, v in best.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, nulls_first=st.booleans())
def test_latest_per_key_matches_brute_force(spark, rows, nulls_first):
    df = spark.createDataFrame(rows, "k string, u int, load int, v string")
    got = latest_per_key(df, ["k"], [("u", "first" if nulls_first else "last"), ("load", "last")])
    norm = lambda r: tuple(r)
    assert sorted((norm(r) for r in got.collect()), key=lambda t: tuple((x is None, x or 0) for x in t)) == \
        sorted(brute_latest(rows, nulls_first), key=lambda t: tuple((x is None, x or 0) for x in t))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-5, 5), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_global_rank_matches_sorting(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    got = {r.i: r.rank for r in global_rank(df, ["v", "i"]).collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert got == {i: pos + 1 for pos, i in enumerate(order)}


def test_resolution_and_distribution(spark):
    lines = spark.createDataFrame([(1, "ann"), (2, "BOB"), (3, "zed")], "line int, name string")
    cat = spark.createDataFrame([("C1", "Ann"), ("C2", "bob"), ("C3", "Bob"), ("C4", None)], "id string, name string")
    got = {r.line: (r.status, r.resolved_id, r.match_count) for r in resolve_by_name(lines, lines["name"], cat, "name", "id").collect()}
    assert got == {1: ("RESOLVED", "C1", 1), 2: ("AMBIGUOUS", None, 2), 3: ("NOT_FOUND", None, 0)}
    dist = value_counts_map(cat, "name").first()[0]
    assert dist == {"Ann": 1, "bob": 1, "Bob": 1}
