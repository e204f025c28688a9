"""Global ranks and exact quantiles without a single-task window.

A window with no ``partitionBy`` sorts the whole input in one task. Here the input is range-partitioned
on the ordering, each range partition is numbered locally, and a small table of per-partition totals
(one row per partition and group) turns local positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .scalar import with_totals


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        # one-row right side (a global total)
        return with_totals(left, right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def cumulative_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    weight: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``_pos_end``: the running total of ``weight`` (1 per row by default) within each ``by`` group,
    in ``order_cols`` order (names sort ascending, NULL first; sort Columns such as ``desc_nulls_last()``
    are kept as given). ``order_cols`` must make rows unique within a group."""
    w: Column = F.col(weight) if weight else F.lit(1).cast("bigint")
    keys = [*by, *order_cols]
    part = df.repartitionByRange(_partitions(df), *keys).withColumn("_pid", F.spark_partition_id())
    part = cut_lineage(part)
    totals = part.groupBy("_pid", *by).agg(F.sum(w).alias("_ptot"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *by, F.coalesce(F.sum("_ptot").over(before), F.lit(0)).alias("_off"))
    joined = _null_safe_join(part, offsets, ["_pid", *by])
    running = Window.partitionBy("_pid", *by).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("_pos_end", F.col("_off") + F.sum(w).over(running)).drop("_off", "_pid")


def global_rank(df: DataFrame, order_cols: Sequence[str | Column], name: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Rank 1..n in ``order_cols`` order (unique per row), distributed."""
    return cumulative_positions(df, order_cols, by=by).withColumnRenamed("_pos_end", name)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles by linear interpolation at position 1 + p(n - 1) of the sorted non-NULL values
    (the default of pandas and numpy), one row per ``by`` group with ``n`` and one column per probability.

    Equal values are counted first (combined map-side), so a value repeated on a third of the rows is
    a single weighted row; positions are then found with :func:`cumulative_positions`.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    counted = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    pos = cumulative_positions(counted, [value], weight="_cnt", by=by)
    sizes = counted.groupBy(*by).agg(F.sum("_cnt").alias("n"))
    pos = _null_safe_join(pos, sizes, list(by))
    start = F.col("_pos_end") - F.col("_cnt") + 1
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        v = F.col(value).cast("double")
        aggs.append(F.max(F.when((start <= lo) & (lo <= F.col("_pos_end")), v)).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((start <= hi) & (hi <= F.col("_pos_end")), v)).alias(f"_hi{i}"))
        aggs.append(F.max(h - lo).alias(f"_fr{i}"))
    res = pos.groupBy(*by).agg(F.max("n").alias("n"), *aggs)
    out = [F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i in range(len(probs))]
    return res.select(*by, "n", *[c.alias(nm) for c, nm in zip(out, names)])


def with_neighbours(df: DataFrame, key: str, order_cols: Sequence[str], cols: Sequence[str],
                    previous: bool = True, following: bool = False) -> DataFrame:
    """Add ``_pos`` (1.. within each ``key`` group, in ``order_cols`` order) and, for each column in
    ``cols``, ``prev_<c>`` and/or ``next_<c>``: its value on the row before / after within the group.

    Positions come from :func:`cumulative_positions`, whose range partitioning splits a hot key over many
    tasks; the neighbour is then an equi-join on (key, position +/- 1), which hashes on both columns, so
    no group has to fit in one task (unlike ``lag``/``lead`` over a window partitioned by the key).
    ``key`` must not be NULL and ``order_cols`` must make rows unique within a group.
    """
    base = cumulative_positions(df, order_cols, by=[key]).withColumnRenamed("_pos_end", "_pos")
    out = base
    if previous:
        p = base.select(key, (F.col("_pos") + 1).alias("_pos"), *[F.col(c).alias(f"prev_{c}") for c in cols])
        out = out.join(p, [key, "_pos"], "left")
    if following:
        n = base.select(key, (F.col("_pos") - 1).alias("_pos"), *[F.col(c).alias(f"next_{c}") for c in cols])
        out = out.join(n, [key, "_pos"], "left")
    return out
