"""Latest version per key.

Implemented as ``groupBy(key).agg(max(struct(order..., row...)))`` instead of a ranking window: the
aggregate is combined map-side before the shuffle, so a key (or a pile of exact copies) holding a large
share of the rows never lands whole in one task, and exact repeats collapse early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    drop_null_keys: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the whole row in column order (NULL lowest).

    ``order`` is a list of (column, nulls) where nulls is ``"first"`` when a NULL value must win over
    every value (PostgreSQL ``DESC`` default) or ``"last"`` when it must lose. With ``columns`` only these are
    returned; columns behind the last of them cannot change the result, so they are not shuffled.
    """
    columns = list(columns or df.columns)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    sort_fields: list[Column] = []
    for i, (c, nulls) in enumerate(order):
        if nulls == "first":
            sort_fields.append(F.col(c).isNull().alias(f"_n{i}"))
        sort_fields.append(F.col(c).alias(f"_o{i}"))
    # keys are equal within a group and order columns are compared first: neither is needed twice
    held = {c: f"_w._o{i}" for i, (c, _) in enumerate(order)} | {k: f"_k{i}" for i, k in enumerate(keys)}
    last = max((j for j, c in enumerate(df.columns) if c in columns and c not in held), default=-1)
    row = {c: f"_c{j}" for j, c in enumerate(df.columns[: last + 1]) if c not in held}
    held |= {c: f"_w.{name}" for c, name in row.items()}
    best = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.max(F.struct(*sort_fields, *[F.col(c).alias(name) for c, name in row.items()])).alias("_w"))
    return best.select(*[F.col(held[c]).alias(c) for c in columns])
