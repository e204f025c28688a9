"""Type-2 slowly changing dimension maintenance over whole tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import with_neighbours


def scd2_versions(rows: DataFrame, key: str, ts: str, hash_col: str, attrs: Sequence[str]) -> DataFrame:
    """Collapse time-ordered rows into versions: a version starts where the hash differs from the row before.

    ``rows`` holds at most one row per (key, ts). Neighbouring rows are found by position within the key
    (see :func:`with_neighbours`), so a key with a very long history is not handled by one task.
    """
    with_prev = with_neighbours(rows, key, [ts], [hash_col])
    starts = with_prev.where(F.col(f"prev_{hash_col}").isNull() | (F.col(f"prev_{hash_col}") != F.col(hash_col)))
    starts = starts.drop("_pos", f"prev_{hash_col}")
    nxt = with_neighbours(starts, key, [ts], [ts], previous=False, following=True)
    return nxt.select(key, F.col(ts).alias("valid_from"), F.col(f"next_{ts}").alias("valid_to"),
                      F.col(f"next_{ts}").isNull().alias("is_current"), *attrs, hash_col)


def scd2_merge(dim: DataFrame, incoming: DataFrame, key: str, hash_col: str, as_of: dt.datetime) -> DataFrame:
    """Merge incoming current attributes into a type-2 dimension at time ``as_of``.

    Current rows whose hash changed are closed (``valid_to = as_of``, not current); a new current version
    is added for changed and new keys; unchanged and historical rows are kept as they are.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    cur = dim.where(F.col("is_current"))
    hist = dim.where(~F.col("is_current"))
    inc = incoming.select(key, F.col(hash_col).alias("_new_hash"))
    j = cur.join(inc, key, "left")
    changed = F.col("_new_hash").isNotNull() & (F.col("_new_hash") != F.col(hash_col))
    closed = j.where(changed).drop("_new_hash").withColumn("valid_to", ts).withColumn("is_current", F.lit(False))
    kept = j.where(~changed | F.col("_new_hash").isNull()).drop("_new_hash")
    unchanged_keys = kept.select(key)
    new_versions = (incoming.join(unchanged_keys, key, "left_anti")
                    .withColumn("valid_from", ts).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
                    .withColumn("is_current", F.lit(True)).select(*dim.columns))
    return hist.unionByName(kept).unionByName(closed).unionByName(new_versions)
