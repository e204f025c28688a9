"""Change tracking: snapshot checksums, customer change audit, type-2 history and batch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..operators.scd import scd2_versions
from ..sources.tables import SNAPSHOT_TABLES
from . import clean as C
from .star import CUSTOMER_ATTRS, customer_hash
from .warehouse import warehouse

DEFAULT_CUTOFF = "2024-07-01 00:00:00"
ETL_COLUMNS = ("etl_loaded_at", "etl_run_id")


def _ts(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def checksum_parts(df: DataFrame, flag: F.Column | None = None, prefix: str = "") -> list[F.Column]:
    """Order-insensitive multiset checksum of rows: count plus two sums of 64-bit row hashes.

    Sums commute, so row order and partitioning do not matter, and the aggregate is combined map-side.
    """
    cols = [c for c in df.columns if c not in ETL_COLUMNS]
    # a hash passes over NULLs, so their places are hashed too: a value may move to another column
    cols = [*cols, F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in cols))]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("salt"), *cols).cast("decimal(38,0)")
    keep = flag if flag is not None else F.lit(True)
    return [F.count_if(keep).alias(f"{prefix}rows"), F.sum(F.when(keep, h1)).alias(f"{prefix}h1"),
            F.sum(F.when(keep, h2)).alias(f"{prefix}h2")]


def checksum_text(prefix: str) -> F.Column:
    z = F.lit(0).cast("decimal(38,0)")
    return F.concat_ws(":", F.col(f"{prefix}rows").cast("string"), F.coalesce(F.col(f"{prefix}h1"), z).cast("string"),
                       F.coalesce(F.col(f"{prefix}h2"), z).cast("string"))


def entity_checksums(spark: SparkSession, source, cutoff=DEFAULT_CUTOFF, as_of=None) -> DataFrame:
    """Per entity, row counts and checksums of the state before ``cutoff`` and of the current state (one scan each)."""
    wh = warehouse(spark, source, as_of)
    out = None
    for entity, table in SNAPSHOT_TABLES.items():
        df = wh.source(table)
        before = F.col("etl_loaded_at") < _ts(cutoff)
        agg = df.agg(*checksum_parts(df, before, "p_"), *checksum_parts(df, None, "c_")).select(
            F.lit(entity).alias("entity"), F.col("p_rows").cast("bigint").alias("previous_rows"),
            F.col("c_rows").cast("bigint").alias("current_rows"),
            checksum_text("p_").alias("previous_checksum"), checksum_text("c_").alias("current_checksum"))
        out = agg if out is None else out.unionByName(agg)
    return out


def change_detection(spark: SparkSession, source, cutoff=DEFAULT_CUTOFF, as_of=None) -> DataFrame:
    """Per source entity: did the snapshot change since the previous run's manifest (state before ``cutoff``)?"""
    c = entity_checksums(spark, source, cutoff, as_of)
    return c.withColumn("changed", F.col("previous_checksum") != F.col("current_checksum"))


def customer_change_audit(spark: SparkSession, source, cutoff=DEFAULT_CUTOFF, as_of=None) -> DataFrame:
    """Audit rows (create / update / delete with before and after JSON) between two clean customer states."""
    wh = warehouse(spark, source, as_of)
    snaps = wh.source("customer_snapshots")
    before = C.clean_customers(snaps.where(F.col("etl_loaded_at") < _ts(cutoff))).select("customer_id", *CUSTOMER_ATTRS)
    after = wh.clean_customers.select("customer_id", *CUSTOMER_ATTRS)
    return audit_diff(before, after, "customer_id", CUSTOMER_ATTRS, "customer")


def audit_diff(before: DataFrame, after: DataFrame, key: str, attrs: list[str], entity: str) -> DataFrame:
    """One audit row per key that differs between two states of a table."""
    b = before.select(key, F.struct(*attrs).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(key, F.struct(*attrs).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full")
    same = None
    for c in attrs:
        eq = F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}"))
        same = eq if same is None else same & eq
    action = (F.when(F.col("_in_b").isNull(), "create").when(F.col("_in_a").isNull(), "delete")
              .when(~same, "update"))
    opts = {"ignoreNullFields": "false"}
    return j.select(
        F.lit(entity).alias("entity_type"), F.col(key).alias("entity_id"), action.alias("action"),
        F.when(F.col("_in_b").isNotNull(), F.to_json("_b", opts)).alias("before_state"),
        F.when(F.col("_in_a").isNotNull(), F.to_json("_a", opts)).alias("after_state"),
    ).where(F.col("action").isNotNull())


def customer_scd2_history(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Type-2 history of customers from all snapshots: one version per run of unchanged attributes."""
    wh = warehouse(spark, source, as_of)
    snaps = wh.source("customer_snapshots").where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    per_time = latest_per_key(snaps, ["customer_id", "updated_at"], [("etl_loaded_at", "last")])
    rows = per_time.select("customer_id", "updated_at", *CUSTOMER_ATTRS, customer_hash().alias("customer_hash"))
    v = scd2_versions(rows, "customer_id", "updated_at", "customer_hash", CUSTOMER_ATTRS)
    return v.select("customer_id", "valid_from", "valid_to", "is_current", *CUSTOMER_ATTRS, "customer_hash")


def merge_order_line_batches(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The order-line target after applying every load run's lines, in run order, as upsert batches.

    Applying batches in ascending run order and keeping the last writer per row id is the same as one
    aggregation whose ordering puts the run id first (NULL run first), then the clean-lines tie rule;
    this computes the final target in one distributed pass. ``apply_line_batches`` runs the incremental form.
    """
    wh = warehouse(spark, source, as_of)
    w = latest_per_key(wh.source("order_line_snapshots"), ["row_id"],
                       [("etl_run_id", "last"), ("updated_at", "last"), ("etl_loaded_at", "last")])
    return w.select(*C.LINE_COLUMNS, F.col("etl_run_id").alias("applied_run_id"))
