"""Streaming jobs: latest order status and the clean order-line table, kept current incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versioned import fs_path
from ..plans.clean import LINE_COLUMNS
from ..session import new_run_dir
from ..sources.tables import SCHEMAS, table_path
from .keyed_merge import KeyedMergeSink, run_available

# Latest status: status_date, then id, then created_at, all descending with NULL first.
STATUS_ORDER = [("status_date", "first"), ("id", "first"), ("created_at", "first")]
# Clean order lines: updated_at descending with NULL last, then etl_loaded_at.
LINE_ORDER = [("updated_at", "last"), ("etl_loaded_at", "last")]


def _stream(spark: SparkSession, path: str, table: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(stream_path(spark, path)))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file as a one-match glob."""
    fs, p = fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = path.rstrip("/")
        return f"{path[:-1]}[{path[-1]}]"
    return path


def latest_status_table(spark: SparkSession, history_path: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Run the latest-status stream over ``history_path`` into ``state_dir`` and return the table."""
    sink = KeyedMergeSink(f"{state_dir}/table", "order_id", STATUS_ORDER)
    rows = _stream(spark, history_path, "status_history", files_per_batch).where(F.col("order_id").isNotNull())
    run_available(rows, sink, f"{state_dir}/checkpoint")
    return sink.read(spark, SCHEMAS["status_history"]).select(
        "order_id", "status", "status_date", F.col("id").alias("history_id"), "updated_by")


def stream_latest_status(spark: SparkSession, source: str, state_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Each order's latest status, maintained from the status-history stream with restartable progress."""
    state = state_dir or new_run_dir(spark, "stream-latest-status")
    return latest_status_table(spark, table_path(source, "status_history"), state, files_per_batch)


def order_lines_table(spark: SparkSession, lines_path: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    sink = KeyedMergeSink(f"{state_dir}/table", "row_id", LINE_ORDER)
    rows = _stream(spark, lines_path, "order_line_snapshots", files_per_batch).where(F.col("row_id").isNotNull())
    run_available(rows, sink, f"{state_dir}/checkpoint")
    return sink.read(spark, SCHEMAS["order_line_snapshots"]).select(*LINE_COLUMNS, F.col("updated_at").alias("source_updated_at"))


def stream_order_line_upsert(spark: SparkSession, source: str, state_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """The clean order-line table maintained incrementally from the order-line snapshot stream."""
    state = state_dir or new_run_dir(spark, "stream-order-lines")
    return order_lines_table(spark, table_path(source, "order_line_snapshots"), state, files_per_batch)
