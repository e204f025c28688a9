"""Result sinks: CSV result files, the audit CSV export and the JSON report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.versioned import fs_path


def write_csv(df: DataFrame, path: str, order: Sequence[Column] = (), single_file: bool = False) -> None:
    """Write a headed CSV result (values with commas, quotes or line breaks are quoted).

    ``single_file`` funnels the rows through one writer task: meant for small results such as
    per-segment or per-cluster tables. Large results keep one file per partition.
    """
    out = df.orderBy(*order) if order else df
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("quoteAll", False).option("escape", '"')
     .csv(path))


def write_audit_csv(lines: DataFrame, path: str, header: Sequence[str]) -> None:
    """Write pre-formatted CSV lines (``audit_id``, ``created_at``, ``csv_line``) as one file with a header line,
    newest rows first (created_at, then audit id, descending). One output file means one writer task."""
    head = lines.sparkSession.createDataFrame([(",".join(header),)], "csv_line string").select(
        F.lit(0).alias("_o"), F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("bigint").alias("audit_id"),
        "csv_line")
    body = lines.select(F.lit(1).alias("_o"), "created_at", "audit_id", "csv_line")
    (head.unionByName(body).coalesce(1)
     .sortWithinPartitions("_o", F.col("created_at").desc(), F.col("audit_id").desc())
     .select("csv_line").write.mode("overwrite").text(path))


def write_report(report: DataFrame, folder: str) -> None:
    """Write each report document, a few kilobytes long, as one JSON file ``folder/<file_name>``.

    It is written under another name first, so that readers never find half a report.
    """
    for row in report.select("file_name", "document").collect():
        fs, path = fs_path(report.sparkSession, f"{folder.rstrip('/')}/{row['file_name']}")
        _, part = fs_path(report.sparkSession, f"{folder.rstrip('/')}/_{row['file_name']}")
        out = fs.create(part, True)
        try:
            out.write(bytearray(row["document"].encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(part, path):
            raise FileExistsError(f"{path} is there already")


def read_results(spark, path: str, schema) -> DataFrame:
    """Read a headed CSV result back by column name with an explicit schema (quoted values kept whole)."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("enforceSchema", False).csv(path))


def latest_run(runs: DataFrame, ts: str = "run_ts") -> DataFrame:
    """The newest run of a results table (greatest run timestamp)."""
    last = runs.agg(F.max(ts).alias(ts))
    return runs.join(last, ts, "left_semi")
