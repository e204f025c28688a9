"""Versioned Parquet tables: every write is a new numbered version; readers see the newest committed one.

A version folder counts as committed once Spark has written its ``_SUCCESS`` marker, so a reader never
sees a half-written table and a writer stopped midway leaves the previous version in place. Upserts and
insert-if-absent are expressed as anti-joins plus unions over whole key sets (no row-at-a-time work).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_FILE = "_schema.json"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def upsert_frame(target: DataFrame, incoming: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Incoming rows replace target rows with the same key; other target rows stay; nothing is deleted."""
    incoming = incoming.select(*target.columns)
    if null_safe:
        kept = target.join(incoming.alias("_i"), key_match(target, incoming, keys, True), "left_anti")
    else:
        kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming)


def insert_absent_frame(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add incoming rows whose key the target lacks (``ON CONFLICT DO NOTHING``)."""
    incoming = incoming.select(*target.columns).dropDuplicates(list(keys))
    return target.unionByName(incoming.join(target.select(*keys), list(keys), "left_anti"))


class VersionedTable:
    """A table stored as ``<path>/v=<n>`` folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        """All version numbers, newest first, with those that were never committed."""
        fs, p = fs_path(self.spark, self.path)
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True)

    def _committed(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.version_path(version)}/_SUCCESS")

    def committed_versions(self) -> list[int]:
        return [v for v in reversed(self._versions()) if self._committed(v)]

    def current_version(self) -> int | None:
        return next((v for v in self._versions() if self._committed(v)), None)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:06d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        path = self.version_path(version)
        fs, p = fs_path(self.spark, f"{path}/{SCHEMA_FILE}")
        if fs.exists(p):
            stream = fs.open(p)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            return self.spark.read.schema(T.StructType.fromJson(json.loads(text))).parquet(path)
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version and return its number.

        The schema is stored beside the data (a file Parquet readers skip), so an empty version reads back
        with its columns.
        """
        version = (self.current_version() or 0) + 1
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        path = self.version_path(version)
        w.parquet(path)
        fs, p = fs_path(self.spark, f"{path}/{SCHEMA_FILE}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(df.schema.json().encode("utf-8")))
        finally:
            out.close()
        return version

    def upsert(self, incoming: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
        current = self.read()
        merged = incoming if current is None else upsert_frame(current, incoming, keys, null_safe)
        self.write(merged)
        return self.read()

    def insert_absent(self, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
        current = self.read()
        merged = incoming.dropDuplicates(list(keys)) if current is None else insert_absent_frame(current, incoming, keys)
        self.write(merged)
        return self.read()


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (e.g. one snapshot day), leaving the others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def stamp_run(df: DataFrame, run_id: str) -> DataFrame:
    return df.withColumn("etl_run_id", F.lit(run_id))
