"""A ``foreachBatch`` sink that keeps a keyed Parquet table current.

Per key the table keeps the row that wins a total order (a timestamp order, then the whole row), so the
result does not depend on batch boundaries or arrival order, and replaying a batch after a restart changes
nothing. Each batch adds its winning rows. Whenever the number of batches has doubled, all rows so far are
merged into one row per key, so that over its life a stream rewrites no more than about twice what it took in.
Readers take the newest merged table with the batches after it, and always see every committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.dedup import latest_per_key
from ..operators.versioned import VersionedTable


class KeyedMergeSink:
    """The table at ``path``; ``buckets`` is the largest number of files of a merged table (by default Spark chooses)."""

    def __init__(self, path: str, key: str, order: Sequence[tuple[str, str]], buckets: int | None = None):
        self.path = path.rstrip("/")
        self.key = key
        self.order = list(order)
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = VersionedTable(spark, f"{self.path}/batches").write(latest_per_key(batch, [self.key], self.order))
        merged = VersionedTable(spark, f"{self.path}/merged")
        if newest >= 2 * (merged.current_version() or 1):
            rows = self.read(spark, batch.schema)
            rows = rows.coalesce(self.buckets) if self.buckets else rows
            rows.write.parquet(merged.version_path(newest))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        batches, merged = VersionedTable(spark, f"{self.path}/batches"), VersionedTable(spark, f"{self.path}/merged")
        upto = merged.current_version() or 0
        paths = [merged.version_path(upto)] * (upto > 0) + [batches.version_path(v) for v in batches.committed_versions() if v > upto]
        if not paths:
            if schema is None:
                raise ValueError(f"{self.path} has no committed rows and no schema was given")
            return spark.createDataFrame([], schema)
        rows = (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)
        return latest_per_key(rows, [self.key], self.order) if len(paths) > 1 else rows


def run_available(stream: DataFrame, sink: KeyedMergeSink, checkpoint: str) -> None:
    """Process everything available now, batch by batch, and stop; progress survives restarts."""
    q = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
