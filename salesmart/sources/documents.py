"""Nested order documents (header struct, line array, status-history array) flattened to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import stable_key


def chosen_documents(docs: DataFrame) -> DataFrame:
    """The latest fetch of each order (ties to the greater doc id); documents without an order id dropped.

    The winner is picked on (fetched_at, doc_id) alone and joined back by doc id, so the line and
    history arrays are not dragged through the aggregation.
    """
    keyed = docs.where(F.col("order.order_id").isNotNull()).select(F.col("order.order_id").alias("order_id"), "fetched_at", "doc_id")
    best = keyed.groupBy("order_id").agg(F.max(F.struct("fetched_at", "doc_id")).alias("_b")).select(F.col("_b.doc_id").alias("doc_id"))
    return docs.join(best, "doc_id", "left_semi")


def document_orders(docs: DataFrame) -> DataFrame:
    return chosen_documents(docs).select("order.*")


def document_lines(docs: DataFrame) -> DataFrame:
    d = chosen_documents(docs).select(F.col("order.order_id").alias("order_id"), F.posexplode("lines").alias("_p", "l"))
    return d.select("order_id", (F.col("_p") + 1).cast("int").alias("line_position"), "l.*")


def document_history(docs: DataFrame) -> DataFrame:
    d = chosen_documents(docs).select(F.col("order.order_id").alias("order_id"),
                                      F.posexplode("status_history").alias("_p", "h"))
    position = (F.col("_p") + 1).cast("int")
    return d.select("order_id", position.alias("position"),
                    stable_key(F.concat_ws("#", "order_id", position.cast("string"))).alias("history_id"),
                    "h.status", "h.status_date", "h.updated_by")
