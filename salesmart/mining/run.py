"""All mining analyses in one job, each isolated so that one failure does not stop the others."""

from __future__ import annotations

import time
import traceback

from pyspark.sql import DataFrame, SparkSession

from ..plans.analytics import quick_mode_sample
from ..plans.warehouse import warehouse
from ..sources.sinks import write_csv
from . import anomaly, eda, kmeans, rfm

ANALYSES = {
    "exploration": [("orders_summary", eda.eda_orders_base), ("products_analysis", eda.eda_products),
                    ("temporal_patterns", eda.eda_daily)],
    "clustering": [("customers_with_clusters", kmeans.kmeans_assign), ("cluster_statistics", kmeans.cluster_stats)],
    "anomaly": [("transactions_with_anomalies", anomaly.isolation_forest), ("anomalies_only", anomaly.flagged_transactions),
                ("anomaly_summary", anomaly.anomaly_stats)],
    "rfm": [("rfm_analysis", rfm.rfm_scores), ("rfm_segments", rfm.rfm_segment_stats)],
}


def mining_run(spark: SparkSession, source, output_dir: str | None = None, quick_pct: float | None = None,
               seed: int = 42, as_of=None) -> DataFrame:
    """Run exploration, clustering, anomaly detection and RFM; report rows, seconds and errors per result.

    ``quick_pct`` runs every analysis on the repeatable whole-order sample of that percentage of orders
    (quick mode) instead of all sales lines.
    """
    if quick_pct is not None:
        wh = warehouse(spark, source, as_of)
        sampled = wh.fact_sales.join(quick_mode_sample(spark, wh, quick_pct, seed).select("order_id", "row_id"),
                                     ["order_id", "row_id"], "left_semi")
        source = wh.fork({"fact_sales": sampled})
    rows = []
    for analysis, results in ANALYSES.items():
        for name, job in results:
            t0 = time.time()
            try:
                df = job(spark, source, as_of=as_of)
                if output_dir:
                    write_csv(df, f"{output_dir.rstrip('/')}/{name}")
                else:  # compute every column, which a count alone would skip
                    df.write.format("noop").mode("overwrite").save()
                n = df.count()
                rows.append((analysis, name, "ok", n, round(time.time() - t0, 3), None))
            except Exception as exc:
                rows.append((analysis, name, "failed", None, round(time.time() - t0, 3),
                             "".join(traceback.format_exception_only(type(exc), exc)).strip()))
    return spark.createDataFrame(rows, "analysis string, result string, status string, rows bigint, seconds double, error string")
