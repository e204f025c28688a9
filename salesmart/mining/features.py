"""Feature matrices for clustering and anomaly detection: raw features, quantile clipping, z-scores.

Clipping fences and moments are computed per feature with one distributed job each (exact quantiles over
a long table, then one aggregate); the resulting handful of numbers per feature is applied as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import exact_quantiles
from ..plans.warehouse import run_date, warehouse

CUSTOMER_FEATURES = ["nb_orders", "revenue", "avg_line", "nb_categories", "nb_countries", "avg_quantity",
                     "nb_lines", "tenure_days", "days_since_last"]


def customer_features(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Nine behavioural features per customer from positive sales lines."""
    wh = warehouse(spark, source, as_of)
    day = run_date(wh, as_of)
    c = wh.dim_customer.where(F.col("is_current")).select("customer_key", "customer_id", "customer_name")
    d = wh.dim_date.select(F.col("date_key").alias("order_date_key"), "full_date")
    p = wh.dim_product.where(F.col("is_current")).select("product_key", "category")
    g = wh.dim_geography.select("geography_key", "country")
    lines = (wh.fact_sales.where(F.col("sales_amount") > 0).join(c, "customer_key")
             .join(d, "order_date_key", "left").join(p, "product_key", "left").join(g, "geography_key", "left"))
    agg = lines.groupBy("customer_id", "customer_name").agg(
        F.count_distinct("order_id").alias("nb_orders"), F.sum("sales_amount").cast("double").alias("revenue"),
        F.avg("sales_amount").cast("double").alias("avg_line"), F.count_distinct("category").alias("nb_categories"),
        F.count_distinct("country").alias("nb_countries"), F.avg("quantity").cast("double").alias("avg_quantity"),
        F.count(F.lit(1)).alias("nb_lines"), F.min("full_date").alias("_first"), F.max("full_date").alias("_last"))
    return agg.select("customer_id", "customer_name", "nb_orders", "revenue", "avg_line", "nb_categories",
                      "nb_countries", "avg_quantity", "nb_lines",
                      F.datediff("_last", "_first").cast("int").alias("tenure_days"),
                      F.datediff(F.lit(day), F.col("_last")).cast("int").alias("days_since_last"))


def _long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])
    return df.select(F.explode(pairs).alias("p")).select("p.*")


def feature_quantiles(df: DataFrame, features: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact linear quantiles of each feature (NULLs ignored) as a small dict: one entry per feature."""
    q = exact_quantiles(_long(df, features), "v", probs, by=["feature"], names=[f"q{i}" for i in range(len(probs))])
    out = {f: [None] * len(probs) for f in features}
    for row in q.collect():
        out[row["feature"]] = [row[f"q{i}"] for i in range(len(probs))]
    return out


def standardize(df: DataFrame, columns: dict[str, F.Column], keep: Sequence[str], prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / population std per column, 0 when the std is 0; NULL stays NULL."""
    x = df.select(*keep, *[c.alias(n) for n, c in columns.items()])
    stats = x.agg(*[F.avg(n).alias(f"m_{n}") for n in columns], *[F.stddev_pop(n).alias(f"s_{n}") for n in columns]).first()
    outs = []
    for n in columns:
        m, s = stats[f"m_{n}"], stats[f"s_{n}"]
        if m is None or s is None or s == 0:
            z = F.when(F.col(n).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(n) - F.lit(float(m))) / F.lit(float(s))
        outs.append(z.alias(f"{prefix}{n}"))
    return x.select(*keep, *outs)


def clipped(col: str, lo: float | None, hi: float | None) -> F.Column:
    c = F.col(col).cast("double")
    if lo is None or hi is None:
        return c
    return F.when(c.isNotNull(), F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), c)))


def scaled_customer_features(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Each customer feature clipped to its 1.5 x IQR fences and standardised (population std)."""
    wh = warehouse(spark, source, as_of)

    def build() -> DataFrame:
        from ..session import cut_lineage
        feats = cut_lineage(customer_features(spark, wh, as_of))
        q = feature_quantiles(feats, CUSTOMER_FEATURES, [0.25, 0.75])
        cols = {}
        for f in CUSTOMER_FEATURES:
            q1, q3 = q[f]
            if q1 is None:
                cols[f] = F.col(f).cast("double")
            else:
                iqr = q3 - q1
                cols[f] = clipped(f, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
        return cut_lineage(standardize(feats, cols, ["customer_id"]))

    return wh.memo(f"scaled_customer_features:{run_date(wh, as_of)}", build)
