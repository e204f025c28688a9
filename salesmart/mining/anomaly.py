"""Transaction anomaly detection with a distributed isolation forest, and the anomaly reports.

Forest building and scoring are split the way Spark can scale them:

1. sampling — each (point, tree) pair gets a seeded uniform hash; only pairs under a rate that leaves a
   comfortable margin above ``psi`` candidates per tree survive (filtered before any shuffle), and each
   tree keeps its ``psi`` smallest hashes. The sample depends only on the point's key and the seed.
2. growing — ``groupBy(tree).applyInPandas`` grows one tree per group from at most ``psi`` rows.
3. scoring — the forest is at most ``trees x (2 psi - 1)`` nodes, a size fixed by the parameters, so it is
   shipped to every task and ``mapInPandas`` walks all trees for each Arrow batch of points.
4. the threshold is the exact 5 % quantile of the scores, from the distributed quantile operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import exact_quantiles, global_rank
from ..operators.scalar import with_totals
from ..operators.topk import top_k
from ..plans.warehouse import as_date, warehouse
from ..session import cut_lineage
from .features import clipped, feature_quantiles

TRANSACTION_FEATURES = ["total_amount", "nb_lines", "total_quantity", "avg_unit_price", "order_hour",
                        "amount_per_line", "quantity_per_line", "weekday", "day_of_month", "month"]
Z_TX = [f"z_{f}" for f in TRANSACTION_FEATURES]
EULER_GAMMA = 0.5772156649015329


def transaction_features_base(spark: SparkSession, source, order_hour: int = 12, as_of=None) -> DataFrame:
    """One row per (order, distinct positive line amount): lines merged, quantity, mean unit price, context."""
    wh = warehouse(spark, source, as_of)
    c = wh.dim_customer.where(F.col("is_current")).select("customer_key", "customer_id", "customer_name")
    g = wh.dim_geography.select("geography_key", "country", "city")
    d = wh.dim_date.select(F.col("date_key").alias("order_date_key"), F.col("full_date").alias("order_date"))
    lines = wh.fact_sales.where(F.col("sales_amount") > 0).join(c, "customer_key").join(g, "geography_key").join(d, "order_date_key")
    agg = lines.groupBy("order_id", "sales_amount").agg(
        F.max("customer_id").alias("customer_id"), F.max("customer_name").alias("customer_name"),
        F.max("country").alias("country"), F.max("city").alias("city"), F.max("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("nb_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.avg("unit_price_amount").cast("double"), F.lit(0.0)).alias("avg_unit_price"))
    return agg.select("order_id", "sales_amount", "customer_id", "customer_name", "country", "city", "order_date",
                      "nb_lines", "total_quantity", "avg_unit_price", F.lit(int(order_hour)).alias("order_hour"))


def _raw_transaction_features(base: DataFrame) -> DataFrame:
    amt = F.col("sales_amount").cast("double")
    return base.select(
        "order_id", "sales_amount", amt.alias("total_amount"), F.col("nb_lines").cast("double").alias("nb_lines"),
        F.col("total_quantity").cast("double").alias("total_quantity"), "avg_unit_price",
        F.col("order_hour").cast("double").alias("order_hour"), (amt / F.col("nb_lines")).alias("amount_per_line"),
        (F.col("total_quantity") / F.col("nb_lines")).alias("quantity_per_line"),
        F.weekday("order_date").cast("double").alias("weekday"), F.dayofmonth("order_date").cast("double").alias("day_of_month"),
        F.month("order_date").cast("double").alias("month"))


def transaction_features(spark: SparkSession, source, order_hour: int = 12, as_of=None) -> DataFrame:
    """Ten transaction features clipped to their 1 %..99 % quantiles, NULLs filled with the mean, standardised."""
    wh = warehouse(spark, source, as_of)

    def build() -> DataFrame:
        raw = cut_lineage(_raw_transaction_features(transaction_features_base(spark, wh, order_hour, as_of)))
        q = feature_quantiles(raw, TRANSACTION_FEATURES, [0.01, 0.99])
        clip = raw.select("order_id", "sales_amount", *[clipped(f, *q[f]).alias(f) for f in TRANSACTION_FEATURES])
        means = clip.agg(*[F.avg(f).alias(f) for f in TRANSACTION_FEATURES]).first()
        filled = clip.select("order_id", "sales_amount", *[
            (F.coalesce(F.col(f), F.lit(float(means[f]))) if means[f] is not None else F.col(f)).alias(f)
            for f in TRANSACTION_FEATURES])
        stats = filled.agg(*[F.avg(f).alias(f"m_{f}") for f in TRANSACTION_FEATURES],
                           *[F.stddev_pop(f).alias(f"s_{f}") for f in TRANSACTION_FEATURES]).first()
        zs = []
        for f in TRANSACTION_FEATURES:
            m, s = stats[f"m_{f}"], stats[f"s_{f}"]
            z = F.lit(0.0) if (m is None or not s) else (F.col(f) - F.lit(float(m))) / F.lit(float(s))
            zs.append(z.alias(f"z_{f}"))
        return cut_lineage(filled.select("order_id", "sales_amount", *zs))

    return wh.memo(f"transaction_features:{order_hour}:{as_date(as_of)}", build)


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long, depth int"


def _grow(seed: int, max_depth: int, features: list[str]):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("_u")
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = []
        stack = [(0, np.arange(len(x)), 0)]
        next_id = 1
        while stack:
            node, idx, depth = stack.pop()
            sub = x[idx]
            feat, thr, left, right = -1, 0.0, -1, -1
            if depth < max_depth and len(idx) > 1:
                lo, hi = sub.min(axis=0), sub.max(axis=0)
                candidates = np.flatnonzero(hi > lo)
                if len(candidates):
                    feat = int(rng.choice(candidates))
                    thr = float(rng.uniform(lo[feat], hi[feat]))
                    go_left = sub[:, feat] <= thr
                    left, right = next_id, next_id + 1
                    next_id += 2
                    stack.append((left, idx[go_left], depth + 1))
                    stack.append((right, idx[~go_left], depth + 1))
            rows.append((tree, node, feat, thr, left, right, len(idx), depth))
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])

    return grow


def _scorer(nodes: pd.DataFrame, psi: int, key: list[str], features: list[str]):
    """mapInPandas function: the score of each point from its mean depth in all trees.

    The right child of a node is the one numbered after the left. A leaf is its own left child and lets every value
    go there, so all points take as many steps as the tree is deep, without a look at which have arrived.
    """
    forest = []
    for t, g in nodes.groupby("tree"):
        g = g.sort_values("node")
        leaf = (g["feature"] < 0).to_numpy()
        feat = np.where(leaf, 0, g["feature"]).astype(np.intp)
        thr = np.where(leaf, np.inf, g["threshold"])
        left = np.where(leaf, g["node"], g["left"]).astype(np.intp)
        leaf_len = g["depth"].to_numpy() + average_path_length(g["size"].to_numpy())
        forest.append((feat, thr, left, leaf_len, int(g["depth"].max())))
    c_psi = float(average_path_length(np.array([psi]))[0]) or 1.0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            x = np.where(np.isnan(x), np.inf, x).ravel()  # a missing value goes right
            first = np.arange(len(pdf)) * len(features)
            total = np.zeros(len(pdf))
            for feat, thr, left, leaf_len, depth in forest:
                node = np.zeros(len(pdf), np.intp)
                for _ in range(depth):
                    node = left.take(node) + (x.take(first + feat.take(node)) > thr.take(node))
                total += leaf_len.take(node)
            mean_h = total / max(len(forest), 1)
            raw = -np.power(2.0, -mean_h / c_psi)
            out = pdf[key].copy()
            out["raw_score"] = raw
            yield out

    return score


def isolation_forest_scores(points: DataFrame, key: list[str], features: list[str], trees: int = 100,
                            max_samples: int = 256, contamination: float = 0.05, seed: int = 42) -> DataFrame:
    """Isolation-forest anomaly score of every point; ``is_anomaly`` flags the ``contamination`` share."""
    points = cut_lineage(points)
    n = points.count()
    psi = int(min(max_samples, n))
    if psi < 1:
        return points.select(*key, F.lit(None).cast("double").alias("anomaly_score"), F.lit(None).cast("boolean").alias("is_anomaly"))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    # Each (point, tree) pair gets a seeded uniform u; a tree's sample is its psi smallest u. Only pairs under
    # a rate leaving a wide margin above psi are kept (filtered before any shuffle); should a tree still
    # fall short, the rate doubles, so a tree's ranking window never holds more than a few psi rows.
    rate = min(1.0, (psi + 10 * math.sqrt(psi) + 20) / n)
    u = (F.pmod(F.xxhash64(*key, F.col("tree"), F.lit(int(seed))), F.lit(1 << 30)).cast("double") / float(1 << 30))
    pairs = points.select(*key, *features, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).withColumn("_u", u)
    while True:
        cand = pairs.where(F.col("_u") < F.lit(rate)) if rate < 1.0 else pairs
        counts = cand.groupBy("tree").count().agg(F.count(F.lit(1)).alias("t"), F.min("count").alias("m")).first()
        if rate >= 1.0 or (counts["t"] == trees and counts["m"] >= psi):
            break
        rate = min(1.0, rate * 2)
    w = Window.partitionBy("tree").orderBy("_u", *key)
    sample = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r")
    nodes = (sample.select("tree", "_u", *features).groupBy("tree")
             .applyInPandas(_grow(seed, max_depth, features), NODE_SCHEMA)).toPandas()
    schema = T.StructType([points.schema[k] for k in key] + [T.StructField("raw_score", T.DoubleType())])
    scored = cut_lineage(points.mapInPandas(_scorer(nodes, psi, key, features), schema))
    offset = exact_quantiles(scored, "raw_score", [contamination], names=["_offset"]).select("_offset")
    j = with_totals(scored, offset)
    score = F.col("raw_score") - F.col("_offset")
    return j.select(*key, score.alias("anomaly_score"), (score < 0).alias("is_anomaly"))


def isolation_forest(spark: SparkSession, source, trees: int = 100, contamination: float = 0.05, seed: int = 42,
                     order_hour: int = 12, as_of=None) -> DataFrame:
    """Every transaction scored by a 100-tree isolation forest; the most isolated 5 % are flagged."""
    wh = warehouse(spark, source, as_of)

    def build() -> DataFrame:
        pts = transaction_features(spark, wh, order_hour, as_of)
        scores = isolation_forest_scores(pts, ["order_id", "sales_amount"], Z_TX, trees, 256, contamination, seed)
        return cut_lineage(scores)

    return wh.memo(f"isolation_forest:{trees}:{contamination}:{seed}:{order_hour}:{as_date(as_of)}", build)


def _scored_base(spark, source, as_of=None) -> DataFrame:
    flags = isolation_forest(spark, source, as_of=as_of)
    base = transaction_features_base(spark, source, as_of=as_of)
    return flags.join(base, ["order_id", "sales_amount"])


def anomaly_stats(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Transactions, anomalies, rate and mean/median amount of anomalous and normal transactions."""
    s = isolation_forest(spark, source, as_of=as_of)
    amt = F.col("sales_amount").cast("double")
    agg = s.agg(F.count(F.lit(1)).alias("total_transactions"), F.count_if("is_anomaly").alias("anomalies"),
                F.avg(F.when(F.col("is_anomaly"), amt)).alias("anomaly_mean_amount"),
                F.avg(F.when(~F.col("is_anomaly"), amt)).alias("normal_mean_amount"))
    med = exact_quantiles(s.select("is_anomaly", amt.alias("v")), "v", [0.5], by=["is_anomaly"], names=["m"])
    meds = med.agg(F.max(F.when(F.col("is_anomaly"), F.col("m"))).alias("anomaly_median_amount"),
                   F.max(F.when(~F.col("is_anomaly"), F.col("m"))).alias("normal_median_amount"))
    j = with_totals(agg, meds, "left")
    return j.select("total_transactions", "anomalies",
                    F.when(F.col("total_transactions") > 0, F.col("anomalies") / F.col("total_transactions") * 100).alias("anomaly_rate"),
                    "anomaly_mean_amount", "anomaly_median_amount", "normal_mean_amount", "normal_median_amount")


# Anomaly type labels.
TYPE_HIGH_AMOUNT = "Montants élevés"
TYPE_HIGH_QUANTITY = "Quantités élevées"
TYPE_UNUSUAL_HOUR = "Heures inhabituelles"


def anomaly_types(spark: SparkSession, source, order_hour: int = 12, as_of=None) -> DataFrame:
    """Flagged transactions typed as high amount, high quantity or unusual hour (a row may count in several)."""
    flags = isolation_forest(spark, source, order_hour=order_hour, as_of=as_of)
    base = transaction_features_base(spark, source, order_hour, as_of)
    s = flags.join(base, ["order_id", "sales_amount"])
    normal = s.where(~F.col("is_anomaly")).select(F.col("sales_amount").cast("double").alias("a"),
                                                   F.col("total_quantity").cast("double").alias("q"))
    long = normal.select(F.explode(F.array(F.struct(F.lit("a").alias("f"), F.col("a").alias("v")),
                                           F.struct(F.lit("q").alias("f"), F.col("q").alias("v")))).alias("p")).select("p.*")
    p95 = exact_quantiles(long, "v", [0.95], by=["f"], names=["p"]).agg(
        F.max(F.when(F.col("f") == "a", F.col("p"))).alias("p_amount"), F.max(F.when(F.col("f") == "q", F.col("p"))).alias("p_qty"))
    an = with_totals(s.where(F.col("is_anomaly")), p95, "left")
    amt, qty, hour = F.col("sales_amount").cast("double"), F.col("total_quantity").cast("double"), F.col("order_hour")
    hi_a, hi_q, odd_h = amt > F.col("p_amount"), qty > F.col("p_qty"), (hour < 6) | (hour > 22)
    agg = an.agg(F.count_if(hi_a).alias("n_a"), F.avg(F.when(hi_a, amt)).alias("m_a"), F.max("p_amount").alias("t_a"),
                 F.count_if(hi_q).alias("n_q"), F.avg(F.when(hi_q, qty)).alias("m_q"), F.max("p_qty").alias("t_q"),
                 F.count_if(odd_h).alias("n_h"), F.avg(F.when(odd_h, hour.cast("double"))).alias("m_h"))
    rows = F.array(
        F.struct(F.lit(TYPE_HIGH_AMOUNT).alias("anomaly_type"), F.col("n_a").alias("n_anomalies"), F.col("t_a").alias("threshold"), F.col("m_a").alias("mean_value")),
        F.struct(F.lit(TYPE_HIGH_QUANTITY).alias("anomaly_type"), F.col("n_q").alias("n_anomalies"), F.col("t_q").alias("threshold"), F.col("m_q").alias("mean_value")),
        F.struct(F.lit(TYPE_UNUSUAL_HOUR).alias("anomaly_type"), F.col("n_h").alias("n_anomalies"), F.lit(None).cast("double").alias("threshold"), F.col("m_h").alias("mean_value")))
    return (agg.select(F.explode(rows).alias("r")).select("r.*")
            .select("anomaly_type", F.col("n_anomalies").cast("bigint"), "threshold", "mean_value")
            .where(F.col("n_anomalies") > 0))


def anomaly_country_rate(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Anomaly rate per country, countries above 10 % only."""
    s = _scored_base(spark, source, as_of).where(F.col("country").isNotNull())
    agg = s.groupBy("country").agg(F.count(F.lit(1)).alias("transactions"), F.count_if("is_anomaly").alias("anomalies"))
    return (agg.select("country", "transactions", "anomalies", (F.col("anomalies") / F.col("transactions") * 100).alias("anomaly_rate"))
            .where(F.col("anomaly_rate") > 10))


def anomaly_rankings(spark: SparkSession, source, k: int = 10, as_of=None) -> DataFrame:
    """Daily anomaly rate, and the k customers and k countries with most anomalies."""
    s = _scored_base(spark, source, as_of)

    def counts(col: str) -> DataFrame:
        return (s.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("item"))
                .agg(F.count(F.lit(1)).alias("transactions"), F.count_if("is_anomaly").alias("anomalies"))
                .withColumn("rate", F.col("anomalies") / F.col("transactions") * 100))

    daily = global_rank(counts("order_date"), ["item"], "rank").select(F.lit("daily").alias("list"), F.col("rank").cast("int"), "item", "transactions", "anomalies", "rate")
    out = daily
    for name, col in (("top_customers", "customer_name"), ("top_countries", "country")):
        c = counts(col).where(F.col("anomalies") > 0)
        ranked = top_k(c, [F.col("anomalies").desc(), F.col("item").asc()], k)
        out = out.unionByName(ranked.select(F.lit(name).alias("list"), "rank", "item", "transactions", "anomalies", "rate"))
    return out


def anomaly_amount_types(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Flagged transactions typed by amount against the normal mean: high (> 3x), low (< 0.1x), other."""
    s = isolation_forest(spark, source, as_of=as_of)
    amt = F.col("sales_amount").cast("double")
    m = s.agg(F.avg(F.when(~F.col("is_anomaly"), amt)).alias("_m"), F.count_if("is_anomaly").alias("_all"))
    an = with_totals(s.where(F.col("is_anomaly")), m)
    t = F.when(amt > 3 * F.col("_m"), "high").when((amt > 0) & (amt < 0.1 * F.col("_m")), "low").otherwise("other")
    return (an.groupBy(t.alias("amount_type")).agg(F.count(F.lit(1)).alias("n_anomalies"), F.max("_all").alias("_all"))
            .select("amount_type", "n_anomalies", (F.col("n_anomalies") / F.col("_all") * 100).alias("share")))


def flagged_transactions(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The flagged transactions alone (the anomalies file of a mining run)."""
    return isolation_forest(spark, source, as_of=as_of).where(F.col("is_anomaly"))


def strongest_anomalies(spark: SparkSession, source, k: int = 30, as_of=None) -> DataFrame:
    """The k flagged transactions with the lowest anomaly score."""
    s = isolation_forest(spark, source, as_of=as_of).where(F.col("is_anomaly"))
    return top_k(s, [F.col("anomaly_score").asc(), F.col("order_id").asc(), F.col("sales_amount").asc()], k)
