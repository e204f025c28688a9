"""RFM segmentation: recency, frequency and monetary value per customer, quintile scores, segments.

Scores need a rank over all customers and quantiles of recency; both come from the distributed
operators in :mod:`salesmart.operators.ranking`, never from a window without partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import exact_quantiles, global_rank
from ..operators.scalar import with_totals
from ..plans.warehouse import run_date, warehouse


def rfm_base_exact(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per customer base values from positive sales lines, with the exact decimal monetary sum kept."""
    wh = warehouse(spark, source, as_of)
    day = run_date(wh, as_of)
    c = wh.dim_customer.where(F.col("is_current")).select("customer_key", "customer_id", "customer_name", "email")
    d = wh.dim_date.select(F.col("date_key").alias("order_date_key"), "full_date")
    lines = wh.fact_sales.where(F.col("sales_amount") > 0).join(c, "customer_key").join(d, "order_date_key")
    agg = lines.groupBy("customer_id", "customer_name", "email").agg(
        F.count_distinct("order_id").alias("frequency"), F.sum("sales_amount").alias("monetary_exact"),
        F.avg("sales_amount").cast("double").alias("avg_order_value"),
        F.min("full_date").alias("first_order_date"), F.max("full_date").alias("last_order_date"))
    return agg.select(
        "customer_id", "customer_name", "email", "frequency", F.col("monetary_exact").cast("double").alias("monetary"),
        "avg_order_value", "first_order_date", "last_order_date",
        F.datediff(F.lit(day), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.datediff("last_order_date", "first_order_date").cast("int").alias("customer_lifetime_days"),
        "monetary_exact")


def rfm_base(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Recency, frequency and monetary base values per customer as of a date (default 2025-01-01)."""
    return rfm_base_exact(spark, source, as_of).drop("monetary_exact")


def _rank_score(rank: Column, n: Column) -> Column:
    """Quintile of a rank 1..n: max(1, ceil((rank - 1) * 5 / (n - 1))), 1 when n = 1."""
    up = ((rank - 1) * 5 + (n - 2)).cast("bigint")
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.floor(up / (n - 1)))).cast("int")


def rfm_scores_of(base: DataFrame) -> DataFrame:
    """R from recency quintile edges (linear quantiles), F and M from quintiles of their ranks."""
    edges = exact_quantiles(base, "recency_days", [0.2, 0.4, 0.6, 0.8], names=["e1", "e2", "e3", "e4"])
    n = base.agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(base, ["frequency", "customer_id"], "_rf")
    ranked = global_rank(ranked, ["monetary_exact", "customer_id"], "_rm")
    x = with_totals(with_totals(ranked, edges, "left"), n)
    r = F.col("recency_days")
    r_score = (F.when(r <= F.col("e1"), 5).when(r <= F.col("e2"), 4).when(r <= F.col("e3"), 3)
               .when(r <= F.col("e4"), 2).otherwise(1)).cast("int")
    x = x.select("customer_id", "recency_days", "frequency", "monetary", r_score.alias("r_score"),
                 _rank_score(F.col("_rf"), F.col("_n")).alias("f_score"),
                 _rank_score(F.col("_rm"), F.col("_n")).alias("m_score"))
    return x.select("*", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                  F.col("m_score").cast("string")).alias("rfm_code"),
                    (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"))


def rfm_scores(spark: SparkSession, source, as_of=None) -> DataFrame:
    """R, F and M scores 1..5 per customer with the three-digit code and the total."""
    wh = warehouse(spark, source, as_of)
    return wh.memo(f"rfm_scores:{run_date(wh, as_of)}", lambda: _persist(rfm_scores_of(rfm_base_exact(spark, wh, as_of))))


def _persist(df: DataFrame) -> DataFrame:
    from ..session import cut_lineage
    return cut_lineage(df)


# Segment labels in rule order; the first rule that holds wins.
SEGMENT_CHAMPIONS = "Champions"
SEGMENT_LOYAL = "Clients fidèles"
SEGMENT_POTENTIAL = "Clients potentiels"
SEGMENT_NEW = "Nouveaux clients"
SEGMENT_AT_RISK = "Clients à risque"
SEGMENT_LOST = "Clients perdus"
SEGMENT_OTHER = "Autres segments"


def segment_of(r: Column, f: Column, m: Column) -> Column:
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), SEGMENT_CHAMPIONS)
            .when((f >= 4) & (m >= 3), SEGMENT_LOYAL)
            .when((r >= 4) & (f >= 3), SEGMENT_POTENTIAL)
            .when((r >= 4) & (f <= 2), SEGMENT_NEW)
            .when((r <= 2) & (f >= 3), SEGMENT_AT_RISK)
            .when((r <= 2) & (f <= 2) & (m <= 2), SEGMENT_LOST)
            .otherwise(SEGMENT_OTHER))


def rfm_segments(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Marketing segment of every scored customer by ordered rules on its scores."""
    s = rfm_scores(spark, source, as_of)
    return s.select("customer_id", "r_score", "f_score", "m_score",
                    segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"))


def rfm_segment_stats(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Customers, share and mean recency / frequency / monetary value per segment."""
    seg = rfm_segments(spark, source, as_of).select("customer_id", "segment")
    base = rfm_base(spark, source, as_of)
    j = seg.join(base, "customer_id")
    agg = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg("recency_days").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"), F.avg("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("total_monetary"), F.avg("avg_order_value").alias("avg_order_value"))
    total = agg.agg(F.sum("n_customers").alias("_all"))
    return (with_totals(agg, total)
            .select("segment", "n_customers", (F.col("n_customers") / F.col("_all") * 100).alias("percentage"),
                    "avg_recency", "avg_frequency", "avg_monetary", "total_monetary", "avg_order_value"))


def rfm_score_distribution(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Customers per combined RFM total score."""
    return rfm_scores(spark, source, as_of).groupBy("rfm_total").agg(F.count(F.lit(1)).alias("n_customers"))


# Marketing recommendation per segment.
SEGMENT_RECOMMENDATIONS = [
    (SEGMENT_CHAMPIONS, "Récompenser et fidéliser : offres exclusives, accès anticipé, programme ambassadeur."),
    (SEGMENT_LOYAL, "Proposer des ventes additionnelles et un programme de fidélité à paliers."),
    (SEGMENT_POTENTIAL, "Convertir en clients fidèles : recommandations personnalisées et offres d'abonnement."),
    (SEGMENT_NEW, "Réussir l'accueil : parcours de bienvenue et incitation au deuxième achat."),
    (SEGMENT_AT_RISK, "Relancer avant la perte : campagne de réactivation et remise ciblée."),
    (SEGMENT_LOST, "Tenter une reconquête à faible coût ou exclure des campagnes coûteuses."),
    (SEGMENT_OTHER, "Suivre l'évolution et tester des offres pour faire progresser le segment."),
]


def rfm_recommendations(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Each segment summary with the marketing recommendation for its segment."""
    stats = rfm_segment_stats(spark, source, as_of)
    texts = F.create_map(*[F.lit(x) for pair in SEGMENT_RECOMMENDATIONS for x in pair])
    return stats.select("segment", "n_customers", "percentage", "avg_monetary",
                        texts[F.col("segment")].alias("recommendation"))
