"""Rule-based reporting: the business context, insights, recommendations, data story and JSON report.

Every rule reads small aggregates (one KPI row, top-k lists, per-segment and per-month rows) and is a
one-row DataFrame expression; nothing is computed on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.scalar import with_totals
from ..operators.topk import top_k
from ..session import cut_lineage, new_run_dir
from ..sources.sinks import write_report
from . import analytics as A
from .warehouse import warehouse


def _money(c: Column) -> Column:
    return F.format_number(c, 2)


def _context(spark: SparkSession, source, as_of=None) -> dict[str, DataFrame]:
    wh = warehouse(spark, source, as_of)
    return wh.memo("report_context", lambda: {
        "kpis": A.kpis(spark, wh),
        "monthly_trend": A.monthly_trend(spark, wh),
        "top_products": A.top_products(spark, wh, 10),
        "top_customers": A.top_customers(spark, wh, 10),
        "segments": A.segment_performance(spark, wh),
        "stock_alerts": A.stock_alerts(spark, wh),
        "regions": A.region_performance(spark, wh, 10),
    })


def business_context(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The seven result sets the report is built from, one JSON row per result row."""
    ctx = _context(spark, source, as_of)
    out = None
    for name, df in ctx.items():
        part = df.select(F.lit(name).alias("result_set"), F.to_json(F.struct(*df.columns)).alias("payload"))
        out = part if out is None else out.unionByName(part)
    return out


def _trend(ctx: dict[str, DataFrame]) -> DataFrame:
    """One row when there are two or more months: last and previous month revenue and the change in %."""
    last2 = top_k(ctx["monthly_trend"], [F.col("year_number").desc(), F.col("month_number").desc()], 2)
    t = last2.agg(F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col("rank") == 1, F.col("revenue"))).alias("_last"),
                  F.max(F.when(F.col("rank") == 2, F.col("revenue"))).alias("_prev"))
    delta = F.when(F.col("_prev") != 0, (F.col("_last") - F.col("_prev")) / F.col("_prev") * 100).otherwise(F.lit(0.0))
    return t.where(F.col("_n") >= 2).select("_last", "_prev", delta.alias("delta"))


def _top_segment(ctx: dict[str, DataFrame]) -> DataFrame:
    return top_k(ctx["segments"], [F.col("revenue").desc(), F.col("segment").asc()], 1)


def _alerts(ctx: dict[str, DataFrame]) -> DataFrame:
    return ctx["stock_alerts"].agg(F.count(F.lit(1)).alias("n"),
                                   F.max(F.when(F.col("rank") == 1, F.col("product_name"))).alias("first")).where(F.col("n") > 0)


def _numbered(df: DataFrame) -> DataFrame:
    # at most a handful of rule rows: a single ordered window is bounded
    return df.withColumn("position", F.row_number().over(Window.orderBy("_order")).cast("int")).drop("_order")


def insights(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Up to six insights: KPIs, monthly trend, product concentration, leading segment, stock alert, best region."""
    ctx = _context(spark, source, as_of)
    k = ctx["kpis"]
    kpi = k.select(F.lit(1).alias("_order"), F.lit("kpi").alias("insight_type"), F.lit("chiffre_affaires").alias("subject"),
                   F.col("revenue").alias("metric"), F.lit("high").alias("impact"),
                   F.format_string("Chiffre d'affaires de %s pour %s commandes et %s clients, marge de %s %%.",
                                   _money(F.col("revenue")), F.col("total_orders"), F.col("total_customers"),
                                   F.col("margin_pct")).alias("description"))
    tr = _trend(ctx)
    trend = tr.select(F.lit(2).alias("_order"), F.lit("trend").alias("insight_type"),
                      F.when(F.col("delta") > 0, "hausse").otherwise("baisse").alias("subject"),
                      F.col("delta").alias("metric"),
                      F.when(F.abs(F.col("delta")) > 10, "high").otherwise("medium").alias("impact"),
                      F.format_string("Le chiffre d'affaires du dernier mois varie de %s %% par rapport au mois précédent.",
                                      F.format_number(F.col("delta"), 1)).alias("description"))
    tp = ctx["top_products"].agg(F.count(F.lit(1)).alias("_n"), F.sum(F.when(F.col("rank") <= 3, F.col("revenue"))).alias("_top3"),
                                 F.max(F.when(F.col("rank") == 1, F.col("product_name"))).alias("_first"))
    tp = with_totals(tp, k.select("revenue")).where(F.col("_n") > 0)
    share = F.when(F.col("revenue") != 0, F.col("_top3") / F.col("revenue") * 100).otherwise(F.lit(0.0))
    product = tp.select(F.lit(3).alias("_order"), F.lit("product").alias("insight_type"), F.col("_first").alias("subject"),
                        share.alias("metric"), F.lit("medium").alias("impact"),
                        F.format_string("Les trois premiers produits réalisent %s %% du chiffre d'affaires ; en tête : %s.",
                                        F.format_number(share, 1), F.coalesce(F.col("_first"), F.lit("?"))).alias("description"))
    seg = _top_segment(ctx).select(F.lit(4).alias("_order"), F.lit("segment").alias("insight_type"),
                                   F.col("segment").alias("subject"), F.col("revenue").alias("metric"), F.lit("medium").alias("impact"),
                                   F.format_string("Le segment %s est le premier avec %s de chiffre d'affaires.",
                                                   F.col("segment"), _money(F.col("revenue"))).alias("description"))
    al = _alerts(ctx).select(F.lit(5).alias("_order"), F.lit("alert").alias("insight_type"), F.col("first").alias("subject"),
                             F.col("n").cast("double").alias("metric"), F.lit("high").alias("impact"),
                             F.format_string("%s produit(s) sous le seuil de stock, dont %s.", F.col("n"),
                                             F.coalesce(F.col("first"), F.lit("?"))).alias("description"))
    geo = ctx["regions"].where(F.col("rank") == 1).select(
        F.lit(6).alias("_order"), F.lit("geo").alias("insight_type"), F.col("region").alias("subject"),
        F.col("revenue").alias("metric"), F.lit("medium").alias("impact"),
        F.format_string("La région %s génère le plus de chiffre d'affaires (%s).", F.col("region"),
                        _money(F.col("revenue"))).alias("description"))
    rows = kpi.unionByName(trend).unionByName(product).unionByName(seg).unionByName(al).unionByName(geo)
    rows = rows.withColumn("metric", F.col("metric").cast("double"))
    return _numbered(rows).select("position", "insight_type", "subject", "metric", "impact", "description")


def recommendations(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Rule-based recommendations: low margin, falling revenue, stock alerts, segment concentration, basket growth."""
    ctx = _context(spark, source, as_of)
    k = ctx["kpis"]

    def rec(order: int, domain: str, priority: str, df: DataFrame, metric: Column, text: str, impact: str) -> DataFrame:
        return df.select(F.lit(order).alias("_order"), F.lit(domain).alias("domain"), F.lit(priority).alias("priority"),
                         metric.cast("double").alias("metric"), F.lit(text).alias("recommendation"),
                         F.lit(impact).alias("expected_impact"))

    margin = rec(1, "Rentabilite", "haute", k.where(F.col("margin_pct") < 15), F.col("margin_pct"),
                 "Revoir les remises et les prix des produits à faible marge.", "Amélioration de la marge de 2 à 5 points.")
    growth = rec(2, "Croissance", "haute", _trend(ctx).where(F.col("delta") < -5), F.col("delta"),
                 "Lancer une campagne de relance commerciale sur les clients actifs.", "Retour à la croissance mensuelle.")
    stock = rec(3, "Supply Chain", "haute", _alerts(ctx), F.col("n"),
                "Réapprovisionner en priorité les produits sous le seuil d'alerte.", "Moins de ruptures et de ventes perdues.")
    seg = with_totals(_top_segment(ctx).select(F.col("revenue").alias("_seg")), k.select("revenue"))
    share = F.col("_seg") / F.col("revenue") * 100
    div = rec(4, "Diversification", "moyenne", seg.where((F.col("revenue") > 0) & (share > 50)), share,
              "Développer les segments secondaires pour réduire la dépendance au segment principal.",
              "Chiffre d'affaires mieux réparti entre segments.")
    cross = rec(5, "Cross-selling", "moyenne", k.where(F.col("avg_line_amount") > 0), F.col("avg_line_amount"),
                "Proposer des produits complémentaires pour augmenter le panier moyen.", "Hausse du montant moyen par ligne.")
    rows = margin.unionByName(growth).unionByName(stock).unionByName(div).unionByName(cross)
    return _numbered(rows).select("position", "domain", "priority", "metric", "recommendation", "expected_impact")


def story(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The data story as ordered text sections, ending with a conclusion chosen by the margin."""
    ctx = _context(spark, source, as_of)
    k = ctx["kpis"]
    sections = [
        k.select(F.lit(1).alias("_order"), F.lit("contexte").alias("section"),
                 F.lit("Analyse des ventes de l'entrepôt : indicateurs clés, tendance, produits, segments et stocks.").alias("text")),
        k.select(F.lit(2).alias("_order"), F.lit("kpis").alias("section"),
                 F.format_string("%s commandes pour un chiffre d'affaires de %s et un bénéfice de %s (marge %s %%).",
                                 F.col("total_orders"), _money(F.col("revenue")), _money(F.col("profit")),
                                 F.col("margin_pct")).alias("text")),
        _trend(ctx).select(F.lit(3).alias("_order"), F.lit("tendance").alias("section"),
                           F.format_string("Le dernier mois atteint %s, soit %s %% par rapport au mois précédent.",
                                           _money(F.col("_last")), F.format_number(F.col("delta"), 1)).alias("text")),
        ctx["top_products"].where(F.col("rank") == 1).select(
            F.lit(4).alias("_order"), F.lit("produits").alias("section"),
            F.format_string("Le produit phare est %s (%s).", F.coalesce(F.col("product_name"), F.lit("?")),
                            _money(F.col("revenue"))).alias("text")),
        _top_segment(ctx).select(F.lit(5).alias("_order"), F.lit("segments").alias("section"),
                                 F.format_string("Le segment %s domine avec %s.", F.col("segment"),
                                                 _money(F.col("revenue"))).alias("text")),
        _alerts(ctx).select(F.lit(6).alias("_order"), F.lit("stocks").alias("section"),
                            F.format_string("%s produit(s) demandent un réapprovisionnement.", F.col("n")).alias("text")),
        k.select(F.lit(7).alias("_order"), F.lit("conclusion").alias("section"),
                 F.when(F.col("margin_pct") > 20, F.lit("La rentabilité est solide : priorité à la croissance du volume."))
                 .otherwise(F.lit("La rentabilité est à surveiller : priorité à la marge.")).alias("text")),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return _numbered(out).select("position", "section", "text")


def report(spark: SparkSession, source, run_ts: dt.datetime | None = None, as_of=None, folder: str | None = None) -> DataFrame:
    """Publish KPIs, insights, recommendations and story as one JSON file named by run time, and return it.

    Without a ``folder`` the file goes to a new one in the shared work folder.
    """
    ts = run_ts or dt.datetime.now().replace(microsecond=0)
    k = _context(spark, source, as_of)["kpis"].select(F.struct("*").alias("kpis"))
    ins = insights(spark, source, as_of).agg(F.array_sort(F.collect_list(F.struct("*"))).alias("insights"))
    rec = recommendations(spark, source, as_of).agg(F.array_sort(F.collect_list(F.struct("*"))).alias("recommendations"))
    st = story(spark, source, as_of).agg(F.array_sort(F.collect_list(F.struct("*"))).alias("story"))
    doc = with_totals(with_totals(with_totals(k, ins), rec), st)
    doc = cut_lineage(doc.select(F.lit(ts).cast("timestamp_ntz").alias("run_ts"),
                                 F.lit(f"report_{ts:%Y%m%d_%H%M%S}.json").alias("file_name"),
                                 F.to_json(F.struct("kpis", "insights", "recommendations", "story")).alias("document")))
    write_report(doc, folder or new_run_dir(spark, "reports"))
    return doc
