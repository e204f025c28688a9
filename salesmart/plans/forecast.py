"""Monthly revenue forecasts per product category, with a backtest over the last year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.scalar import with_totals
from .warehouse import warehouse

YEAR = 12


def monthly_revenue(spark: SparkSession, source, as_of=None) -> DataFrame:
    """(category, month, revenue, last) for every month from the first with sales to the last, 0 where a category has none."""
    lines = warehouse(spark, source, as_of).sales_wide.where("category is not null and full_date is not null")
    sums = lines.groupBy("category", F.trunc("full_date", "month").alias("month")).agg(F.sum("sales_amount").cast("double").alias("revenue"))
    span = sums.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    frame = with_totals(sums.select("category").distinct(), span)
    frame = frame.select("category", "last", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return frame.join(sums, ["category", "month"], "left").select("category", "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "last")


def sales_forecast(spark: SparkSession, source, horizon: int = 3, as_of=None) -> DataFrame:
    """Actual and forecast revenue of the last twelve months, and forecasts of the next ``horizon``.

    Two simple forecasts compete: the revenue of the same month a year earlier, and the mean of the last twelve
    months. Each month uses the one that has been closer so far in its category. A forecast knows only the
    months before its own; those after the last month know all months.
    """
    known = monthly_revenue(spark, source, as_of)
    # one row a month and category from here on
    past = Window.partitionBy("category").orderBy("month")
    mean = F.avg("revenue").over(past.rowsBetween(1 - YEAR, 0))
    known = known.withColumn("mean", mean).withColumn("year_ago", F.lag("revenue", YEAR).over(past))
    season_error = F.abs(F.col("revenue") - F.col("year_ago"))
    mean_error = F.when(F.col("year_ago").isNotNull(), F.abs(F.col("revenue") - F.lag("mean").over(past)))
    known = known.withColumn("season_error", season_error).withColumn("mean_error", mean_error)
    known = known.withColumn("flat", F.coalesce(F.sum("mean_error").over(past) < F.sum("season_error").over(past), F.lit(False)))

    months = known.select("category", "last").distinct().withColumn(
        "month", F.explode(F.expr(f"sequence(add_months(last, {1 - YEAR}), add_months(last, {int(horizon)}), interval 1 month)")))
    months = months.withColumn("base", F.least(F.add_months("month", -1), "last"))
    years = F.ceil(F.months_between("month", "base") / YEAR).cast("int")
    months = months.withColumn("season", F.add_months("month", -YEAR * years))

    actual = known.select("category", "month", F.col("revenue").alias("actual"))
    season = known.select("category", F.col("month").alias("season"), F.col("revenue").alias("seasonal"))
    base = known.select("category", F.col("month").alias("base"), "mean", "flat")
    out = months.join(actual, ["category", "month"], "left").join(season, ["category", "season"], "left").join(base, ["category", "base"], "left")
    return out.select(
        "category", "month", F.when(F.col("month") <= F.col("last"), F.coalesce("actual", F.lit(0.0))).alias("actual_revenue"),
        F.coalesce(F.when(~F.col("flat"), F.col("seasonal")), F.col("mean"), F.lit(0.0)).alias("forecast_revenue"))
