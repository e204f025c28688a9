import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.mining import anomaly, eda, rfm


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(3)
    normal = rng.normal(0, 1, (1000, 3))
    far = rng.normal(0, 1, (10, 3)) + 12
    x = np.vstack([normal, far])
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf.insert(0, "order_id", [f"O{i:05d}" for i in range(len(pdf))])
    pdf.insert(1, "sales_amount", [float(i) for i in range(len(pdf))])
    df = spark.createDataFrame(pdf).withColumn("sales_amount", F.col("sales_amount").cast("decimal(14,4)"))
    s = anomaly.isolation_forest_scores(df, ["order_id", "sales_amount"], ["a", "b", "c"], trees=100, seed=5)
    out = s.toPandas()
    assert 0.04 <= out.is_anomaly.mean() <= 0.06
    planted = out[out.order_id >= "O01000"]
    assert planted.is_anomaly.all()
    again = anomaly.isolation_forest_scores(df.repartition(5), ["order_id", "sales_amount"], ["a", "b", "c"], trees=100, seed=5).toPandas()
    m = out.merge(again, on=["order_id", "sales_amount"])
    assert np.allclose(m.anomaly_score_x, m.anomaly_score_y)


def test_path_length_correction():
    assert anomaly.average_path_length(np.array([1, 2, 256])).tolist()[:2] == [0.0, 1.0]
    assert anomaly.average_path_length(np.array([256]))[0] == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_rank_score_small_n(spark):
    for n in (1, 2, 5, 6, 11, 12):
        df = spark.range(1, n + 1).select(F.col("id").alias("r"), F.lit(n).alias("n"))
        got = [row[0] for row in df.select(rfm._rank_score(F.col("r"), F.col("n"))).orderBy("r").collect()]
        expected = [1] if n == 1 else [max(1, int(np.ceil((r - 1) * 5 / (n - 1)))) for r in range(1, n + 1)]
        assert got == expected


def test_histogram_and_boxplot_match_numpy(spark, data_root):
    src = f"{data_root}/sf0.001"
    base = eda.eda_orders_base(spark, src).where("sales_amount is not null").toPandas()
    v = base.sales_amount.astype(float).to_numpy()
    h = eda.sales_histogram(spark, src, bins=50).orderBy("bin").toPandas()
    counts, _ = np.histogram(v, bins=50, range=(v.min(), v.max()))
    assert h["count"].sum() == len(v)
    assert (np.abs(h["count"].to_numpy() - counts) <= 2).all()
    b = eda.sales_boxplot(spark, src).where("series = 'line_amount'").first()
    assert b.median == pytest.approx(np.median(v)) and b.q1 == pytest.approx(np.quantile(v, 0.25))


def test_forest_scores_are_those_of_a_walk_from_node_to_node():
    rng = np.random.default_rng(1)
    sample = pd.DataFrame(rng.normal(size=(64, 2)).round(1), columns=["a", "b"]).assign(_u=rng.random(64))
    nodes = pd.concat([anomaly._grow(3, 6, ["a", "b"])(sample.assign(tree=t)) for t in range(4)])
    points = pd.DataFrame({"id": range(40), "a": rng.normal(size=40).round(1), "b": [np.nan, np.inf, -np.inf, 0.0] * 10})
    got = next(anomaly._scorer(nodes, 64, ["id"], ["a", "b"])(iter([points])))

    def depth(tree: pd.DataFrame, point: np.ndarray) -> float:
        at = tree.loc[0]
        while at.feature >= 0:
            at = tree.loc[at.left if point[int(at.feature)] <= at.threshold else at.right]
        return at.depth + anomaly.average_path_length(np.array([at["size"]]))[0]

    trees = [tree.set_index("node") for _, tree in nodes.groupby("tree")]
    mean = np.array([np.mean([depth(tree, point) for tree in trees]) for point in points[["a", "b"]].to_numpy()])
    assert np.allclose(got["raw_score"], -(2 ** (-mean / anomaly.average_path_length(np.array([64]))[0])))
