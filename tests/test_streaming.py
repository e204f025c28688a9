import tempfile

from pyspark.sql import functions as F

from salesmart.plans.clean import clean_order_lines
from salesmart.sources.tables import SCHEMAS, read_table
from salesmart.streaming import jobs


def split_files(df, folder, parts, seed):
    g = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(parts))
    df.withColumn("_g", g).repartition(parts, "_g").drop("_g").write.parquet(folder)


def test_order_lines_stream_matches_batch_for_any_split(spark, data_root):
    src = f"{data_root}/sf0.001"
    snaps = read_table(spark, src, "order_line_snapshots")
    expected = clean_order_lines(snaps)
    for parts, per_batch in ((1, 1), (4, 1), (4, 3)):
        d = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
        split_files(snaps, f"{d}/in", parts, parts + per_batch)
        got = jobs.order_lines_table(spark, f"{d}/in", f"{d}/state", per_batch)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_latest_status_stream_survives_replay(spark, data_root):
    src = f"{data_root}/sf0.001"
    hist = read_table(spark, src, "status_history")
    d = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    split_files(hist, f"{d}/in", 3, 11)
    first = jobs.latest_status_table(spark, f"{d}/in", f"{d}/state")
    snap = sorted(tuple(r) for r in first.collect())
    # a new query over the same state and input: nothing new to apply, nothing doubled
    again = sorted(tuple(r) for r in jobs.latest_status_table(spark, f"{d}/in", f"{d}/state").collect())
    assert snap == again
    # replaying every batch into the same table changes nothing
    jobs.latest_status_table(spark, f"{d}/in", f"{d}/state-replay")
    sink = jobs.KeyedMergeSink(f"{d}/state-replay/table", "order_id", jobs.STATUS_ORDER)
    sink(hist.where("order_id is not null"), 0)
    replay = sink.read(spark, hist.schema).select("order_id", "status", "status_date", F.col("id").alias("history_id"), "updated_by")
    assert sorted(tuple(r) for r in replay.collect()) == snap
    batch = jobs.stream_latest_status(spark, src)
    assert sorted(tuple(r) for r in batch.collect()) == snap
    assert first.count() == hist.where("order_id is not null").select("order_id").distinct().count()


def test_reader_holding_an_old_version_keeps_working(spark, data_root):
    hist = read_table(spark, f"{data_root}/sf0.001", "status_history").where("order_id is not null")
    d = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    sink = jobs.KeyedMergeSink(f"{d}/table", "order_id", jobs.STATUS_ORDER, buckets=8)
    sink(hist.where("id % 2 = 0"), 0)
    before = sink.read(spark, hist.schema)
    n_before = before.count()
    sink(hist.where("id % 2 = 1"), 1)
    assert before.count() == n_before
    assert sink.read(spark, hist.schema).count() == hist.select("order_id").distinct().count()


def test_stream_of_no_rows_gives_an_empty_table(spark):
    d = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    empty = spark.createDataFrame([], SCHEMAS["status_history"])
    empty.write.parquet(f"{d}/in")
    out = jobs.latest_status_table(spark, f"{d}/in", f"{d}/state")
    assert out.count() == 0 and out.columns == ["order_id", "status", "status_date", "history_id", "updated_by"]


def test_rows_written_grow_with_the_rows_taken_in(spark):
    d = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    sink = jobs.KeyedMergeSink(f"{d}/table", "k", [("at", "last")], buckets=1)
    for n in range(16):
        sink(spark.range(10).selectExpr(f"id + {10 * n} as k", f"{n} as at").union(spark.sql(f"select 0L, {n}")), n)
    written = spark.read.option("recursiveFileLookup", True).schema("k long, at int").parquet(f"{d}/table").count()
    assert written <= 3 * 16 * 11
    table = {r.k: r["at"] for r in sink.read(spark).collect()}
    assert table == {k: k // 10 for k in range(160)} | {0: 15}
