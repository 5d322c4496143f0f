"""Chunks of ordered scans: even sizes for uneven positions, order kept, nothing left in the cache."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.ordered import CHUNK, OrderedScan
from tidewater.streaming.runner import stored


def test_far_off_row_leaves_chunks_even(spark):
    rows = spark.range(1000).select(F.lit("a").alias("k"), "id").unionByName(
        spark.createDataFrame([("a", 10**15), ("b", 5), (None, 7)], "k string, id long"))
    scan = OrderedScan(rows, ["k"], ["id"], rows_per_chunk=100)
    chunks = scan.rows.groupBy("k", CHUNK).agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"))
    found = sorted((r for r in chunks.collect() if r.k == "a"), key=lambda r: r[CHUNK])
    assert sum(r.n for r in found) == 1001 and max(r.n for r in found) <= 200 and len(found) >= 6
    assert all(x.hi < y.lo for x, y in zip(found, found[1:]))
    assert chunks.where("k is null or k = 'b'").count() == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_following_rows_are_totalled_backwards(spark):
    scan = OrderedScan(spark.range(50), [], ["id"], rows_per_chunk=7)
    later = scan.prior_totals(following=True, next=(F.min("id"), "min"))
    rows = scan.attach(later).select("id", F.least("prior_next", F.min("id").over(scan.after())).alias("next"))
    assert {r.id: r.next for r in rows.collect()} == {i: i + 1 if i < 49 else None for i in range(50)}


def test_only_a_missing_path_counts_as_nothing_stored(spark, tmp_path):
    assert stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer|file"):
        stored(spark, str(tmp_path / "bad"))


def test_tasks_do_not_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    rows = spark.range(20_000).select(F.col("id").alias("seq"), (F.col("id") % 500).alias("sensor_id"))
    scan = OrderedScan(rows, ["sensor_id"], ["seq"], rows_per_chunk=1000)
    by_task = scan.rows.groupBy(F.spark_partition_id()).count()
    assert by_task.agg(F.max("count")).first()[0] < 1000


def test_groups_and_attributes_do_not_fill_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 500)
    rows = spark.range(20_000).select(F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    known = rows.select("k", (F.col("k") + 1).alias("next")).distinct()
    scan = OrderedScan(rows, ["k"], ["seq"], rows_per_chunk=500)
    described = scan.described(known.hint("merge"))
    groups = scan.grouped(described, ["k", "seq"], [F.min("next").alias("next")], [F.min("next").alias("next")])
    assert groups.where("next = k + 1").count() == 20_000
    for rows in described, groups:
        assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2500


def test_only_keys_of_several_chunks_are_carried(spark):
    rows = spark.range(2000).select(F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    scan = OrderedScan(rows, ["k"], ["seq"], rows_per_chunk=100)
    carry = scan.prior_totals(n=(F.count("*"), "sum"))
    assert scan.split and carry.select(ordered.KEY).distinct().count() == 1


def test_a_busy_key_does_not_fill_a_task(spark):
    rows = spark.range(1_500_000).select(F.lit("a").alias("sensor_id"), F.col("id").alias("seq"))
    scan = OrderedScan(rows, ["sensor_id"], ["seq"])
    chunks = scan.rows.groupBy(CHUNK).count()
    assert chunks.agg(F.max("count")).first()[0] < 2 * ordered.ROWS_PER_TASK
