"""Streams resume from their checkpoints without loss or double counting."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.fixtures import KEYED, READING_SCHEMA, reading_rows
from tidewater.plans.delivery import deduplicate_stream, keyed_totals_stream
from tidewater.streaming.merged import latest_rows
from tidewater.streaming.runner import finish


def _land(spark, folder, name, rows):
    spark.createDataFrame(reading_rows(rows), READING_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_keyed_sum_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="tw-restart-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    files = f"{src}/*/*.parquet"
    os.makedirs(src)
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("total_vc")]
    _land(spark, src, "a", KEYED[:4])
    finish(keyed_totals_stream(spark, files, out, ["sensor_id"], aggs))
    first = {r.sensor_id: r.total_vc for r in latest_rows(spark, f"{out}/table", ["sensor_id"]).collect()}
    assert first == {"s1": 46, "s2": 20}
    _land(spark, src, "b", KEYED[4:] + KEYED[2:4])  # new rows plus redeliveries of seq 3 and 4
    finish(keyed_totals_stream(spark, files, out, ["sensor_id"], aggs))
    final = {r.sensor_id: (r.readings, r.total_vc) for r in latest_rows(spark, f"{out}/table", ["sensor_id"]).collect()}
    assert final == {"s1": (6, 105), "s2": (2, 40)}


def test_deduplicated_table_after_replays(spark):
    root = tempfile.mkdtemp(prefix="tw-dedup-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    files = f"{src}/*/*.parquet"
    os.makedirs(src)
    _land(spark, src, "a", KEYED[:5])
    finish(deduplicate_stream(spark, files, out))
    _land(spark, src, "b", KEYED[2:])
    finish(deduplicate_stream(spark, files, out))
    seqs = sorted(r.seq for r in spark.read.parquet(f"{out}/table").collect())
    assert seqs == list(range(1, 9))


def _land_all(spark, src, parts):
    for i, rows in enumerate(parts):
        _land(spark, src, f"part{i}", rows)


def test_jump_alert_stream_equals_batch(spark):
    from tidewater.operators.running import jump_alerts
    from tidewater.streaming.keyed import jump_alert_stream

    root = tempfile.mkdtemp(prefix="tw-jump-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    os.makedirs(src)
    _land_all(spark, src, [KEYED[:3], KEYED[3:6] + KEYED[1:2], KEYED[6:]])
    finish(jump_alert_stream(spark, f"{src}/*/*.parquet", out, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/table").select("seq", "previous_vc").collect())
    batch = spark.createDataFrame(reading_rows(KEYED), READING_SCHEMA)
    want = sorted(tuple(r) for r in jump_alerts(batch).select("seq", "previous_vc").collect())
    assert got == want == [(2, 0), (4, 15), (7, 26), (8, 3)]


def test_threshold_alert_stream_uses_updates_stream(spark):
    from tidewater.streaming.keyed import threshold_alert_stream, update_stream

    root = tempfile.mkdtemp(prefix="tw-thr-")
    src, ups, out = (os.path.join(root, p) for p in ("src", "ups", "out"))
    os.makedirs(src)
    spark.createDataFrame([(1, 2, 20), (2, 5, 26), (2, 5, 26)], "update_id BIGINT, seq BIGINT, threshold INT") \
        .coalesce(1).write.parquet(f"{ups}/a")
    finish(update_stream(spark, f"{ups}/*/*.parquet", out))
    _land_all(spark, src, [KEYED[:4], KEYED[4:]])
    finish(threshold_alert_stream(spark, f"{src}/*/*.parquet", out, max_files_per_trigger=1))
    got = sorted((r.seq, r.threshold) for r in spark.read.parquet(f"{out}/alerts").collect())
    assert got == [(1, 0), (2, 0), (4, 20), (8, 26)]


def test_lateness_stream_matches_per_record_rule(spark):
    from tidewater.operators import lateness
    from tidewater.streaming.keyed import readings_stream
    from tidewater.streaming.lateness import lateness_stream, tagged_rows, too_late_rows

    ts = [1, 4, 7, 8, 2, 12, 3, 13, 4, 9]
    rows = [(i + 1, "k", t, 1) for i, t in enumerate(ts)]
    root = tempfile.mkdtemp(prefix="tw-late-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    os.makedirs(src)
    _land_all(spark, src, [rows[:3], rows[3:7], rows[7:]])
    stream = readings_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    finish(lateness_stream(spark, stream, out, 3000, 5000))
    batch = lateness.audit(spark.createDataFrame(reading_rows(rows), READING_SCHEMA), 3000, 5000)
    want = sorted((r.seq, r.watermark_ms, r.status) for r in batch.collect())
    kept = [(r.seq, r.watermark_ms, r.status) for r in tagged_rows(spark, out).collect()]
    late = [(r.seq, r.watermark_ms, r.status) for r in too_late_rows(spark, out).collect()]
    assert sorted(kept + late) == want
    assert [s for s, _, _ in late] == [9]


def test_latest_rows_orders_batches_numerically(spark):
    from tidewater.streaming.merged import upsert_batches

    out = tempfile.mkdtemp(prefix="tw-upsert-")
    write = upsert_batches(out, ["sensor_id"])
    for batch_id in range(12):
        write(spark.createDataFrame([("s1", batch_id)], "sensor_id STRING, total LONG"), batch_id)
    assert [r.total for r in latest_rows(spark, out, ["sensor_id"]).collect()] == [11]


def test_rolling_logs_roll_by_size_and_replay_in_place(spark):
    from tidewater.sinks.files import RollingLogWriter, read_rolling_logs

    root = tempfile.mkdtemp(prefix="tw-roll-")
    lines = [("2025-03-01 00", f"number_{i}") for i in range(40)] + [("2025-03-01 01", "number_x")]
    batch = spark.createDataFrame(lines, "bucket STRING, value STRING").coalesce(1)
    writer = RollingLogWriter(root, max_bytes=64)
    writer(batch, 3)
    writer(batch, 3)  # a replayed batch rewrites the same files
    first = sorted(os.listdir(os.path.join(root, "2025-03-01 00")))
    assert len(first) > 1 and all(n.startswith("du_000003-") and n.endswith(".log") for n in first)
    assert all(os.path.getsize(os.path.join(root, "2025-03-01 00", n)) <= 64 for n in first)
    got = sorted((r.bucket, r.line) for r in read_rolling_logs(spark, root).collect())
    assert got == sorted(lines)


def test_silence_alert_timers_fire_when_watermark_passes(spark):
    from tidewater.streaming.keyed import silence_alert_stream

    root = tempfile.mkdtemp(prefix="tw-silence-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    os.makedirs(src)
    # s1 reports at 0 s and 100 s and then stops; s2 reports every 500 s, then at 2500 s.
    _land_all(spark, src, [[(1, "s1", 0, 1), (2, "s2", 0, 1)],
                           [(3, "s1", 100, 1), (4, "s2", 500, 1)],
                           [(5, "s2", 1000, 1)],
                           [(6, "s2", 1500, 1)],
                           [(7, "s2", 2500, 1)]])
    finish(silence_alert_stream(spark, f"{src}/*/*.parquet", out, gap_ms=900_000, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/table").collect())
    # s2's reading at 2500 s is processed before the watermark passes 2400 s, so it moves s2's timer
    # instead of firing it; only s1, silent while s2 advances the watermark, is reported.
    assert got == [("s1", 100_000, 1_000_000)]


def test_ingest_restart_skips_ingested_files(spark):
    from tidewater.streaming.ingest import ingest_stream, ingested
    from tidewater.streaming.runner import stream_table

    root = tempfile.mkdtemp(prefix="tw-ingest-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    schema = "line_id BIGINT, source_file STRING, line_no INT, value STRING"
    # made-up landed lines, one malformed
    spark.createDataFrame([(1, "f1", 1, "s1 1 5"), (2, "f1", 2, "s1 2 x")], schema).coalesce(1) \
        .write.parquet(f"{src}/a")
    finish(ingest_stream(stream_table(spark, f"{src}/*/*.parquet"), out))
    spark.createDataFrame([(3, "f2", 1, "s2 3 7")], schema).coalesce(1).write.parquet(f"{src}/b")
    finish(ingest_stream(stream_table(spark, f"{src}/*/*.parquet"), out))
    assert sorted(r.line_id for r in ingested(spark, out, "readings").collect()) == [1, 3]
    assert [r.line_id for r in ingested(spark, out, "quarantine").collect()] == [2]


def test_counter_continues_after_restart(spark):
    from tidewater.streaming.counting import counter_stream, counts
    from tidewater.streaming.runner import stream_table

    root = tempfile.mkdtemp(prefix="tw-count-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    os.makedirs(src)
    _land(spark, src, "a", KEYED[:5])
    finish(counter_stream(spark, stream_table(spark, f"{src}/*/*.parquet"), out))
    _land(spark, src, "b", KEYED[5:] + KEYED[3:5])  # new rows plus redeliveries
    finish(counter_stream(spark, stream_table(spark, f"{src}/*/*.parquet"), out))
    assert sorted(tuple(r) for r in counts(spark, out).collect()) == [(i, i) for i in range(1, 9)]
