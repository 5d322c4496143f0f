"""Connector helpers that need no live endpoint: options, projections and round trips."""

import os
import tempfile

from pyspark.sql import functions as F

from tidewater.sinks import console, custom, files, jdbc, kafka
from tidewater.sources import relay, sequence


def test_sequence_has_every_index_once(spark):
    rows = sequence.numbered(spark, 25).repartition(7).collect()
    assert sorted(r.i for r in rows) == list(range(25))
    assert {r.value for r in rows} == {f"number_{i}" for i in range(25)}


def test_committed_reads_drop_aborted_and_replays(spark):
    # made-up log records for the test
    recs = [("numbers:0:1", "numbers", 0, 1, b"number_1", "committed"),
            ("numbers:0:1", "numbers", 0, 1, b"number_1", "committed"),
            ("numbers:0:2", "numbers", 0, 2, b"number_2", "aborted"),
            ("numbers:1:5", "numbers", 1, 5, None, "committed")]
    df = spark.createDataFrame(recs, "record_id STRING, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
                                     "value BINARY, txn_status STRING")
    got = sorted((r.record_id, r.value) for r in relay.read_committed(df, "numbers").collect())
    assert got == [("numbers:0:1", "number_1"), ("numbers:1:5", None)]


def test_kafka_records_projection(spark):
    df = spark.createDataFrame([("number_3",)], "value STRING")
    assert kafka.as_records(df, F.col("value")).columns == ["key", "value"]


def test_jdbc_round_trip_with_derby(spark):
    folder = tempfile.mkdtemp(prefix="tw-jdbc-")
    url = f"jdbc:derby:{folder}/db;create=true"
    drv = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    df = spark.createDataFrame([("numbers:0:1", "number", "1"), ("numbers:0:2", "number", None)],
                               "record_id STRING, prefix STRING, suffix STRING")
    jdbc.batch_writer(url, "T", batch_size=100, driver=drv)(df, 0)
    got = sorted(tuple(r) for r in jdbc.read_table(spark, url, "T", drv).collect())
    assert got == [("numbers:0:1", "number", "1"), ("numbers:0:2", "number", None)]


def test_line_writer_writes_each_record_once(tmp_path):
    w = custom.LineFileWriter(str(tmp_path))
    for attempt in range(2):  # a retried epoch rewrites the same file
        assert w.open(3, 7)
        for v in ["number_1", None]:
            w.process({"value": v})
        w.close(None)
    files_ = os.listdir(tmp_path)
    assert files_ == ["part-000007-00003.txt"]
    assert open(tmp_path / files_[0]).read() == "number_1\nnull\n"


def test_console_sink_splits_late_rows(spark, capsys):
    res = spark.createDataFrame([(1, "a")], "n INT, s STRING")
    late = spark.createDataFrame([(2, None)], "n INT, s STRING")
    console.results_and_late(res, late)
    captured = capsys.readouterr()
    assert captured.out == "1, a\n" and captured.err == "2, null\n"


def test_bucket_format(spark):
    df = spark.createDataFrame([(0,)], "t LONG").select(files.hour_bucket(F.timestamp_seconds(F.lit(3600 * 25))).alias("b"))
    assert df.first().b == "1970-01-02 01"


def test_sequence_stream_stops_after_n(spark):
    out = tempfile.mkdtemp(prefix="tw-seq-")
    got = sequence.run_numbered_stream(spark, 12, out, rows_per_second=20, timeout_s=120)
    assert sorted(r.i for r in got.collect()) == list(range(12))


def test_text_reader_keeps_carriage_returns(spark, tmp_path):
    from tidewater.sources.text import read_lines

    (tmp_path / "a.txt").write_bytes(b"s1 1 5\r\ns1 2\r6\n")
    assert [r.value for r in read_lines(spark, str(tmp_path)).collect()] == ["s1 1 5\r", "s1 2\r6"]


def test_console_prints_every_row(spark):
    import io

    from tidewater.sinks.console import print_rows

    out = io.StringIO()
    print_rows(spark.range(50), out)
    assert len(out.getvalue().splitlines()) == 50
