"""Copies in the shared folder and what they leave behind."""

import os
import time

from tidewater.llm import backoff
from tidewater.llm.storage import briefly_saved, saved
from tidewater.session import checkpoint_root


def _shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}


def test_a_saved_copy_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = saved(spark.range(1000).repartition(3, "id"), "rows")
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert rows.count() == 1000


def test_a_brief_copy_is_removed(spark):
    with briefly_saved(spark.range(10), "rows") as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        assert rows.count() == 10 and os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_only_the_weights_of_a_language_model_stay_stored(spark):
    docs = spark.createDataFrame([(i, "the river rose and the river fell") for i in range(20)], "doc_id long, text string")
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    table, total, kinds = backoff.weights(docs)
    left = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
    assert [name.split("-")[0] for name in left] == ["weights"]
    assert table.where("size = 1").count() == kinds == 6 and total % 8 == 0
