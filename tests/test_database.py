"""Inserts reach a database once, whatever fails in between; a database file stands in for a server."""

import sqlite3

import pytest

from tidewater.plans.delivery import jdbc_sink_job
from tidewater.sinks import database


class Failing:
    """A connection whose commits fail as told: before they take effect (``lost``) or after (``unanswered``)."""

    def __init__(self, path, faults):
        self.real, self.faults = sqlite3.connect(path), faults

    def __getattr__(self, name):
        return getattr(self.real, name)

    def commit(self):
        fault = self.faults.pop(0) if self.faults else None
        if fault != "lost":
            self.real.commit()
        if fault:
            raise ConnectionError(fault)


@pytest.fixture
def path(tmp_path):
    path = str(tmp_path / "rows.db")
    with sqlite3.connect(path) as connection:
        connection.execute(database.LEDGER)
        connection.execute("CREATE TABLE t (a, b)")
    return path


def stored(path):
    return sorted(sqlite3.connect(path).execute("SELECT a, b FROM t"))


def writer(path, faults=(), **settings):
    faults = list(faults)
    return database.InsertWriter(lambda: Failing(path, faults), "INSERT INTO t VALUES (?, ?)", pause_s=0, **settings)


ROWS = [(i, None if i % 7 == 0 else str(i)) for i in range(25)]


def test_failed_flushes_are_tried_twice_more(path):
    writer(path, ["lost", "unanswered", None, "lost", "lost"], batch_size=10).write("p", iter(ROWS))
    assert stored(path) == sorted(ROWS)


def test_a_part_goes_on_where_it_stopped(path):
    with pytest.raises(ConnectionError):
        writer(path, [None, "lost", "lost", "lost"], batch_size=10).write("p", iter(ROWS))
    assert stored(path) == ROWS[:10]
    for _ in range(2):  # the second run finds nothing left to do
        writer(path, batch_size=7).write("p", iter(ROWS))
        assert stored(path) == ROWS


def test_slow_rows_are_flushed_and_idle_connections_tested(path):
    seen = []

    def rows():
        for row in ROWS[:4]:
            seen.append(len(stored(path)))
            yield row

    writer(path, flush_s=0, idle_s=-1).write("p", rows())
    assert seen == [0, 1, 2, 3]


def test_job_adds_nothing_when_run_again(spark, data_root, tmp_path):
    out = str(tmp_path)
    first = sorted(map(tuple, jdbc_sink_job(spark, f"{data_root}/sf0.001", out).collect()))
    assert first and sorted(map(tuple, jdbc_sink_job(spark, f"{data_root}/sf0.001", out).collect())) == first
