"""Inserts into a database through a statement of the user's, each row once however often a task runs.

A ledger table in the same database counts how many rows of each part are in. It is updated in the transaction that
inserts them, so a task or batch that runs again goes on after the last row that was committed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

#: Creates the ledger.
LEDGER = "CREATE TABLE IF NOT EXISTS insert_ledger (part VARCHAR(200) PRIMARY KEY, done BIGINT NOT NULL)"


class InsertWriter:
    """Writes rows through ``statement``, whose placeholders take the columns in order.

    ``connect`` opens a DB-API connection with transactions; it is called in the tasks. Rows are flushed every
    ``batch_size`` rows, or with the first row that comes ``flush_s`` seconds after the last flush. A failed flush is tried
    ``retries`` times more on a new connection. A connection unused for ``idle_s`` seconds is tested before use.
    ``mark`` is the driver's placeholder.
    """

    def __init__(self, connect: Callable, statement: str, batch_size: int = 100, flush_s: float = 3, retries: int = 2,
                 idle_s: float = 60, mark: str = "?", pause_s: float = 1):
        self.connect, self.statement, self.mark = connect, statement, mark
        self.batch_size, self.flush_s, self.retries, self.idle_s, self.pause_s = batch_size, flush_s, retries, idle_s, pause_s
        self._connection, self._used = None, 0.0

    def _ask(self, cursor, sql: str, values: tuple = ()):
        cursor.execute(sql.replace("?", self.mark), values)
        return cursor

    def _open(self):
        if self._connection is not None and time.monotonic() - self._used > self.idle_s:
            try:
                self._ask(self._connection.cursor(), "SELECT 1").fetchone()
            except Exception:  # whatever the driver raises for a lost connection
                self.close()
        if self._connection is None:
            self._connection = self.connect()
        self._used = time.monotonic()
        return self._connection

    def close(self) -> None:
        connection, self._connection = self._connection, None
        if connection is not None:
            try:
                connection.close()
            except Exception:  # it was lost already
                pass

    def _done(self, cursor, part: str) -> int | None:
        row = self._ask(cursor, "SELECT done FROM insert_ledger WHERE part = ?", (part,)).fetchone()
        return row and row[0]

    def _insert(self, part: str, start: int, rows: list[tuple]) -> None:
        connection = self._open()
        cursor = connection.cursor()
        done, end = self._done(cursor, part), start + len(rows)
        if (done or 0) >= end:  # the commit went through, but its answer was lost
            connection.rollback()
            return
        if done is None:
            self._ask(cursor, "INSERT INTO insert_ledger (part, done) VALUES (?, ?)", (part, end))
        elif self._ask(cursor, "UPDATE insert_ledger SET done = ? WHERE part = ? AND done = ?", (end, part, start)).rowcount != 1:
            raise RuntimeError(f"another task is writing part {part}")
        cursor.executemany(self.statement, rows)
        connection.commit()

    def _flush(self, part: str, start: int, rows: list[tuple]) -> None:
        for attempt in range(self.retries + 1):
            try:
                return self._insert(part, start, rows)
            except Exception:
                self.close()  # which rolls back
                if attempt == self.retries:
                    raise
                time.sleep(self.pause_s)

    def write(self, part: str, rows: Iterator) -> None:
        """Inserts the rows of a part that aren't in yet; they must come in the same order each time."""
        try:
            connection = self._open()
            start = self._done(connection.cursor(), part) or 0
            connection.rollback()
            held, flushed = [], time.monotonic()
            for number, row in enumerate(rows):
                if number < start:
                    continue
                held.append(tuple(row))
                if len(held) >= self.batch_size or time.monotonic() - flushed >= self.flush_s:
                    self._flush(part, start, held)
                    start, held, flushed = start + len(held), [], time.monotonic()
            if held:
                self._flush(part, start, held)
        finally:
            self.close()


def batch_inserts(writer: InsertWriter, name: str, tasks: int = 4) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that inserts each micro-batch once.

    ``name`` tells streams apart in the ledger. ``tasks``, the number of connections, must stay the same over restarts,
    as rows are dealt out and sorted by their values to come back in the same order.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        def run(rows):
            writer.write(f"{name}/{batch_id}/{TaskContext.get().partitionId()}", rows)

        batch.repartition(tasks, *batch.columns).sortWithinPartitions(*batch.columns).foreachPartition(run)

    return write


def read_query(spark: SparkSession, connect: Callable, query: str, schema: str, tasks: int = 4) -> DataFrame:
    """Rows of ``query``, read by several tasks; its two placeholders take the number of tasks and that of the task, from 0."""

    def run(batches):
        import pandas as pd

        for batch in batches:
            for task in batch["id"]:
                connection = connect()
                try:
                    cursor = connection.cursor()
                    cursor.execute(query, (tasks, int(task)))
                    names = [c[0] for c in cursor.description]
                    while rows := cursor.fetchmany(10_000):
                        yield pd.DataFrame(rows, columns=names)
                finally:
                    connection.close()

    return spark.range(0, tasks, 1, tasks).mapInPandas(run, schema)
