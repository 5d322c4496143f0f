"""User-written sinks: open once per partition and epoch, write per record, close.

:class:`LineFileWriter` is a ready example that writes one text file per
partition and epoch into a shared folder; a retried epoch rewrites the same
file, so records are not duplicated.
"""

from __future__ import annotations

import os


class LineFileWriter:
    """A ``ForeachWriter`` that writes each row's ``value`` as a line."""

    def __init__(self, folder: str, column: str = "value"):
        self.folder = folder
        self.column = column
        self._fh = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        os.makedirs(self.folder, exist_ok=True)
        self._final = os.path.join(self.folder, f"part-{epoch_id:06d}-{partition_id:05d}.txt")
        self._tmp = self._final + ".inprogress"
        self._fh = open(self._tmp, "w", encoding="utf-8")
        return True

    def process(self, row) -> None:
        value = row[self.column]
        self._fh.write(("null" if value is None else str(value)) + "\n")

    def close(self, error) -> None:
        if self._fh is not None:
            self._fh.close()
        if error is None and self._tmp is not None:
            os.replace(self._tmp, self._final)
        elif self._tmp is not None and os.path.exists(self._tmp):
            os.remove(self._tmp)
