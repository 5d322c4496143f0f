"""Example keyed processes for :func:`tidewater.operators.custom.keyed_process`."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

JUMP_ALERT_SCHEMA = "seq BIGINT, sensor_id STRING, vc INT, previous_vc INT"


class JumpAlertProcessor(StatefulProcessor):
    """Per sensor: keep the previous level in value state and emit readings that jump past ``limit``.

    Rows of a key may come in several frames and out of order; they are
    ordered by seq before the state is applied. Works on batch and streaming
    input; in a stream the state carries over between micro-batches.
    """

    def __init__(self, limit: int = 10, initial: int = 0):
        self.limit = limit
        self.initial = initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.previous = handle.getValueState("previous", "vc INT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows)).sort_values("seq")
        prev = self.previous.get()[0] if self.previous.exists() else self.initial
        out = []
        for seq, vc in zip(pdf["seq"].tolist(), pdf["vc"].tolist()):
            if abs(int(vc) - int(prev)) > self.limit:
                out.append((seq, key[0], vc, prev))
            prev = vc
        self.previous.update((int(prev),))
        yield pd.DataFrame(out, columns=["seq", "sensor_id", "vc", "previous_vc"])

    def close(self) -> None:
        pass


SILENCE_SCHEMA = "sensor_id STRING, silent_from_ms BIGINT, alarm_at_ms BIGINT"


class SilenceAlertProcessor(StatefulProcessor):
    """Per sensor: alert when no reading follows within ``gap_ms`` of event time.

    Keeps the sensor's latest event time in value state and one event-time
    timer at ``latest + gap_ms``; a newer reading moves the timer. When the
    watermark passes a timer with no newer reading, the sensor is reported
    silent. Needs ``time_mode="EventTime"`` and a watermark on the input.
    """

    def __init__(self, gap_ms: int = 900_000, time_col: str = "event_time"):
        self.gap_ms = gap_ms
        self.time_col = time_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "event_ms BIGINT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        newest = None
        for pdf in rows:
            if len(pdf):
                ms = int(pd.to_datetime(pdf[self.time_col], utc=True).max().value // 1_000_000)
                newest = ms if newest is None else max(newest, ms)
        if newest is not None:
            old = self.latest.get()[0] if self.latest.exists() else None
            if old is None or newest > old:
                if old is not None:
                    self.handle.deleteTimer(old + self.gap_ms)
                self.latest.update((newest,))
                self.handle.registerTimer(newest + self.gap_ms)
        yield pd.DataFrame({"sensor_id": pd.Series([], dtype=object), "silent_from_ms": pd.Series([], dtype="int64"),
                            "alarm_at_ms": pd.Series([], dtype="int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        yield pd.DataFrame({"sensor_id": [key[0]], "silent_from_ms": [due - self.gap_ms], "alarm_at_ms": [due]})

    def close(self) -> None:
        pass
