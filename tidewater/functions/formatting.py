"""Text renderings of readings, windows and alerts for the alert log.

The message texts below are fixed: readers of the alert log match on them,
full-width punctuation included. A null id prints as ``null``; numbers
print as plain decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed message texts: jump alert, running top three, window report.
JUMP_ALERT_PREFIX = "传感器id="
JUMP_ALERT_CURRENT = "，当前水位值="
JUMP_ALERT_PREVIOUS = "，与上一条水位值="
JUMP_ALERT_SUFFIX = "，相差超过10！！"
TOP3_PREFIX = "传感器id为"
TOP3_MIDDLE = "，最大的三个水位值="
WINDOW_KEY = "key="
WINDOW_OPEN = "的窗口["
WINDOW_COUNT = ")包含"
WINDOW_ITEMS = "条数据==>["
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def text(c: Column | str) -> Column:
    """A value as text, ``null`` for a missing one."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def reading_text(id_col: Column | str = "sensor_id", ts: Column | str = "ts", vc: Column | str = "vc") -> Column:
    """``WaterSenor{id='s1', ts=1, vc=5}``: the record's own rendering."""
    return F.concat(F.lit("WaterSenor{id='"), text(id_col), F.lit("', ts="), text(ts), F.lit(", vc="), text(vc),
                    F.lit("}"))


def list_text(values: Column | str) -> Column:
    """``[a, b, c]`` for an array."""
    col = F.col(values) if isinstance(values, str) else values
    return F.concat(F.lit("["), F.array_join(F.transform(col, lambda x: text(x)), ", "), F.lit("]"))


def jump_alert_message(id_col: str = "sensor_id", vc: str = "vc", previous: str = "previous_vc") -> Column:
    """The jump alert line for one alerting reading."""
    return F.concat(F.lit(JUMP_ALERT_PREFIX), text(id_col), F.lit(JUMP_ALERT_CURRENT), text(vc),
                    F.lit(JUMP_ALERT_PREVIOUS), text(previous), F.lit(JUMP_ALERT_SUFFIX))


def top3_message(id_col: str = "sensor_id", top: str = "top3") -> Column:
    """The running top-three line for one reading."""
    return F.concat(F.lit(TOP3_PREFIX), text(id_col), F.lit(TOP3_MIDDLE), list_text(top))


def window_report_line(id_col: str = "sensor_id", start: str = "window_start", end: str = "window_end",
                       count: str = "readings", contents: str = "contents") -> Column:
    """``key=<id>的窗口[<start>,<end>)包含<n>条数据==>[<readings>]`` for one window."""
    items = F.array_join(F.transform(F.col(contents), lambda r: reading_text(F.col(id_col), r["ts"], r["vc"])), ", ")
    return F.concat(F.lit(WINDOW_KEY), text(id_col), F.lit(WINDOW_OPEN),
                    F.date_format(start, TIMESTAMP_FORMAT), F.lit(","), F.date_format(end, TIMESTAMP_FORMAT),
                    F.lit(WINDOW_COUNT), text(count), F.lit(WINDOW_ITEMS), items, F.lit("]"))


def price_line(product: str = "product", seller: str = "seller", price: str = "price") -> Column:
    """``<product> in <seller> price is <price>`` with the price at exactly two decimals."""
    two_dp = F.col(price).cast("decimal(38,2)").cast("string")
    return F.concat(text(product), F.lit(" in "), text(seller), F.lit(" price is "), two_dp)
