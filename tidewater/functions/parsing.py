"""Parse ``id ts vc`` sensor lines with the strictness of an integer parser.

A line is valid when splitting it on single spaces gives at least three
tokens and the second and third are optionally signed decimal integers that
fit 32 bits; further tokens are ignored. Spark's casts are more lenient than
that (they trim white space, for one), so the token pattern is checked first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: "$" would also match before a trailing line terminator, "\z" does not.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"


def parse_sensor_line(line: Column | str) -> Column:
    """A struct ``(valid BOOLEAN, id STRING, ts BIGINT, vc INT)`` for one line.

    ``id`` is the first token exactly as written (possibly empty); ``ts`` and
    ``vc`` are null and ``valid`` false for a malformed line. A null line is
    malformed.
    """
    c = F.col(line) if isinstance(line, str) else line
    tokens = F.split(c, " ", -1)
    t1 = F.get(tokens, 1)
    t2 = F.get(tokens, 2)
    ts = F.when(t1.rlike(INTEGER_TOKEN), t1.try_cast("int"))
    vc = F.when(t2.rlike(INTEGER_TOKEN), t2.try_cast("int"))
    valid = F.coalesce(c.isNotNull() & (F.size(tokens) >= 3) & ts.isNotNull() & vc.isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(tokens, 0)).alias("id"),
        F.when(valid, ts.cast("long")).alias("ts"),
        F.when(valid, vc).alias("vc"),
    )


def repair_sensor_line(line: Column | str) -> Column:
    """As :func:`parse_sensor_line`, for lines that differ from a good one in their separators only.

    Runs of spaces, tabs, carriage returns and commas separate tokens and are ignored at both ends. Exactly three
    tokens must remain; the numbers may end in a decimal zero, such as ``12.0``.
    """
    c = F.col(line) if isinstance(line, str) else line
    tokens = F.split(F.regexp_replace(c, r"^[ \t\r,]+|[ \t\r,]+\z", ""), r"[ \t\r,]+", -1)

    def number(i: int) -> Column:
        token = F.get(tokens, i)
        return F.when(token.rlike(r"^[+-]?[0-9]+([.]0+)?\z"), F.split_part(token, F.lit("."), F.lit(1)).try_cast("int"))

    valid = F.coalesce((F.size(tokens) == 3) & number(1).isNotNull() & number(2).isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("valid"), F.when(valid, F.get(tokens, 0)).alias("id"), F.when(valid, number(1).cast("long")).alias("ts"),
        F.when(valid, number(2)).alias("vc"))


def split_token(value: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th token (0-based) of ``value`` split on the literal ``sep``; null if absent."""
    c = F.col(value) if isinstance(value, str) else value
    return F.get(F.split(c, re.escape(sep), -1), index)
