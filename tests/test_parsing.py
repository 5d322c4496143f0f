"""Strict parsing of 'id ts vc' lines and splitting of generated records."""

import pytest

from tidewater.functions.parsing import parse_sensor_line, split_token

# Made-up lines for the test, malformed ones included.
CASES = [
    ("s1 1 5", ("s1", 1, 5)),
    ("s1 +2 -7", ("s1", 2, -7)),
    ("s1 3 4 x", ("s1", 3, 4)),
    ("s1 3 4 ", ("s1", 3, 4)),
    (" 1 2", ("", 1, 2)),
    ("WL-00-00001 -2147483648 2147483647", ("WL-00-00001", -2147483648, 2147483647)),
    ("s1  1 2", None), ("s1 1", None), ("s1,1,2", None), ("", None), (None, None),
    ("s1 1 2.0", None), ("s1 1 2147483648", None), ("s1 1 5\t", None), ("s1 1 5\r", None),
    ("s1 1\n 5", None), ("s1 ١ 5", None), ("s1 0x1 5", None),
]


def test_sensor_lines(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i INT, value STRING")
    got = {r.i: (r.p.id, r.p.ts, r.p.vc) if r.p.valid else None
           for r in df.select("i", parse_sensor_line("value").alias("p")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


@pytest.mark.parametrize("value,prefix,suffix", [("number_7", "number", "7"), ("number", "number", None),
                                                 ("a_b_c", "a", "b"), ("_x", "", "x")])
def test_split_fields(spark, value, prefix, suffix):
    row = spark.createDataFrame([(value,)], "v STRING").select(
        split_token("v", "_", 0).alias("p"), split_token("v", "_", 1).alias("s")).first()
    assert (row.p, row.s) == (prefix, suffix)
