"""Near-duplicate documents against a comparison of all pairs. All texts are made up for the tests."""

import random

from tidewater.llm import minhash


def plain(rows, width=3, percent=85):
    sets, parent = [], {i: i for i, _ in rows if i is not None}
    for i, text in rows:
        w = (text or "").lower().split()
        sets.append((i, {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if a is not None and b is not None and x & y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return [(i, len(s), None if i is None else root(i), i is None or root(i) == i) for i, s in sets]


def test_near_duplicates(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.choice([1, 2, 3, 40, 200])))) for i in range(60)]
    base = [draw.choice(words) for _ in range(150)]
    for i in range(60, 260):  # a large group, partly linked only through others
        copy = list(base)
        for _ in range(draw.choice([0, 1, 2, 3, 5, 9])):
            copy[draw.randrange(150)] = draw.choice(words)
        rows.append((i, " ".join(copy)))
    chain = [f"c{i}" for i in range(100)]
    rows += [(300 + k, " ".join(chain[k * 4 : k * 4 + 60])) for k in range(10)]
    rows += [(400, None), (401, ""), (402, " \n"), (403, "One two"), (404, "one\tTWO"), (405, " ".join(words * 40)), (406, " ".join(words * 41))]
    # One document with two texts connects what these are like, and a row without doc_id nothing.
    rows += [(500, rows[3][1]), (500, "a b c d e f"), (501, "A b c d e f"), (None, rows[4][1]), (None, None), rows[5], rows[5]]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, size int").repartition(5)
    got = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted(plain(rows), key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_texts():
    import numpy as np

    draw = np.random.default_rng(1)
    agree = []
    for _ in range(200):
        shared, a, b = (draw.integers(0, 1 << 64, n, np.uint64) for n in (170, 15, 15))
        x, y = (minhash.signature(np.unique(np.concatenate([shared, own]))) for own in (a, b))
        agree.append(np.count_nonzero(x == y))
    assert abs(np.mean(agree) / minhash.COORDINATES - 0.85) < 0.02 and min(agree) >= minhash.LEAST_EQUAL
