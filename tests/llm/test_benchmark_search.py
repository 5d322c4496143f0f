"""Benchmark windows in documents against a search for each window in turn. All texts are made up for the tests."""

import random
import time

from tidewater.llm import decontaminate


def plain(text, items, span=10):
    w, hit, found = decontaminate.words(text.encode()), set(), set()
    for name, item in items:
        v = decontaminate.words((item or "").encode())
        n = min(span, len(v))
        windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if n else set()
        places = [i for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in windows]
        hit.update(i + k for i in places for k in range(n))
        if places:
            found.add(str(name))
    return len(w), len(hit), len(found)


def test_contamination_equals_a_plain_search(spark):
    draw = random.Random(4)
    few, many = ["a", "b"], [f"w{i}" for i in range(50)]
    items = [(i, " ".join(draw.choice(few if i % 2 else many) for _ in range(draw.choice([1, 3, 12, 40])))) for i in range(20)] + [(99, None)]
    texts = []
    for i in range(60):
        parts = [" ".join(draw.choice(draw.choice([few, many])) for _ in range(draw.randrange(30))) for _ in range(3)]
        texts.append((i, f"{parts[0]} {draw.choice(items)[1] or ''} {parts[1]} {draw.choice(items)[1] or ''}, {parts[2]}"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in got} == {i: plain(t, items) for i, t in texts}


def test_long_and_repetitive_texts(spark):
    start = time.time()
    words = " ".join(f"w{i}" for i in range(40_000))
    items = spark.createDataFrame([(1, "la " * 3000), (2, words)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "la " * 3000), (2, f"x {words}")], "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r.n_items) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {1: (3000, 1), 2: (40_000, 1)} and time.time() - start < 120
