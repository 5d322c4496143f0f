"""Repeated stretches against a search over all starts and periods. All texts are made up for the tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import repeats


def plain(words):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            end = i
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - i >= max(period, 12 - period):
                found.setdefault((i, end + period - i), period)
            i = max(end, i) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


few_words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60)
pieces = st.lists(st.tuples(few_words.map(lambda x: x[:9]), st.integers(1, 9)), max_size=8)


@settings(max_examples=400, deadline=None)
@given(few_words | pieces.map(lambda ps: [w for piece, n in ps for w in piece * n]))
def test_repetitions(words):
    assert repeats.repetitions(words) == plain(words)


def test_long_texts():
    word, other = b"a", [f"w{i}".encode() for i in range(3000)]
    assert repeats.repetitions([word] * 30_000) == [(0, 30_000, 1)]
    assert repeats.repetitions(other + other[:2999]) == []
    assert repeats.repetitions(other * 4 + [word]) == [(0, 12_000, 3000)]
    fibonacci = [b"a", b"b"]
    for _ in range(14):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    words = [fibonacci[-1][i : i + 1] for i in range(len(fibonacci[-1]))]
    assert repeats.repetitions(words) == plain(words)


def test_texts_lose_their_repeats(spark):
    rows = [(1, "x " + "the river rose " * 5 + "again", 0), (2, None, 1), (2, "", 2), (None, "a\tb", 3), (4, "é " * 12, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = repeats.repeated_stretches(docs)
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=str) == sorted(
        [(1, [(1, 15, 3)], "x the river rose again"), (2, [], ""), (2, [], ""), (None, [], "a b"), (4, [(0, 12, 1)], "é")], key=str)
    digest = {r.doc_id: tuple(r)[1:] for r in repeats.summary(found.where("doc_id = 1 or doc_id is null")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digest == {1: (1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("x the river rose again")), None: (0, None, None, None, None, sha(""), sha("a b"))}
    assert repeats.summary(repeats.repeated_stretches(docs.limit(0))).count() == 0
