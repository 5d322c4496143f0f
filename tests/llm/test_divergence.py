"""Differences between sources against exact sums over all pairs of sources and terms. All texts are made up for the tests."""

import collections
import random
import re

from tidewater.llm import divergence

SCHEMA = "doc_id long, lang string, source string, text string, rank int, term string"


def plain(rows, least, top):
    counts, held, groups = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), set()
    for lang, source, text in ((r[1] or "", r[2] or "", r[3] or "") for r in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    out = []
    for lang, source in groups:
        terms = [t for t, n in held[lang].items() if n >= least]
        totals = collections.Counter()
        for g in groups:
            if g[0] == lang:
                totals.update(counts[g])

        def shares(c):
            total = sum(c[t] for t in terms)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(terms)) for t in terms}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = shares(counts[lang, source]), shares(totals)
        others = [(s, shares(counts[lang, s])) for g, s in groups if g == lang and s != source]
        pairs = [(sum(gap(p[t], o[t]) for t in terms), s) for s, o in others]
        typical = [(gap(p[t], q[t]), t) for t in terms if counts[lang, source][t] and p[t] > q[t]]
        for part, values, most in (("pair", pairs, None), ("term", typical, top)):
            ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
            out += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_source_divergence(spark, monkeypatch):
    draw = random.Random(3)
    words = [*(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)), "Été", "ÉTÉ", "über", "x1y", "A-b"]
    rows = []
    for i in range(300):
        lang = draw.choice(["en", "en", "fr", None, ""])
        source = draw.choice(["s1", "s1", "s1", "s2", "s3", None]) if lang != "fr" else "only"
        some = words[: draw.choice([5, 30, 65])]
        rows.append((i, lang, source, " ".join(draw.choice(some) for _ in range(draw.randrange(30))), 1, "x"))
    rows += [(1, "de", "s1", None, 1, "x"), (1, "de", "s2", "Wort", 1, "x"), (1, "en", "s9", "12 !", 1, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain(rows, 4, 5)
    assert sorted(map(tuple, divergence.source_divergence(docs, 4, 5).collect())) == want
    monkeypatch.setattr(divergence, "_HELD", 20)
    assert sorted(map(tuple, divergence.source_divergence(docs, 4, 5).collect())) == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0
