"""Operators over documents against plain Python versions, with odd rows. All texts are made up for the tests."""

import collections
import math
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tidewater.llm import backoff, decontaminate, jaccard, licences, lines, packing, quality, toxicity

SCHEMA = "doc_id long, text string, component string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    out = [(i, " ".join(draw.choice(words) for _ in range(draw.choice([1, 3, 5, 60, 300])))) for i in range(40)]
    for i in range(40, 60):  # near copies of one text, some too different to link with the base
        copy = list(base)
        for _ in range(draw.choice([0, 1, 2, 4, 6])):
            copy[draw.randrange(120)] = draw.choice(words)
        out.append((i, " ".join(copy)))
    out += [(60, None), (61, ""), (62, " \n\t"), (63, "A b"), (64, "a  B"), (65, " ".join(words * 50)), (65, " ".join(words * 50)),
            (None, "one two three four five six")]
    return [(i, t, "x") for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_similar_documents(docs, rows):
    sets, parent = {}, {}
    for i, text, _ in rows:
        w = (text or "").lower().split()
        if i is not None:
            sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            parent[i] = i

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = jaccard.similar_documents(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root(r.doc_id))


def test_divide_skip_counts_members():
    import numpy as np

    draw = random.Random(1)
    lists = [np.array(sorted(draw.sample(range(50), draw.randrange(1, 50)))) for _ in range(30)]
    counts = collections.Counter(int(x) for values in lists for x in values)
    for need in (1, 5, 18, 30):
        assert jaccard.divide_skip(lists, need) == {m: n for m, n in counts.items() if n >= need}


def test_contamination(spark, docs):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda mu"
    texts = [(1, f"x {item} y"), (2, "alpha beta gamma delta epsilon zeta eta theta iota"), (3, None), (4, "say SHORT-one now short one"),
             (5, "beta gamma delta epsilon zeta eta theta iota kappa lambda")]
    bench = spark.createDataFrame([(10, item), (9, "short one"), (7, None), (8, "..."), (None, "say")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contamination(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) for i in range(1, 6)] == [
        (14, 12, 1, True), (9, 0, 0, False), (0, 0, 0, False), (6, 5, 1, True), (10, 10, 1, True)]
    assert decontaminate.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_quality_statistics(docs, rows, spark):
    labels = spark.createDataFrame([(i, i % 5 > 0, None) for i in range(40)], "doc_id long, good boolean, toxic int")
    got = quality.rated(docs, labels.selectExpr("doc_id", "cast(good as int) as quality")).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        w = texts[r.doc_id].split()
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        hit = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(hit))
        assert r.base_failed == (len(w) < 50 or 2 * len(hit) > len(w)) and not (r.kept and r.base_failed)


def test_text_probabilities(docs, rows):
    texts = [(i, (t or "").lower().split() + [" "]) for i, t, _ in rows]
    counts = collections.Counter(w for i, ws in texts if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values())
    want = {i: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws) for i, ws in texts}
    got = backoff.scored(docs).collect()
    assert len(got) == len(rows)
    assert all(r.train_tokens == total and r.base_score == pytest.approx(want[r.doc_id]) and r.score < 0 for r in got)


def test_backoff_weights_add_up_to_one(spark, monkeypatch):
    """Scores of a plain backoff model, whose probabilities add up to one after every state, whatever tasks hold copies of."""
    draw = random.Random(6)
    texts = [" ".join(draw.choice("abcdefgh") + draw.choice(["", "", "x", str(draw.randrange(50))]) for _ in range(draw.randrange(30)))
             for _ in range(200)]
    tokens = [[*t.split(), " "] for t in texts]
    counts = collections.Counter(
        tuple(t[i : i + n]) for k, t in enumerate(tokens) if not backoff.held_out(k) for n in (1, 2, 3) for i in range(len(t) - n + 1))
    words = [g for g in counts if len(g) == 1]
    total, unseen = sum(counts[w] for w in words), ("unseen",)
    arcs = {g: (c - 0.5) / (counts[g[:-1]] if len(g) > 1 else total) for g, c in counts.items() if len(g) == 1 or c > 1}
    arcs[unseen] = 0.5 * len(words) / total
    after = collections.defaultdict(list)
    for g in arcs:
        after[g[:-1]].append(g)

    def p(gram):
        if gram in arcs:
            return arcs[gram]
        held = after[gram[:-1]]
        return p(gram[1:]) * (1 - sum(arcs[g] for g in held)) / (1 - sum(p(g[1:]) for g in held))

    assert all(sum(p((*state, *w)) for w in [*words, unseen]) == pytest.approx(1) for state in list(after))
    want = [sum(math.log10(p(tuple(w if (w,) in counts else "unseen" for w in t[max(0, i - 2) : i + 1]))) for i in range(len(t))) for t in tokens]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for share in (0.0, 0.01, 1.0):
        monkeypatch.setattr(backoff, "_CACHED_SHARE", share)
        assert {r.doc_id: r.score for r in backoff.scored(docs).collect()} == pytest.approx(dict(enumerate(want)))


def test_rare_word_pairs_stay_learnt_in_a_large_corpus(spark):
    """A pair seen twice counts as much beside 600,000 other tokens."""
    pair = [k for k in range(200, 220) if not backoff.held_out(k)][:2]
    rows = [(k, f"t{k} " * 6000) for k in range(120)] + [(k, "quiet harbour") for k in pair]
    table, total, _ = backoff.weights(spark.createDataFrame(rows, "doc_id long, text string"))
    assert total > 2 * 2**18 and table.where("size > 1 and n = 2").count() == 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packing_keeps_every_token(docs, rows):
    got = packing.packed(docs.where("doc_id is null or doc_id <> 65"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 256).collect()
    for r in got:
        assert 0 < r.length <= 256
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len({i for i, *_ in rows}) - 1
    for parts, size in [*((p, p[0][2]) for p in pieces.values()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length, *_ in sorted(parts):
            assert start == at
            at += length
        assert at == size or (size is None and at <= 256)


def test_best_cuts_are_best():
    def price(length):
        return packing.PER_SEQUENCE + (0 if length & (length - 1) == 0 else 36 - length)

    draw = random.Random(3)
    for _ in range(200):
        places = sorted(draw.sample(range(1, 120), 24)) + [120]
        if max(b - a for a, b in zip([0, *places], places)) > 36:
            continue
        costs = [draw.randrange(6) for _ in places]
        best = {0: 0}
        for p, c in zip(places, costs):
            best[p] = min(v + price(p - q) + c for q, v in best.items() if 0 < p - q <= 36)
        cuts = packing.best_cuts(places, costs, 36)
        assert sum(price(b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts)) == best[120]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_tokens_of_words_are_those_of_the_whole_text():
    tokens = packing.WordTokens(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", size=20)
    # Made up for the test: broken words, special tokens and rare white space.
    texts = ["They'RE 'sure'S it's 3.14%; don't--stop!! (a_b) x1y2", "ÉTÉ naïve Straße×2 ÷ été ΣΑΣ привет 水位计  next",
             "a<|endoftext|>b <|ENDOFTEXT|> <b>", "tab\tnew\nline nul\x00 \x7f \xa0wide\x85", "", "''s''ll 'D'd " * 9]
    for text in [*texts, *texts]:
        whole = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.encode(text.encode(), 1).tolist() == [*whole, 1]


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(2)
    plain = ["river", "gauge", "level", "water", "morning", "report", "station", "valley", "basin", "bridge"]
    rows = [(i, " ".join(draw.choice(plain) for _ in range(20)) + (" you grumblewort fool " if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert all(got[i].predicted == (i % 3 == 0) for i in range(200, 300))
    assert got[900].score == got[901].score == 0
    assert toxicity.toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_repeated_lines(spark):
    draw = random.Random(4)
    line = " ".join(f"word{draw.choice('abcdefgh')}{draw.choice('xyzuvw')}" for _ in range(60))
    docs = spark.createDataFrame(
        [(1, f"first of all lines here\n{line}", "x"), (2, f"{line.upper()}!\nother words stay in this text", "x"), (3, f"short\n{line}", "x"),
         (4, None, "x"), (5, "short", "x"), (6, "", "x")], SCHEMA)
    got = {r.doc_id: r.text for r in lines.without_repeats(docs).collect()}
    assert got == {1: f"first of all lines here\n{line}", 2: "other words stay in this text", 3: "short", 4: None, 5: "short", 6: ""}


def test_licences(spark):
    filler = " ".join(f"t{i}" for i in range(300))
    docs = spark.createDataFrame(
        [(1, f"{filler} Licensed under the\nApache License, version 2.0. {filler}"), (2, filler), (3, None), (4, "released under the MIT licence"),
         (5, "Released under the MIT License.")], "doc_id long, text string")
    assert {(r.doc_id, r.licence, r.first_word <= 300) for r in licences.licences(docs).collect()} == {(1, "Apache-2.0", True), (5, "MIT", True)}


def test_licence_texts_and_headers(spark):
    gnu = ("you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n * the Free Software Foundation{} "
           "either version {} of the License, or\n * (at your option) any later version.")
    bsd = ("2. Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other materials provided "
           "with the distribution.\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
    third = ("3. Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived from "
             "this software without specific prior written permission.\n")
    texts = {
        "MIT": ["This project is Licensed under the MIT License - see LICENSE", "made available under the terms of the MIT license",
                "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
                "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
                "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons"],
        "GPL-3.0": [gnu.format("General Public License", ",", 3), "It is distributed under the GNU General Public License v3.0"],
        "GPL-2.0": [gnu.format("General Public License", ";", 2)], "LGPL-3.0": [gnu.format("Lesser General Public License", ",", 3)],
        "LGPL-2.1": [gnu.format("Lesser General Public License", ";", 2.1)], "AGPL-3.0": [gnu.format("Affero General Public License", ",", 3)],
        "BSD-2-Clause": [bsd.format("")], "BSD-3-Clause": [bsd.format(third)], "Apache-2.0": ["// SPDX-License-Identifier: Apache-2.0"],
        "CC-BY-SA-4.0": ["Photos are available under a Creative Commons Attribution-ShareAlike 4.0 International License."],
        None: ["The museum is open to the public under the terms of the city council", "a licence to fish in the river"]}
    rows = [(name, text) for name, held in texts.items() for text in held]
    got = licences.licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(i, name) for i, (name, _) in enumerate(rows) if name}


def test_normal_lines():
    norms = lines.normal_lines("One TWO three, one two 345\n\nÄpfel – und Birnen _ und Äpfel und Birnen")
    assert norms == [b"one two three one two 000", b"", "äpfel und birnen und äpfel und birnen".encode()]


def test_bands_do_not_depend_on_other_lines():
    norms = [b"one two three one two 000", "äpfel und birnen und äpfel".encode(), b"a b c d e", b"lang " * 300 + b"word"]
    assert [lines.bands([n]).tolist()[0] for n in norms] == lines.bands(norms).tolist()


def test_unrelated_lines_seldom_share_a_band():
    """Lines of the same few made-up words; pairs that meet by chance grow with the square of their number."""
    draw = random.Random(3)
    words = ["".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randrange(1, 4))) for _ in range(300)]
    keys = lines.bands([" ".join(draw.choices(words, k=40)).encode() for _ in range(5000)])
    shared = collections.Counter(keys.ravel().tolist()).values()
    assert sum(n * (n - 1) // 2 for n in shared) < 500


def test_lines_with_changed_words_are_found(spark):
    """Nearly all lines that edit distance alone accepts are found, whatever their length."""
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randrange(3, 10))) for _ in range(3000)]
    rows = []
    for k in range(300):
        line = [draw.choice(words) for _ in range((10, 20, 50, 100)[k % 4])]
        copy = list(line)
        for _ in range(max(1, len(line) // 12)):
            copy[draw.randrange(len(line))] = draw.choice(words)
        rows += [(2 * k, " ".join(line)), (2 * k + 1, " ".join(copy))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = docs.selectExpr("doc_id div 2 as pair", "text").groupBy("pair").agg(F.min("text").alias("a"), F.max("text").alias("b"))
    near = {r.pair for r in pairs.where("100 * levenshtein(a, b) <= 15 * greatest(length(a), length(b))").collect()}
    found = {r.doc_id // 2 for r in lines.repeated_lines(docs).where("not kept").collect()}
    assert len(near) > 200 and found <= near and len(found) >= 0.97 * len(near)


def test_lines_of_rows_that_share_a_doc_id(spark):
    line, own = "the river rose in the night and fell", "a line that no other text of all these has"
    rows = [(1, line, 7), (1, f"{line}\n{own}", 8), (None, f"{own} twice over indeed\nx", 9), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _dropped int").coalesce(1)
    got = sorted(map(tuple, lines.without_repeats(docs).collect()), key=lambda r: r[2])
    assert got == [(None, None, 1), (1, line, 7), (1, own, 8), (None, f"{own} twice over indeed\nx", 9)]
