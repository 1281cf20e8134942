"""Collocations, quality votes and hard negatives against plain versions on made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import hard_negatives, phrases, quality


def plain_collocations(rows, min_count: int, most: int) -> list[tuple]:
    """What the texts' phrases are by counting each of them in a dictionary."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts[lang][tuple(words[k:k + size])] += 1
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {p[k:k + size] for p, a in frequent.items() for size in range(2, len(p))
                  for k in range(len(p) - size + 1) if 100 * a >= 80 * own[p[k:k + size]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k)
                                 for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, so that many phrases repeat; odd ones among them."""
    rng = np.random.default_rng(3)
    words = ["New", "york", "city", "of", "the", "é", "a-b", "SUM", "x y", "end."]
    chance = 1 / np.arange(1, 11)
    rows = [(lang, " ".join(rng.choice(words, 40, p=chance / chance.sum())).replace(" of", ", of", 1))
            for lang in ("aa", "bb", None) for _ in range(30)]
    rows += [("aa", "new york city hall\n" * 50), ("aa", "new york city hall\n" * 50), ("bb", None),
             ("bb", ""), ("cc", " \t."), ("aa", "again " * 30_000), ("und", "the end of\x0bthe end")]
    return rows


@pytest.mark.parametrize("ranks", [8192, 3])
def test_collocations(spark, texts, monkeypatch, ranks):
    monkeypatch.setattr(phrases, "RANKS", ranks)
    docs = spark.createDataFrame(texts, "lang string, text string").withColumn("n", F.lit("x"))
    found = phrases.collocations(docs, min_count=8, most=25)
    assert sorted(map(tuple, found.collect())) == plain_collocations(texts, 8, 25)
    assert phrases.collocations(docs.where("false")).count() == 0


@pytest.mark.parametrize("repeats", [1, 400_000])
def test_pairs_are_counted_in_dense_and_sparse_tiles(repeats):
    keys = np.arange(1, 6000, dtype=np.uint64) * np.uint64(77)
    ranks = phrases._Ranks(keys[:3000])
    rng = np.random.default_rng(0)
    one, two = rng.choice(keys, 5000), rng.choice(keys, 5000)
    one, two = (np.append(x, np.full(repeats, keys[5])) for x in (one, two))
    found = phrases.count_pairs(one, two, ranks, ranks)
    assert Counter({(a, b): n for a, b, n in zip(*(x.tolist() for x in found), strict=True)}) == Counter(
        zip(one.tolist(), two.tolist(), strict=True))


def test_quality_votes(spark):
    rng = np.random.default_rng(5)
    stems = ["ban", "dor", "mil", "tes", "gor", "fa", "lu", "ne"]

    def prose(words: int) -> str:
        return " ".join("".join(rng.choice(stems, 2)) for _ in range(words))

    # Made-up junk: shouted words, or symbols behind every word.
    good = [prose(60) for _ in range(80)]
    bad = [prose(60).upper() if k % 2 else prose(60).replace(" ", "%% ") for k in range(40)]
    rows = [(k, text, "x") for k, text in enumerate([*good, *bad])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k < 80)) for k in range(120)] + [(500, 1), (3, None)],
                                   "doc_id long, quality int")
    voters = quality.learn(docs.where("doc_id % 4 != 0"), labels)
    odd = spark.createDataFrame([(900, None, "x"), (901, "", "x"), (902, "é", "x"), (902, "é", "x"),
                                 (None, prose(50_000), "x")], docs.schema)
    found = quality.score_quality(docs.where("doc_id % 4 = 0").union(odd), voters,
                                  doc_id=F.col("doc_id")).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == 35 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.5) == (k < 80) for k in range(0, 120, 4))
    assert scores[900] == scores[901] == 0 and scores[None] >= 0.5

    nobody = quality.learn(docs, labels.where("false"))
    assert {r["score"] for r in quality.score_quality(docs, nobody).collect()} == {0}
    assert quality.score_quality(docs.where("false"), voters).count() == 0


@pytest.mark.parametrize("anchors, vectors", [(4000, 20_000), (3, 40)])
def test_hard_negatives(spark, monkeypatch, anchors, vectors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", vectors)
    rng = np.random.default_rng(7)
    values = rng.normal(0.1, 0.4, (300, 6)).round(2)
    values[100:160] = values[100]  # equal vectors tie
    rows = [(k, v.tolist(), int(k % 3)) for k, v in enumerate(values)]
    odd = [(None, [1.0] * 6, 1), (400, None, 1), (410, [1.0] * 6, None), (420, [], 1),
           (430, [float("nan")] * 6, 1), (440, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (450, [0.0] * 6, 9),
           (460, [9.0, 9.0], 1), rows[5], rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    table = table.withColumn("score", F.lit("x"))

    usable = {k: (v, label) for k, v, label in rows} | {450: ([0.0] * 6, 9)}
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, (v, _) in usable.items()}
    want = []
    for anchor in (k for k in usable if k % 10 == 0):
        score = {k: int(whole[anchor] @ v) for k, v in whole.items() if k != anchor}
        order = sorted(score, key=lambda k: (-score[k], k))
        same = [k for k in order if usable[k][1] == usable[anchor][1]][:5]
        for positive in same:
            fits = [k for k in order if usable[k][1] != usable[anchor][1]
                    and 50 * score[positive] <= 100 * score[k] <= 95 * score[positive]]
            want += [(anchor, positive, rank, k, score[positive], score[k])
                     for rank, k in enumerate(fits[:3], 1)]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0
