"""The corpus operators against brute force on small made-up rows, odd ones among them."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from podium.llm import (
    decontamination,
    embeddings,
    language,
    licenses,
    lines,
    main_text,
    mixing,
    near_duplicates,
    passages,
    toxicity,
)
from podium.plans import components as components_module
from podium.plans.components import connected_components
from podium.llm.words import PLAIN_WORDS, split_words

DOCS = "doc_id long, text string, lang string, source string, size long, row string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, so that texts share none by chance."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages and odd texts, all made up for the test."""
    base, other, common = prose(1, 200), prose(2, 150), prose(3, 60)
    near = base.copy()
    near[20] = "changed"
    return {
        1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join(near), 4: " ".join(base),
        5: " ".join(other[:70] + common + other[70:]), 6: " ".join(common + prose(4, 90)),
        7: None, 8: "", 9: " \n\t ", 10: "one two", 11: "One two", 12: "x",
        13: "again " * 400, 14: "again " * 120 + "end", 15: "é ß ü " + " ".join(common[:49]),
        16: " ".join(prose(5, 3000)), 17: "\n".join(" ".join(base[i:i + 20]) for i in range(0, 200, 20)),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa", f"s{i % 3}" if i % 4 else None, 5, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def components(nodes, links) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_words_match_regular_expressions(texts):
    column = pa.array([*texts.values(), "A-b\x00c 9é"], pa.string())
    for pattern, kind in ((r"[^\x20\x09-\x0D]+", None),
                          (r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", PLAIN_WORDS)):
        found = split_words(column, lower=True) if kind is None else split_words(column, kind, True)
        got = [found.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends, strict=True)]
        assert got == [w for t in column.to_pylist() for w in words(t, pattern, lower=True)]
        assert len(set(found.hashes.tolist())) == len(set(got))


@pytest.mark.parametrize("share", [2_000_000, 5])
def test_connected_components(spark, monkeypatch, share):
    monkeypatch.setattr(components_module, "TASK_EDGES", share)
    edges = [(i, i + 1) for i in range(1, 40)] + [(70, 60), (60, 70), (50, 50), (65, 70), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {
        **dict.fromkeys(range(1, 41), 1), 60: 60, 65: 60, 70: 60}
    assert len(found) == 43


@pytest.mark.parametrize("block", [250_000, 300])
def test_near_duplicates(docs, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets = {}
    for i, text in texts.items():
        own = words(text, lower=True)
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = components(sets, links)
    found = near_duplicates.near_duplicates(docs).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), root[i], root[i] == i) for i in sets}
    assert root[3] == 1 and root[11] == 10


def test_sketches_estimate_similarity_and_fill_every_coordinate():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**63, 1500).astype(np.uint64)
    one, two, single = near_duplicates.sketch([items[:1000], items[250:1250], items[:1]])
    assert abs((one == two).mean() - 750 / 1250) < 0.2
    assert len(set(single.tolist())) == near_duplicates.COORDINATES


def test_repeated_passages(docs, texts, monkeypatch):
    first, own = {}, {i: words(t) for i, t in texts.items()}
    for i, w in own.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    want = {}
    for i, w in own.items():
        keep = [True] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                keep[k:k + 50] = [False] * 50
        left = " ".join(x for x, k in zip(w, keep, strict=True) if k)
        want[i] = (len(w), keep.count(False), left)
    for most in (20_000, 0):  # by index, then all by hashes
        monkeypatch.setattr(passages, "MARK_WINDOWS", most)
        found = passages.drop_repeated_passages(docs).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == want
    assert want[6][1] == 60 and want[4][2] == ""


def test_line_dedup(spark):
    long, other = [" ".join(prose(i, 12)) for i in range(8)], [" ".join(prose(i, 12)) for i in range(20, 24)]
    rows = {1: long, 2: [other[0], *long[2:5], "short line", other[1]], 3: ["short line", other[2]],
            4: long, 5: [long[1], long[0]], 6: [other[3], other[3]]}
    docs = spark.createDataFrame([(i, "\n".join(r), 0) for i, r in rows.items()]
                                 + [(7, None, 0), (8, "", 0), (9, "\n\n", 0)],
                                 "doc_id long, text string, removed int")
    found = {r["id"]: r["text"] for r in lines.drop_repeated_lines(docs).select(
        F.col("row.doc_id").alias("id"), "text").collect()}
    assert found[1] == "\n".join(long) and found[4] == ""
    assert found[2] == "\n".join([other[0], "short line", other[1]])
    assert found[3] == "\n".join(rows[3]) and found[6] == "\n".join(rows[6])
    assert found[5].count("\n") == 0 and found[5] in long[:2]  # an alignment keeps the order
    assert found[7] is None and found[8] == "" and found[9] == "\n\n"


def remaining(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lines.drop_repeated_lines(docs).select("row.doc_id", "text").collect()
    return [r["text"] for r in sorted(found)]


def test_line_dedup_finds_the_document_that_was_copied(spark):
    short, long = [" ".join(prose(i, 4)) for i in range(40, 46)], [" ".join(prose(i, 12)) for i in range(50, 53)]
    # Each line stood in some other document first, alone, in another order or repeated.
    first = ["\n".join([line, " ".join(prose(60 + i, 12))]) for i, line in enumerate(short)]
    turned, refrain = "\n".join(long[::-1]), "\n".join([long[0], long[1], long[0], long[0]])
    copied = ["\n".join(short), "\n".join(long), refrain]
    found = remaining(spark, [*first, turned, *copied, *copied, "\n".join([*prose(70, 2), *short[1:5]])])
    assert found[:7] == [*first, turned] and found[7] == copied[0]
    assert found[10:13] == [""] * 3 and found[13] == "\n".join(prose(70, 2))


def test_line_dedup_across_blank_lines(spark):
    verse = [" ".join(prose(i, 4)) for i in range(80, 85)]
    texts = ["\n\n".join(verse), "\n\n".join(["own words", *verse[:4]]), "\n\n".join(verse[:2])]
    # Blank lines stay, and so do the 8 words that the last text shares.
    assert remaining(spark, texts) == [texts[0], "own words" + "\n" * 4, texts[2]]


def test_benchmark_contamination(spark, docs, texts):
    items = {1: " ".join(prose(1, 200)[30:50]), 2: " ".join(prose(3, 60)[:13]).upper(), 3: "ONE, two!",
             4: None, 5: "...", 10: " ".join(prose(1, 200)[30:50]), 6: "never seen"}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for i, text in items.items():
        w = words(text, pattern, lower=True)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    want = {}
    for i, text in texts.items():
        w, hit, found = words(text, pattern, lower=True), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if known := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= known
        want[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contamination(docs, benchmark).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want
    assert want[1][2] == ["1", "10"] and want[10][3]


@pytest.mark.parametrize(("block", "cells", "large"), [(2000, 1024, 16_000), (7, 1024, 16_000), (7, 3, 10)])
def test_embedding_near_duplicates(spark, monkeypatch, block, cells, large):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    monkeypatch.setattr(embeddings, "MAX_CELLS", cells)
    monkeypatch.setattr(embeddings, "LARGE_CELL_ROWS", large)
    monkeypatch.setattr(embeddings, "CELL_ROWS", 15)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 6))
    vectors = np.vstack([centers[rng.integers(0, 12, 90)] + rng.normal(0, 0.12, (90, 6)),
                         np.repeat(centers[:1], 9, axis=0)])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in np.argwhere(unit @ unit.T >= 0.98).tolist() if a != b and a % 2 == b % 2]
    odd = [(200, None, 0), (201, [0.0] * 6, 0), (202, [float("nan")] * 6, 0), (203, [], 0),
           (204, [None] * 6, 0), (205, rows[0][1], None), (206, [float("inf")] * 6, 0), (207, [1.0], 0)]
    root = components([r[0] for r in rows + odd], links)
    want = {(i, sum(a == i for a, _ in links), root[i], root[i] == i) for i in root}
    found = embeddings.near_duplicates(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_large_cells_are_cut_without_losing_a_pair(spark, monkeypatch):
    """Every pair of similar vectors meets in exactly one part of one cell."""
    monkeypatch.setattr(embeddings, "CELL_ROWS", 10)
    monkeypatch.setattr(embeddings, "LARGE_CELL_ROWS", 20)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    # All vectors are in cell 0, every fifth as a visitor.
    visits = spark.createDataFrame(
        [(i, 1, 0, v.tolist(), 3, 0, int(i % 5 == 0)) for i, v in enumerate(vectors)],
        "node long, copies long, label int, vector array<double>, width int, cell int, away int")
    rows = embeddings._cut_large_cells(visits, 0.98).collect()
    assert len({r["part"] for r in rows}) > 5 and len(rows) < 300 * 15
    met = Counter()
    for part in {r["part"] for r in rows}:
        inside = [(r["node"], r["away"]) for r in rows if r["part"] == part]
        met.update((a, b) for a, x in inside for b, y in inside if a < b and not x & y)
    similar = {(a, b) for a, b in np.argwhere(vectors @ vectors.T >= 0.98).tolist()
               if a < b and (a % 5 or b % 5)}
    assert similar and all(met[pair] == 1 for pair in similar)


def test_mixing_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), source) for i, source in
            enumerate(["a"] * 600 + ["b"] * 100 + [None] * 300)] + [(2000, None, "c"), (2001, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.schedule(docs).select("row.doc_id", "row.source", "size", "source_size", "target",
                                         F.size("finishes").alias("copies")).collect()
    sizes = {s: sum((len((t or "").split())) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    # Weights 5, 2, 1, 5: b fills up first, and a and the nameless source share the rest equally.
    total = 1.5 * sum(sizes.values())
    capped = {"b": 2 * sizes["b"], "c": 0}
    half = (total - sum(capped.values())) / 2
    nameless = min(half, 2 * sizes[None])
    want = capped | {None: nameless, "a": total - sum(capped.values()) - nameless}
    for source, target in want.items():
        own = [r for r in found if r["source"] == source]
        assert all(r["target"] == pytest.approx(target) for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 7
    assert len(found) == len(rows) and max(r["copies"] for r in found) <= 2
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "served_at"] and mixed.count() == sum(r["copies"] for r in found)


def test_language_identification_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    syllables = {"aa": ["the", "ing", "ow", "er"], "bb": ["sch", "ung", "ei", "ü"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(15)), lang)
            for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (99, "12 !", "aa"), (98, None, None), (97, "", "bb")],
                                 "doc_id long, text string, lang string")
    prototypes = language.learn_prototypes(docs.where("doc_id < 40"))
    found = language.identify(docs, prototypes, doc_id=F.col("doc_id")).collect()
    got = {r["doc_id"]: r for r in found}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0) for i in (97, 98, 99))
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <nav><ul><li><a href=/>Home</a><li>More</ul></nav><div class="cookie-notice">We use cookies.</div>
      <script>var a = "</p>";</script><article><header><h1>A  title</h1></header><p>First &amp; <b>bold</b>
      text<br>on&nbsp;two lines.<p>Second.<aside>See also</aside><form><input><label>Mail</label></form>
      <div class="comments"><p>A reader's long comment that looks like any other text here.</p></div>
      </article><div id="ad-1">Buy now, this is a long advert with a full sentence in it.</div>
      <footer>&copy; Someone</footer></body></html>"""
    assert main_text.main_text(page) == "A title\n\nFirst & bold text on two lines.\n\nSecond."
    assert [main_text.main_text(t) for t in (None, "", "<nav>x</nav>", "<p")] == [""] * 4


def test_main_text_keeps_sections_named_like_boilerplate():
    page = """<body><main><h1 id="search">Search</h1><section id="social-impact"><h2 id="related-work">Related
      work</h2><p><a id="notice" class="share" href="#n">Notices</a> are short.</p></section><section id="search">
      <p>Found.</p></section><div id="ad-12"><p>Buy this now, it is a very good offer for all.</p></div>
      <section id="comments"><p>I liked this article very much, thank you.</p></section></main></body>"""
    assert main_text.main_text(page) == "Search\n\nRelated work\n\nNotices are short.\n\nFound."


def test_neighbours_correct_the_classifier():
    """Without telling elements or names, blocks are judged by length and links, and by what is around."""
    long = "This is a sentence of the article, long enough to be taken for one without any doubt at all." * 2
    links = "".join(f"<div><a href='/{k}'>A link to another page of this site</a></div>" for k in range(4))
    page = f"<div>{links}</div><div><div>{long}</div><div>so far</div><div>{long}</div></div><div>{links}</div>"
    found = main_text.page_blocks(page)
    assert [b.text for b in found if main_text.content_score(b) > 0] == [long, long]
    assert main_text.main_text(page) == f"{long}\n\nso far\n\n{long}"


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", "<article>é 1</article>", 7), (1, None, None, 7), (None, "v", "", 7)],
                                  "page_id long, url string, html string, n_chars int")
    assert sorted(map(tuple, main_text.extract_main_text(pages).collect()), key=str) == [
        (1, "u", "é 1", 3), (1, None, "", 0), (None, "v", "", 0)]
    assert main_text.extract_main_text(pages.where("false")).count() == 0


def test_main_text_keeps_formulas():
    page = """<article><p>The root, where <math><semantics><mrow><mi>x</mi><mo>=</mo><msqrt><mn>2</mn></msqrt></mrow>
      <annotation encoding="application/x-tex">x=\\sqrt 2</annotation><annotation-xml><apply><eq/><ci>x</ci></apply>
      </annotation-xml></semantics></math> is meant.</p></article>"""
    assert main_text.main_text(page) == "The root, where x=2 is meant."


def test_minimum_cut_matches_all_labellings():
    rng = np.random.default_rng(1)
    for _ in range(30):
        scores = rng.normal(0, 2, 7).tolist()
        edges = {(a, b): float(rng.random() * 2) for a in range(7) for b in range(a + 1, 7)
                 if rng.random() < 0.4}

        def cost(labels, scores=scores, edges=edges):
            wrong = sum(abs(s) for s, x in zip(scores, labels, strict=True) if x != (s > 0))
            return wrong + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_license_scan(spark):
    permission = licenses.TEMPLATES["MIT permission"].split()
    edited = permission[:40] + ["really"] + permission[41:60] + permission[61:]
    docs = spark.createDataFrame(
        [(1, "Some text. Released under the MIT License."), (2, " ".join(prose(1, 9) + edited)),
         (3, "Released under another license"), (4, None), (5, "")], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]): r for r in licenses.find_licenses(docs).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT permission")}
    assert (found[1, "MIT"]["first_word"], found[1, "MIT"]["end_word"]) == (2, 7)
    assert found[2, "MIT permission"]["first_word"] == 9
    assert 0.95 < found[2, "MIT permission"]["coverage"] < 1


def test_license_scan_finds_many_copies(spark):
    text = " ".join(licenses.TEMPLATES["MIT permission"].split())
    half = " ".join(text.split()[:50])
    docs = spark.createDataFrame([(1, " ".join([text, "and"] * 3000 + [half]))], "doc_id long, text string")
    found = licenses.find_licenses(docs, {"MIT permission": text}).collect()
    assert Counter(r["coverage"] == 1 for r in found) == {True: 3000, False: 1}
    size = len(words(text, "[a-z0-9]+", lower=True))
    assert {r["first_word"] % (size + 1) for r in found} == {0}


def test_languages_of_wide_alphabets_are_counted_in_parts():
    rng = np.random.default_rng(4)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 1500))) for _ in range(250)]
    rows = pa.RecordBatch.from_pydict({"text": texts})
    parts = [part for part in language._counted_slices(rows)]
    assert sum(r.num_rows for r, _ in parts) == 250
    assert max(counts.size for _, (counts, _, _) in parts) <= language._MOST_COUNTS
    assert all(counts.sum() == 1500 * len(counts) for _, (counts, _, _) in parts)


def test_license_scan_reports_parts(spark):
    text = words(licenses.TEMPLATES["MIT permission"], "[a-z0-9]+", lower=True)
    most, own = text[:len(text) * 8 // 10], prose(90, 300)
    docs = spark.createDataFrame([
        (1, " ".join(own[:5] + most + own[5:30])), (2, " ".join(text[:50] + own + text[50:])),
        (3, " ".join(text + own + text)), (4, " ".join(own + text[:12]))], "doc_id long, text string")
    found = [(r["doc_id"], round(r["coverage"], 1), r["first_word"], r["end_word"]) for r in
             licenses.find_licenses(docs).where("license = 'MIT permission'").collect()]
    size = len(text)
    assert sorted(found) == [(1, 0.8, 5, 5 + len(most)), (2, 1, 0, size + 300), (3, 1, 0, size),
                             (3, 1, size + 300, 2 * size + 300)]


def test_license_scan_knows_common_licenses(spark):
    texts = {name: text for name, text in licenses.known_templates() if name.endswith(" text")}
    notices = {
        "MIT": "This project is licensed under the MIT License", "BSD-3-Clause": "Available under the 3-clause BSD license.",
        "LGPL": "It is distributed under the GNU Lesser General Public License.", "MPL-2.0": "SPDX-License-Identifier: MPL-2.0",
        "GPL-2.0": "Released under the GNU GPL v2, see COPYING", "Unlicense": "// SPDX-License-Identifier: Unlicense"}
    rows = [*texts.items(), *notices.items()]
    docs = spark.createDataFrame([(i, " ".join(prose(i, 9)) + " " + t) for i, (_, t) in enumerate(rows)],
                                 "doc_id long, text string")
    found = {(r["doc_id"], r["license"]): r["coverage"] for r in licenses.find_licenses(docs).collect()}
    assert len(texts) == 11 and all(found[i, name] == 1 for i, (name, _) in enumerate(rows))
    assert all(sum(doc == i for doc, _ in found) == 1 for i in range(len(texts), len(rows)))


def test_toxicity_gradients_and_held_out_accuracy(spark):
    # Made-up words stand for insults: every form of the stem "zorg" is one.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(1400):
        text = prose(1000 + i, 30)
        if i % 2:
            for at in rng.integers(0, 30, 3):
                text[int(at)] = "zorg" + prose(i, 1)[0][:2]
        rows.append((i, " ".join(text), i % 2))
    toxic = np.array([r[2] == 1 for r in rows])
    weights = toxicity.train([r[1] for r in rows[:1200]], toxic[:1200])
    docs = spark.createDataFrame([*rows, (1900, None, 0), (1901, "", 0)], "doc_id long, text string, score int")
    found = {r["doc_id"]: r["score"] for r in
             toxicity.score_toxicity(docs, weights, doc_id=F.col("doc_id")).collect()}
    assert np.mean([(found[i] >= 0.5) == toxic[i] for i in range(1200, 1400)]) > 0.9
    assert found[1900] == found[1901] == 0

    windows = toxicity.Windows(split_words(pa.array([rows[1][1]]), PLAIN_WORDS, True))
    exact = {name: w.astype(np.float64) for name, w in toxicity.new_weights(3).items()}
    trace: dict = {}
    slope = np.ones(len(toxicity.forward(exact, windows, trace)))
    for name, grad in toxicity.backward(exact, windows, trace, slope).items():
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        moved = {k: w.copy() for k, w in exact.items()}
        moved[name][place] += 1e-2
        up = toxicity.forward(moved, windows).sum()
        moved[name][place] -= 2e-2
        assert (up - toxicity.forward(moved, windows).sum()) / 2e-2 == pytest.approx(
            grad[place], rel=0.05, abs=1e-3), name


def test_toxicity_learns_from_long_texts(spark):
    # Made-up words stand for insults, as above.
    rows = [(i, " ".join(prose(3000 + i, 700) + ["zorg" + prose(i, 1)[0][:2]] * (40 * (i % 2))), i % 2)
            for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.learn(docs.where("doc_id < 20"), docs.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, weights, toxic=F.col("toxic")).collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in found)
    clean = " ".join(" ".join(prose(9000 + i, 700)) for i in range(100))
    insult = " ".join(["zorgab", "zorgcd"] * 8)
    long = spark.createDataFrame([(0, clean), (1, f"{clean} {insult} {clean}")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in
              toxicity.score_toxicity(long, weights, doc_id=F.col("doc_id")).collect()}
    assert scores[0] < 0.5 <= scores[1]
    nothing = toxicity.learn(docs.where("doc_id < 0"), docs.select("doc_id", "toxic"))
    assert {r["score"] for r in toxicity.score_toxicity(docs, nothing).collect()} == {0}


def test_folds_use_the_checksum_of_the_decimal_id(spark):
    from podium.llm.corpus import id_remainder
    rows = spark.range(20).select("id", id_remainder("id", 3).alias("fold")).collect()
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 3 for r in rows)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates.near_duplicates(none), passages.drop_repeated_passages(none),
                  lines.drop_repeated_lines(none), decontamination.contamination(none, items),
                  mixing.mix(none), licenses.find_licenses(none),
                  language.identify(none, language.learn_prototypes(none)),
                  embeddings.near_duplicates(spark.createDataFrame(
                      [], "vec_id long, embedding array<float>, label int"))):
        assert found.count() == 0
    assert decontamination.contamination(docs, items).where("contaminated").count() == 0
