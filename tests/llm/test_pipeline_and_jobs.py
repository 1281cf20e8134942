"""The corpus pipeline and the jobs over a source folder, on one small made-up corpus."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm import decontamination, language, mixing, near_duplicates, passages, quality, toxicity
from podium.llm.corpus import read_table

LETTERS = {"aa": "abcdefgh", "bb": "qrstuvwx"}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    """Made-up words over the letters of a made-up language."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(LETTERS[lang]), 5)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, scratch) -> str:
    """A source folder: clean documents, and one document for every stage to find."""
    rows = [(i, prose(i, 80, ("aa", "bb")[i % 2]), ("aa", "bb")[i % 2], f"s{i % 3}") for i in range(60)]
    exam = prose(999, 40)
    lines = "\n".join(prose(500 + k, 12) for k in range(4))
    rows += [
        (100, prose(100, 80, "bb"), "aa", "s0"),  # declared in the wrong language
        (101, "", "aa", "s0"), (102, None, "aa", "s0"), (103, "12 34", "aa", "s0"),  # no language
        (104, f"{lines}\n{prose(104, 30)}", "aa", "s1"), (105, f"{prose(105, 30)}\n{lines}", "aa", "s1"),
        (106, rows[6][1].replace(" ", "  ", 1) + " " + prose(106, 2), "aa", None),  # near copy of 6
        (107, f"{prose(107, 30)} {exam}", "aa", "s2"),  # contains a benchmark item
    ]
    folder = f"{scratch}/corpus"
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("exam", exam), ("other", prose(998, 40))], "item_id string, text string"
                          ).write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_clean_documents_and_the_serving_order(spark, corpus):
    docs, kept = read_table(spark, corpus, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), "stage")
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    first, second, third, last = kept.values()
    assert set(first) == {*range(60), 104, 105, 106, 107}
    assert set(second) == set(first) and second[105] == prose(105, 30)
    assert set(third) == set(second) - {106} and set(last) == set(third) - {107}

    mixed = corpus_pipeline.run(spark, corpus)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "served_at"]
    rows = mixed.orderBy("served_at").collect()
    assert {r["doc_id"] for r in rows} <= set(last) and max(Counter(r["doc_id"] for r in rows).values()) <= 2
    # The sources share the words 5 : 2 : 1, in the first half of the mix as well.
    for part in (rows, [r for r in rows if r["served_at"] <= 0.5]):
        words = Counter()
        for r in part:
            words[r["source"]] += len(r["text"].split())
        assert words["s0"] > words["s1"] > 0


def test_jobs_return_a_row_for_every_document(spark, corpus):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, corpus, "documents").collect()}
    found = {job: {r["doc_id"]: r for r in job(spark, corpus).collect()} for job in (
        near_duplicates.run_near_duplicate_documents, language.run_language_identification,
        passages.run_repeated_passages, decontamination.run_benchmark_contamination,
        mixing.run_mix_sources, toxicity.run_toxicity, quality.run_quality)}
    assert all(rows.keys() == texts.keys() for rows in found.values())
    near, lang, left, items, mixed, toxic, good = found.values()

    def fold(i: int, folds: int) -> int:
        return zlib.crc32(str(i).encode()) % folds

    assert all(r["held_out"] == (fold(i, 3) == 1) for i, r in lang.items())
    assert all(r["held_out"] == (fold(i, 5) == 0) for rows in (toxic, good) for i, r in rows.items())
    assert near[106]["component_id"] == 6 and not near[106]["kept"] and near[6]["kept"]
    assert lang[100]["lang_pred"] == "bb" and lang[102]["lang_pred"] == lang[103]["lang_pred"] == "und"
    assert left[102]["kept_sha256"] == hashlib.sha256(b"").hexdigest()
    assert left[106]["n_removed"] == 80 and left[6]["n_removed"] == 0
    assert left[106]["kept_sha256"] == hashlib.sha256(prose(106, 2).encode()).hexdigest()
    assert (items[107]["n_hit"], items[107]["n_items"], items[107]["contaminated"]) == (40, 1, True)
    assert items[107]["items_sha256"] == hashlib.sha256(b"exam").hexdigest()
    assert all(r["size"] == len((texts[i] or "").split()) and r["taken"] in (0, r["size"], 2 * r["size"])
               for i, r in mixed.items())
    for source in {r["source_size"] for r in mixed.values()}:
        taken = sum(r["taken"] for r in mixed.values() if r["source_size"] == source)
        target = next(r["target"] for r in mixed.values() if r["source_size"] == source)
        assert abs(taken - target) <= 100
