"""Find benchmark passages in training documents by winnowed fingerprints.

A window of 13 words is represented by its fingerprint: the smallest hash among its
runs of 5 words.  Equal windows have equal fingerprints, so every shared span of 13 words is
found, wherever it starts.  Fingerprints of the benchmark fill a bitmap of fixed size, which
tells each task which windows of its documents can match.  Those are joined with the
benchmark's windows on 128-bit hashes, and overlapping matches extend to the full passage.

The bitmap has the same size for any benchmark; a large one only lets more windows
through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.corpus import read_table, stored
from podium.llm.words import PLAIN_WORDS, Words, blocks, mix, split_words

WINDOW_WORDS = 13
FINGERPRINT_WORDS = 5
BITMAP_BITS = 1 << 24
#: A document is contaminated if benchmark windows cover at least one word in this many.
WORDS_PER_HIT = 20

_PAGE_BITS = 32768  # bits per value of Spark's bitmap_construct_agg


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every full window."""
    starts, grams = words.windows(FINGERPRINT_WORDS)
    at = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    at[starts] = grams
    steps = WINDOW_WORDS - FINGERPRINT_WORDS + 1
    smallest = at[:max(len(at) - steps + 1, 0)].copy()
    for shift in range(1, steps):
        np.minimum(smallest, at[shift:shift + len(smallest)], out=smallest)
    full, _ = words.windows(WINDOW_WORDS)
    return full, smallest[full]


def _short_marks(hashes: np.ndarray, size: int) -> np.ndarray:
    return mix(hashes + np.uint64(size))


def _window_rows(words: Words, size: int, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The windows of ``size`` words at ``starts``: text, start, and 128 bits of hash."""
    every, low = words.windows(size)
    _, high = words.windows(size, seed=1)
    chosen = np.searchsorted(every, starts)
    return {"text": np.searchsorted(words.first, starts, side="right") - 1, "start": starts,
            "size": np.full(len(starts), size), "low": low[chosen], "high": high[chosen]}


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of benchmark items (id, text), with the mark it sets in the bitmap."""
    for batch in batches:
        for block in blocks(batch, "text"):
            words = split_words(block["text"], PLAIN_WORDS, lower=True)
            full, marks = _fingerprints(words)
            found = [(_window_rows(words, WINDOW_WORDS, full), marks)]
            counts = words.counts()
            for size in np.unique(counts[(counts > 0) & (counts < WINDOW_WORDS)]):
                rows = _window_rows(words, int(size), words.first[:-1][counts == size])
                found.append((rows, _short_marks(rows["low"], int(size))))
            for rows, mark in found:
                yield pa.RecordBatch.from_arrays(
                    [block["item_id"].take(pa.array(rows["text"])), _signed(rows["low"]),
                     _signed(rows["high"]), pa.array(rows["size"].astype(np.int32)),
                     _signed(mark)],
                    ["item_id", "low", "high", "size", "mark"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of the benchmark's items: (item_id, low, high, size, mark).

    An item of fewer than 13 words, but at least one, is a single window of its own size.
    """
    schema = T.StructType([
        T.StructField("item_id", benchmark.schema["item_id"].dataType),
        T.StructField("low", T.LongType()), T.StructField("high", T.LongType()),
        T.StructField("size", T.IntegerType()), T.StructField("mark", T.LongType())])
    return benchmark.select("item_id", "text").mapInArrow(_item_windows, schema)


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The bitmap of all marks; its size does not depend on the benchmark."""
    bit = F.col("mark").bitwiseAND(F.lit(BITMAP_BITS - 1))
    pages = (windows.groupBy((bit / _PAGE_BITS).cast("int").alias("page"))
             .agg(F.bitmap_construct_agg(bit % _PAGE_BITS).alias("bits")).collect())
    bitmap = np.zeros((BITMAP_BITS // _PAGE_BITS, _PAGE_BITS // 8), np.uint8)
    for page, bits in pages:
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _document_matches(bitmap: np.ndarray, short_sizes: list[int]):
    """A task that lists, per document, its word count and the windows that may match."""

    def marked(marks: np.ndarray) -> np.ndarray:
        bit = marks & np.uint64(BITMAP_BITS - 1)
        return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "content", "n_words", "low", "high", "size", "starts"]
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block["text"], PLAIN_WORDS, lower=True)
                content = words.text_hashes()
                none = pa.nulls(block.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"], _signed(content), pa.array(words.counts()), none, none,
                     none.cast(pa.int32()), pa.nulls(block.num_rows, pa.list_(pa.int64()))],
                    names)
                full, marks = _fingerprints(words)
                found = [_window_rows(words, WINDOW_WORDS, full[marked(marks)])]
                for size in short_sizes:
                    starts, hashes = words.windows(size)
                    found.append(_window_rows(
                        words, size, starts[marked(_short_marks(hashes, size))]))
                rows = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
                if not len(rows["text"]):
                    continue
                keys = ("text", "size", "low", "high")
                order = np.lexsort([rows["start"], *[rows[k] for k in reversed(keys)]])
                rows = {k: v[order] for k, v in rows.items()}
                new = np.ones(len(order), bool)
                new[1:] = np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)
                first = np.flatnonzero(new)
                text = rows["text"][first]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"].take(pa.array(text)), _signed(content[text]),
                     pa.nulls(len(first), pa.int64()), _signed(rows["low"][first]),
                     _signed(rows["high"][first]), pa.array(rows["size"][first].astype(np.int32)),
                     pa.ListArray.from_arrays(
                         pa.array(np.append(first, len(order)).astype(np.int32)),
                         pa.array(rows["start"] - words.first[rows["text"]]))],
                    names)

    return match


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document benchmark items cover.

    Returns one row per row of ``docs``: (doc_id, n_words, n_hit, item_ids, contaminated).
    Words are runs of ASCII letters and digits and non-ASCII characters, compared in lower
    case.  ``n_hit`` counts the document's words inside occurrences of benchmark windows, and
    ``item_ids`` lists the items that have such a window, sorted as strings.  A document is
    contaminated if at least one word in 20 is hit.

    A null or empty text has no words and is never contaminated.  Items without words
    match nothing; items without an id are matched but not listed.  Equal items are all listed.
    Rows that repeat an id are judged each by its own text.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    short_sizes = [row["size"] for row in
                   windows.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect()]
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("content", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("low", T.LongType()), T.StructField("high", T.LongType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("starts", T.ArrayType(T.LongType()))])
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        _document_matches(_bitmap(windows), sorted(short_sizes)), schema), "document-windows")

    items = windows.groupBy("low", "high", "size").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items"))
    matches = rows.where("low is not null").drop("n_words").distinct().join(
        items, ["low", "high", "size"])
    document = ["doc_id", "content"]
    names = (matches.select(*document, F.explode("items").alias("item"))
             .groupBy(*document).agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    by_start = (Window.partitionBy(*document).orderBy("start", "end")
                .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.col("end") - F.greatest(
        "start", F.least("end", F.coalesce(F.max("end").over(by_start), F.lit(0))))
    hits = (matches.select(*document, "size", F.explode("starts").alias("start"))
            .withColumn("end", F.col("start") + F.col("size"))
            .select(*document, covered.alias("covered"))
            .groupBy(*document).agg(F.sum("covered").alias("n_hit")))
    same = (F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
            & (F.col("d.content") == F.col("h.content")))
    found = hits.alias("d").join(names.alias("h"), same, "left").select(
        "d.*", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (rows.where("low is null").alias("d").join(found.alias("h"), same, "left")
            .select("d.doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words")))
                    .alias("contaminated")))


def run_benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found in each.

    Returns (doc_id, n_words, n_hit, n_items, items_sha256, contaminated).
    """
    found = contamination(read_table(spark, source_dir, "documents"),
                          read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        "contaminated")
