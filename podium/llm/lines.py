"""Delete passages of lines that a document shares with an earlier one, by patience alignment.

Neighbouring lines that together have at least 10 words form a run, across blank lines too.  Each run is hashed, and a hash
that several documents have points to the earliest of them.  A document is aligned with each
earlier document that its runs point to: runs that continue each other in both documents join
into blocks, and of the blocks that keep their order, patience sorting finds those with the most
words.  They are deleted from the later document, so every passage stays in the first
document that has it.

Longer runs are hashed too, up to the whole text.  They point to the document that has the lines in
the same order, even if other documents had each of the lines before.

A run has one earliest document however often it occurs, so the work grows with the number of
runs, not with the pairs of documents that share one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.corpus import WORD, read_table
from podium.llm.words import SPACED_WORDS, blocks, mix, run_hashes, split_words

#: Shorter common blocks stay: they are more likely phrases than copied passages.
MIN_WORDS = 10


def _runs(counts: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of lines start and end, given each line's words and the text it belongs to.

    Any passage of enough words within a text is covered by runs inside it: the shortest from
    each line on and up to each line, and those of 4, 16, 64 ... lines and of the whole text.
    """
    lines = np.arange(len(counts))
    total = np.append(0, np.cumsum(counts))
    low, high = np.searchsorted(text, text), np.searchsorted(text, text, side="right")
    starts = [lines, np.searchsorted(total, total[1:] - MIN_WORDS, side="right") - 1, low]
    ends = [np.searchsorted(total, total[:-1] + MIN_WORDS), lines + 1, high]
    size = 4
    while size < (high - low).max(initial=0):
        starts.append(lines)
        ends.append(lines + size)
        size *= 4
    start, end = np.concatenate(starts), np.concatenate(ends)
    low, high = np.tile(low, len(starts)), np.tile(high, len(starts))
    inside = (start >= low) & (end <= high)
    start, end = start[inside], end[inside]
    long = total[end] - total[start] >= MIN_WORDS
    pairs = np.unique(start[long] * (len(counts) + 1) + end[long])
    return pairs // (len(counts) + 1), pairs % (len(counts) + 1)


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's runs: hash, first word, number of words, first and last line."""
    for batch in batches:
        for block in blocks(batch, "text"):
            words = split_words(block["text"], SPACED_WORDS)
            offsets = np.append(0, np.cumsum(
                [len((t or "").encode("utf-8", "surrogatepass"))
                 for t in block["text"].to_pylist()]))
            breaks = np.flatnonzero(words.data == ord("\n"))
            # A line starts at each text's first byte and after each line break.
            starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
            text = np.repeat(np.arange(block.num_rows),
                             np.diff(np.searchsorted(breaks, offsets)) + 1)
            first_word = words.first
            words.first = np.searchsorted(words.starts, np.append(starts, offsets[-1]))
            counts = words.counts()
            first_line = np.searchsorted(text, np.arange(block.num_rows))
            place = np.arange(len(text)) - first_line[text]
            full = np.flatnonzero(counts)
            # Runs go on across blank lines.
            start, end = _runs(counts[full], text[full])
            hashes = run_hashes(words.text_hashes()[full], start, end)
            start, last = full[start], full[end - 1]
            # A run that a text repeats counts as another one each time.
            order = np.lexsort([start, hashes, text[start]])
            start, last, hashes = start[order], last[order], hashes[order]
            new = np.ones(len(start), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[start][1:] != text[start][:-1])
            at = np.arange(len(start))
            hashes = mix(hashes + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64))
            owner = pa.array(text[start])
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].take(owner), block["content"].take(owner),
                 pa.array(hashes.view(np.int64)),
                 pa.array(words.first[start] - first_word[text[start]]),
                 pa.array(words.first[last + 1] - words.first[start]),
                 pa.array(place[start]), pa.array(place[last])],
                ["doc_id", "content", "run", "word", "words", "line", "last_line"])


def aligned_blocks(runs: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int]]:
    """First and last lines of the blocks that a document shares, in order, with another.

    ``runs`` gives, for each common run, its first word in the one and in the other document, its
    number of words, and its first and last line in the one.
    """
    joined: list[list[int]] = []
    for one, two, words, line, last in sorted(runs, key=lambda r: (r[1] - r[0], r[0])):
        if joined and joined[-1][1] - joined[-1][0] == two - one and one <= joined[-1][2]:
            joined[-1][2] = max(joined[-1][2], one + words)
            joined[-1][4] = max(joined[-1][4], last)
        else:
            joined.append([one, two, one + words, line, last])
    # For each place in the other document where a chain of blocks may end: the heaviest one.
    places: list[int] = []
    chains: list[tuple] = []
    reached = 0
    for one, two, end, line, last in sorted(joined, key=lambda b: (b[0], -b[2])):
        if end <= reached:  # part of a longer block
            continue
        reached = end
        at = bisect_left(places, two)
        before = chains[at - 1] if at else None
        weight = end - one + (before[0] if before else 0)
        if at < len(places) and places[at] == two and chains[at][0] >= weight:
            continue
        stop = at
        while stop < len(places) and chains[stop][0] <= weight:
            stop += 1
        places[at:stop], chains[at:stop] = [two], [(weight, line, last, before)]
    found = []
    chain = chains[-1] if chains else None
    while chain:
        _, line, last, chain = chain
        found.append((line, last))
    return found[::-1]


def _removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line of a document up to the last repeated one, whether a repeated block has it."""
    for batch in batches:
        repeated = []
        for runs in batch["runs"].to_pylist():
            partners = defaultdict(list)
            for run in runs:
                partners[run["earliest"]].append(
                    (run["word"], run["there"], run["words"], run["line"], run["last_line"]))
            gone = np.zeros(max(run["last_line"] for run in runs) + 1, bool)
            for common in partners.values():
                for line, last in aligned_blocks(common):
                    gone[line:last + 1] = True
            repeated.append(gone.tolist())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["content"], pa.array(repeated, pa.list_(pa.bool_()))],
            ["doc_id", "content", "repeated"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete passages of whole lines that an earlier document (smaller ``doc_id``) has.

    Returns the columns of ``docs`` as a struct ``row``, one per row, with the remaining ``text``
    and the numbers of ``removed`` lines, counted from 0.  Lines are equal if their words are;
    blank lines are never removed, and neither are blocks of fewer than 10 words.

    A null text stays null, and a copy of an earlier document is left with an empty text or
    blank lines.  Rows that repeat an id, or have none, are not compared with each other.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    key = [texts.schema["doc_id"], texts.schema["content"]]
    runs = texts.where("doc_id is not null").mapInArrow(_run_rows, T.StructType([
        *key, *[T.StructField(name, T.LongType())
                for name in ("run", "word", "words", "line", "last_line")]]))
    earliest = runs.groupBy("run").agg(
        F.min(F.struct("doc_id", "word")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last").select("run", F.col("first.doc_id").alias("earliest"),
                                      F.col("first.word").alias("there"))
    shared = runs.join(earliest, "run").where("earliest < doc_id").groupBy(
        "doc_id", "content").agg(F.collect_list(F.struct(
            "earliest", "there", "word", "words", "line", "last_line")).alias("runs"))
    removals = shared.mapInArrow(_removals, T.StructType(
        [*key, T.StructField("repeated", T.ArrayType(T.BooleanType()))]))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("content"))
    split = F.split("row.text", "\n")

    def gone(line: Column, at: Column) -> Column:
        return F.coalesce(F.get("repeated", at), F.lit(False)) & line.rlike(WORD)

    kept = F.array_join(F.filter(split, lambda line, at: ~gone(line, at)), "\n")
    removed = F.array_compact(F.transform(split, lambda line, at: F.when(gone(line, at), at)))
    unchanged = F.col("repeated").isNull()
    return rows.join(removals, ["doc_id", "content"], "left").select(
        "row", F.when(unchanged, F.col("row.text")).otherwise(kept).alias("text"),
        F.when(unchanged, F.array().cast("array<int>")).otherwise(removed).alias("removed"))


def run_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines they share with earlier ones.

    Returns (doc_id, text, n_removed, removed): the remaining text and the removed lines' numbers.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "text", F.size("removed").cast("long").alias("n_removed"), "removed")
