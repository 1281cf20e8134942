"""Remove passages that documents share with earlier ones, found with FM-indexes.

A passage is a run of at least 50 words.  Each window of 50 words is represented by the smallest
hash among its runs of 8 words, its mark; equal windows have equal marks.  Windows
whose mark no other document has cannot repeat and are left out.  The rest is dealt by mark, so all
windows that can be equal meet in one shard.

Each shard is indexed with a compressed FM-index: the Burrows-Wheeler transform of its words in a
wavelet tree of bit vectors.  The shard's documents are streamed through it by backward search.
At each word the search keeps the places that match the next 50 words, and a window is
reported if the earliest document among them is not its own.

Later copies of a whole document need no search.  A mark of more windows than one index may hold
is matched window by window on 128-bit hashes, so no shard grows with the copies of a passage: the
earliest document of each window is found first, and every other occurrence is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.corpus import read_table, stored
from podium.llm.words import Words, blocks, split_words

WINDOW_WORDS = 50
MARK_WORDS = 8
#: Words that one index aims to hold, and the most windows of one mark that go into it.
SHARD_WORDS = 400_000
MARK_WINDOWS = 20_000


def _marks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and mark of every window of 50 words."""
    starts, hashes = words.windows(MARK_WORDS)
    at = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    at[starts] = hashes
    left, reach = WINDOW_WORDS - MARK_WORDS + 1, 1
    while left > reach:  # minima over 1, 2, 4, ... runs
        at[:-reach] = np.minimum(at[:-reach], at[reach:])
        left, reach = left - reach, 2 * reach
    full, _ = words.windows(WINDOW_WORDS)
    return full, np.minimum(at[full], at[full + left - 1] if len(full) else at[full])


class FMIndex:
    """Backward search over a text of small integers, in blocks of packed bits."""

    def __init__(self, text: np.ndarray, depth: int):
        """``text`` uses 0 as separator; matches are told apart up to ``depth`` symbols."""
        rank, reach, ranks = text.astype(np.int64), 1, []
        while True:  # order of suffixes by their first 1, 2, 4, ... symbols
            ranks.append(rank)
            if reach > depth:
                break
            later = np.append(rank[reach:], np.zeros(min(reach, len(rank)), np.int64))
            _, rank = np.unique(rank * (rank.max() + later.max() + 1) + later, return_inverse=True)
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        # Where the first depth - 1 symbols change between neighbouring suffixes.
        half = 1 << (depth - 1).bit_length() - 1
        padded = np.append(ranks[half.bit_length() - 1], np.full(depth, -1))
        near, far = padded[self.suffixes], padded[self.suffixes + depth - 1 - half]
        new = np.append(True, (near[1:] != near[:-1]) | (far[1:] != far[:-1]))
        bounds = np.append(np.flatnonzero(new), len(text))
        group = np.cumsum(new) - 1
        self.group_start, self.group_end = bounds[group], bounds[group + 1]

        symbols = text[self.suffixes - 1]
        self.levels = []
        for bit in range(int(text.max()).bit_length()):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(128 - len(ones) % 64, bool)),
                                 bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
            self.levels.append((packed, np.append(0, before[:-1]), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Move ends of suffix ranges to the ranges with one more ``symbol`` in front.

        The levels sort stably from the lowest bit up, so the walk ends at the place of the symbol
        in the sorted text.
        """
        for bit, (packed, before, zeros) in enumerate(self.levels):
            block = place >> 6
            mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            place = np.where(symbol >> bit & 1, zeros + ones, place - ones)
        return place


def repeated_windows(pieces: list[np.ndarray], owners: np.ndarray, size: int = WINDOW_WORDS
                     ) -> list[np.ndarray]:
    """Per piece, the starts of its windows that also start in a piece of a smaller owner.

    ``pieces`` are sequences of hashed words, each of at least ``size`` words.
    """
    lengths = np.array([len(p) for p in pieces])
    _, numbers = np.unique(np.concatenate(pieces), return_inverse=True)
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int((lengths + 1).sum()), np.int64)
    text[np.arange(lengths.sum()) + np.repeat(np.arange(len(pieces)), lengths)] = numbers + 1
    index = FMIndex(text, size)
    owner = np.repeat(owners, lengths + 1)[index.suffixes]

    order = np.argsort(-lengths, kind="stable")
    low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(text))
    found_piece, found_start = [], []
    for step in range(1, int(lengths.max()) + 1):
        active = order[:np.searchsorted(-lengths[order], -step, side="right")]
        low, high = low[:len(active)], high[:len(active)]
        if step > size:  # forget the last word of the window before
            low, high = index.group_start[low], index.group_end[low]
        symbol = text[starts[active] + lengths[active] - step]
        low, high = index.extend(symbol, low), index.extend(symbol, high)
        if step >= size:
            ranges, which = np.unique(low, return_inverse=True)
            ends = np.zeros(len(ranges), np.int64)
            ends[which] = high
            edges = np.minimum(np.stack([ranges, ends], axis=1).reshape(-1), len(owner) - 1)
            smallest = np.minimum.reduceat(owner, edges)[::2]
            last = ends == len(owner)
            smallest[last] = np.minimum(smallest[last], owner[-1])
            hit = smallest[which] < owners[active]
            found_piece.append(active[hit])
            found_start.append(lengths[active][hit] - step)
    piece, start = np.concatenate(found_piece), np.concatenate(found_start)
    order = np.lexsort([start, piece])
    return np.split(start[order], np.searchsorted(piece[order], np.arange(1, len(pieces))))


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]


def _search_shard(table: pa.Table) -> pa.Table:
    """Word ranges of a shard's documents that earlier documents have as well."""
    pieces = [np.frombuffer(p, np.uint64) for p in table["words"].to_pylist()]
    rows, first, end = [], [], []
    for row, starts in enumerate(repeated_windows(pieces, table["doc_id"].to_numpy())):
        if len(starts):
            one, last = _runs(starts + table["start"][row].as_py())
            rows += [row] * len(one)
            first += one.tolist()
            end += (last + WINDOW_WORDS).tolist()
    found = table.select(["doc_id", "content"]).take(pa.array(rows, pa.int64()))
    return found.append_column("first", pa.array(first, pa.int64())).append_column(
        "end", pa.array(end, pa.int64()))


def _document_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its number of words, 128 bits of hash over them, and its marks."""
    for batch in batches:
        for block in blocks(batch, "text"):
            words = split_words(block["text"])
            full, marks = _marks(words)
            ends = np.searchsorted(full, words.first)
            each = [np.unique(marks[a:b], return_counts=True)
                    for a, b in zip(ends[:-1], ends[1:], strict=True)]
            own = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([m for m, _ in each]).view(np.int64)),
                 pa.array(np.concatenate([n for _, n in each]))], ["mark", "windows"])
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], block["content"], pa.array(words.counts()),
                 *[pa.array(words.text_hashes(seed).view(np.int64)) for seed in (0, 1)],
                 pa.ListArray.from_arrays(
                     pa.array(np.cumsum([0, *[len(m) for m, _ in each]]).astype(np.int32)), own)],
                ["doc_id", "content", "n_words", "words1", "words2", "marks"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of documents whose marks are shared: with their words, or as single windows."""
    names = ["doc_id", "content", "mark", "start", "end", "words", "low", "high"]
    for batch in batches:
        for block in blocks(batch, "text"):
            words = split_words(block["text"])
            full, marks = _marks(words)
            ends = np.searchsorted(full, words.first)
            rows = []
            for row, known in enumerate(block["marks"].to_pylist()):
                shared = {m["mark"]: m["common"] for m in known}
                own, at = marks[ends[row]:ends[row + 1]].view(np.int64), full[ends[row]]
                cuts = np.append(np.flatnonzero(np.diff(own)) + 1, len(own)).tolist()
                for first, end in zip([0, *cuts], cuts, strict=False):
                    common = shared.get(mark := int(own[first]))
                    if common is not None:
                        a, b = int(at) + first, int(at) + end - 1 + WINDOW_WORDS
                        rows.append((row, mark, common, a - int(words.first[row]), a, b))
            common = [r for r in rows if r[2]]
            rest = [r for r in rows if not r[2]]
            text = np.array([r[0] for r in rest], np.int64)
            none = pa.nulls(len(rest), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].take(pa.array(text)), block["content"].take(pa.array(text)),
                 pa.array([r[1] for r in rest], pa.int64()),
                 pa.array([r[3] for r in rest], pa.int64()), none,
                 pa.array([words.hashes[r[4]:r[5]].tobytes() for r in rest], pa.binary()),
                 none, none], names)
            if common:
                sizes = np.array([r[5] - r[4] - WINDOW_WORDS + 1 for r in common])
                begin = np.array([r[4] for r in common])
                at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
                text = np.repeat([r[0] for r in common], sizes)
                chosen = np.searchsorted(full, at)
                low, high = (words.windows(WINDOW_WORDS, seed)[1][chosen] for seed in (0, 1))
                # A word repeated over and over gives equal windows in a row: one range of them.
                new = np.append(True, (np.diff(at) != 1) | (text[1:] != text[:-1])
                                | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at)) - 1
                text = text[first]
                none = pa.nulls(len(first), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"].take(pa.array(text)), block["content"].take(pa.array(text)),
                     none, pa.array(at[first] - words.first[text]),
                     pa.array(at[last] - words.first[text] + WINDOW_WORDS),
                     pa.nulls(len(first), pa.binary()), pa.array(low[first].view(np.int64)),
                     pa.array(high[first].view(np.int64))], names)


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated ranges, the words joined by single spaces."""
    for batch in batches:
        for block in blocks(batch, "text"):
            words = split_words(block["text"])
            copy = block["is_copy"].to_numpy(zero_copy_only=False)
            texts, removed = [], []
            for row, ranges in enumerate(block["ranges"].to_pylist()):
                first, end = words.first[row:row + 2]
                keep = np.full(end - first, not (copy[row] and end - first >= WINDOW_WORDS))
                for part in ranges or ():
                    keep[part["first"]:part["end"]] = False
                removed.append(int(len(keep) - keep.sum()))
                if not keep.any():
                    texts.append("")
                    continue
                a, b = int(words.starts[first]), int(words.ends[end - 1])
                own = words.data[a:b].tobytes().split()
                texts.append(b" ".join(w for w, k in zip(own, keep.tolist(), strict=True) if k)
                             .decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(words.counts()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word inside a run of 50 words that also starts in an earlier document.

    Takes (doc_id, text), with integer ids, and returns one row per row: (doc_id, n_words,
    n_removed, kept), where ``kept`` has the remaining words joined by single spaces.  Earlier means
    a smaller ``doc_id``; what counts is the input, not what other removals leave of it.

    Documents of fewer than 50 words, and repeats inside one document, are left as they are.  A null
    text has no words.  Rows that repeat an id are not compared with each other, and rows without an
    id keep all their words.
    """
    content = F.xxhash64("text").alias("content")
    texts = docs.select(F.col("doc_id").cast("long"), content, "text")
    rows = stored(texts.select("doc_id", "content", "text").mapInArrow(
        _document_marks, "doc_id long, content long, n_words long, words1 long, words2 long, "
        "marks array<struct<mark: long, windows: long>>"), "marks").where(f"n_words >= {WINDOW_WORDS} and doc_id is not null")
    originals = rows.groupBy("words1", "words2").agg(F.min("doc_id").alias("original"))
    linked = stored(rows.select("doc_id", "content", "words1", "words2").join(
        originals, ["words1", "words2"]).select(
        "doc_id", "content", (F.col("original") < F.col("doc_id")).alias("is_copy")).distinct(),
        "copies")
    copies = linked.where("is_copy")
    marks = rows.join(copies, ["doc_id", "content"], "left_anti").select(
        "doc_id", "content", F.inline("marks"))
    shared = marks.groupBy("mark").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        (F.sum("windows") > MARK_WINDOWS).alias("common")).where("low < high")
    wanted = marks.join(shared.select("mark", "common"), "mark").groupBy("doc_id", "content").agg(
        F.collect_set(F.struct("mark", "common")).alias("marks"))
    pieces = stored(texts.join(wanted, ["doc_id", "content"])
                    .select("doc_id", "content", "text", "marks").mapInArrow(
        _pieces, "doc_id long, content long, mark long, start long, end long, words binary, "
        "low long, high long"), "pieces")

    indexed = pieces.where("words is not null")
    size = indexed.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    shards = int(size // SHARD_WORDS) + 1
    found = indexed.withColumn("shard", F.pmod(F.xxhash64("mark"), F.lit(shards))).groupBy(
        "shard").applyInArrow(_search_shard, "doc_id long, content long, first long, end long")
    common = pieces.where("words is null")
    earliest = common.groupBy("low", "high").agg(F.min("doc_id").alias("doc_id"))
    hashed = common.join(earliest, ["low", "high", "doc_id"], "left_anti").select(
        "doc_id", "content", F.col("start").alias("first"), "end")
    ranges = found.union(hashed).groupBy("doc_id", "content").agg(
        F.collect_set(F.struct("first", "end")).alias("ranges"), F.lit(False).alias("is_copy"))
    changes = ranges.unionByName(copies.withColumn("ranges", F.lit(None).cast(
        ranges.schema["ranges"].dataType)))
    return texts.join(changes, ["doc_id", "content"], "left").select(
        "doc_id", "text", "ranges", F.coalesce("is_copy", F.lit(False)).alias("is_copy")
    ).mapInArrow(_kept_words, "doc_id long, n_words long, n_removed long, kept string")


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of all documents without passages of earlier ones, as a digest.

    Returns (doc_id, n_words, n_removed, kept_sha256).
    """
    kept = drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
