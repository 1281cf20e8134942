"""Mine hard negatives for contrastive training: near vectors of another label.

Anchors are compared with all vectors in blocks of bounded size, by exact integer products.  A block
reports only what can still matter: for each anchor its best rows of the same label, then, once the
anchor's positives are known, the best rows of other labels in the window below each positive.

What the blocks report is put in order by a secondary sort: keys hold the anchor, the score from
the highest down, and the id, and each partition is sorted by them.  A task reads one anchor after
the other as a stream: a positive opens its window, and the negatives that follow are handed to all
windows they fall into.  It keeps only the open windows, never an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.corpus import stored

POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of its positive's score.
WINDOW_PERCENT = (50, 95)
#: Components are scaled by this number and rounded down, so that scores are exact integers.
SCALE = 256
#: Anchors and vectors that meet in one block.
BLOCK_ANCHORS = 4000
BLOCK_VECTORS = 20_000

_PRODUCT_ROWS = 250
_NONE = np.iinfo(np.int64).min
_SCORED = "anchor long, score long, id long, positive boolean"


class _Block:
    """The anchors and the other vectors of a block, each id once, in the order of their ids."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([(name, "ascending") for name in ("id", "label", "hash")])
        anchor = table["is_anchor"].to_numpy()
        self.table = table
        self.anchors = self._first(np.flatnonzero(anchor))
        self.others = self._first(np.flatnonzero(~anchor))
        values = table["vector"].combine_chunks().flatten().to_numpy()
        self.vectors = values.reshape(table.num_rows, -1)
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        most = float(np.abs(self.vectors).max(initial=0))
        # Products of doubles are exact below 2**53; larger ones are taken as 64-bit integers.
        self.exact = most * most * self.vectors.shape[1] < 2 ** 53

    def _first(self, rows: np.ndarray) -> np.ndarray:
        _, first = np.unique(self.table["id"].to_numpy()[rows], return_index=True)
        return rows[first]

    def products(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Some anchors at a time, with their scores against the other vectors."""
        kind = np.float64 if self.exact else np.int64
        others = self.vectors[self.others].astype(kind).T
        for start in range(0, len(self.anchors), _PRODUCT_ROWS):
            rows = self.anchors[start:start + _PRODUCT_ROWS]
            yield rows, (self.vectors[rows].astype(kind) @ others).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, count: int
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``count`` best allowed columns of every row, ties to the first: (rows, columns)."""
    left = np.where(allowed, scores, _NONE)
    rows = np.arange(len(left))
    for _ in range(min(count, left.shape[1])):
        column = left.argmax(axis=1)
        found = left[rows, column] != _NONE
        yield rows[found], column[found]
        left[rows, column] = _NONE


def _scored(found: list[tuple[np.ndarray, ...]], positive: bool) -> pa.Table:
    anchor, score, other = (np.concatenate([np.zeros(0, np.int64), *part])
                            for part in (zip(*found, strict=True) if found else ((), (), ())))
    return pa.table({"anchor": anchor, "score": score, "id": other,
                     "positive": np.full(len(anchor), positive)})


def _same_label(table: pa.Table) -> pa.Table:
    """The best rows of the same label in a block, for each of its anchors."""
    block, found = _Block(table), []
    for anchors, scores in block.products():
        others = block.others
        allowed = ((block.labels[anchors][:, None] == block.labels[others])
                   & (block.ids[anchors][:, None] != block.ids[others]))
        for row, column in _best(scores, allowed, POSITIVES):
            found.append((block.ids[anchors[row]], scores[row, column], block.ids[others[column]]))
    return _scored(found, True)


def _other_labels(table: pa.Table) -> pa.Table:
    """The best rows of other labels in a block, for every window of each of its anchors."""
    block, found = _Block(table), []
    low, high = WINDOW_PERCENT
    windows = block.table["windows"]
    for anchors, scores in block.products():
        others = block.others
        different = block.labels[anchors][:, None] != block.labels[others]
        own = windows.take(pa.array(anchors)).to_pylist()
        rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for number in range(POSITIVES):
            has = np.array([len(w) > number for w in own])
            top = np.array([w[number] if len(w) > number else 0 for w in own], np.int64)[:, None]
            inside = (different & has[:, None] & (-(-low * top // 100) <= scores)
                      & (scores <= high * top // 100))
            for row, column in _best(scores, inside, NEGATIVES):
                rows.append(row)
                columns.append(column)
        pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(columns)]), axis=1)
        found.append((block.ids[anchors[pairs[0]]], scores[pairs[0], pairs[1]],
                      block.ids[others[pairs[1]]]))
    return _scored(found, False)


def _blocks(anchors: DataFrame, vectors: DataFrame, counts: tuple[int, int]) -> DataFrame:
    """Every anchor beside every vector: one copy of each row per block of the other side."""
    across, down = (-(-count // most) or 1
                    for count, most in zip(counts, (BLOCK_ANCHORS, BLOCK_VECTORS), strict=True))

    def dealt(rows: DataFrame, is_anchor: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.lit(across if is_anchor else down)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit((down if is_anchor else across) - 1)))
        return rows.withColumn("across", own if is_anchor else every).withColumn(
            "down", every if is_anchor else own).withColumn("is_anchor", F.lit(is_anchor))

    return dealt(anchors, True).unionByName(dealt(vectors, False), allowMissingColumns=True).groupBy(
        "across", "down", "width")


def _sorted_by_anchor(scored: DataFrame) -> DataFrame:
    """Each anchor's rows in one partition, best first; at equal scores positives come first."""
    key = ["anchor", F.desc("score"), F.desc("positive"), "id"]
    return scored.repartition("anchor").sortWithinPartitions(*key)


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows in the order of their keys and give out the negatives of each open window."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    low, high = WINDOW_PERCENT
    current, windows = None, []
    for batch in batches:
        out = []
        for anchor, score, other, positive in zip(
                *[batch[name].to_pylist() for name in ("anchor", "score", "id", "positive")],
                strict=True):
            if anchor != current:
                current, windows = anchor, []
            if positive:
                windows.append([other, score, 0])
                continue
            for window in windows:
                first, top, given = window
                if given < NEGATIVES and low * top <= 100 * score <= high * top:
                    window[2] += 1
                    out.append((anchor, first, given + 1, other, top, score))
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if n == "rank" else pa.int64())
             for n, c in zip(names, columns, strict=True)], names)


def _first_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first rows of each anchor, from rows in the order of their keys."""
    current, given = None, 0
    for batch in batches:
        keep = []
        for anchor in batch["anchor"].to_pylist():
            given = given + 1 if anchor == current else 1
            current = anchor
            keep.append(given <= POSITIVES)
        yield batch.filter(pa.array(keep, pa.bool_()))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Negatives for every anchor and each of its best positives.

    Takes (vec_id, embedding, label) and a condition that picks the anchors.  Components are
    scaled by 256 and rounded down; a row's score is the product with the anchor.  An anchor's
    positives are its five best other rows of the same label.  For each of them, the three best rows
    of another label with 50 to 95 % of its score are returned, or all if there are fewer:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Equal scores go by
    the smaller id.

    Rows take no part if their id or label is null, or if the vector is null or empty or holds a null
    or a number that is not finite.  Rows that repeat an id count once, with the smallest label
    and then the smallest hash of the vector.  Vectors of different lengths are not compared.  A positive
    with a score below zero has no negatives.  Scores must fit into 64 bits.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = stored(vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        scaled.alias("vector"), F.size("embedding").alias("width"),
        F.xxhash64("embedding").alias("hash"), is_anchor.alias("chosen")), "scaled-vectors")
    anchors = rows.where("chosen").drop("chosen")
    others = rows.drop("chosen")
    counts = anchors.count(), others.count()

    same = _blocks(anchors, others, counts).applyInArrow(_same_label, _SCORED)
    positives = stored(_sorted_by_anchor(same).mapInArrow(_first_positives, _SCORED), "positives")
    windows = positives.groupBy(F.col("anchor").alias("id")).agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("windows"))
    negatives = _blocks(anchors.join(windows, "id"), others, counts).applyInArrow(
        _other_labels, _SCORED)
    return _sorted_by_anchor(positives.unionByName(negatives)).mapInArrow(
        _open_windows, "anchor_id long, positive_id long, rank int, negative_id long, "
        "positive_score long, negative_score long")
