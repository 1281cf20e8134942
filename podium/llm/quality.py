"""Score the quality of texts by the votes of their nearest labelled neighbours.

A text becomes a vector of term weights.  Terms are runs of three bytes, which carry wording, case
and stray symbols, and the shape of the text as a whole: how much of it is letters,
capitals and words not seen before.  A singular value decomposition of the labelled texts turns the terms
into a few latent dimensions.  The labelled vectors, a sample of bounded size, go to every task, which
compares each text with all of them and lets the most similar ones vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.corpus import id_remainder, read_table
from podium.llm.words import blocks, split_words

#: Labelled texts that may vote, per label, and the characters they may have together.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 8_000_000
NEIGHBOURS = 15
#: Votes count by this power of the similarity.
SHARPNESS = 4
DIMENSIONS = 64

TERM_BITS = 12
#: Each share of a text's shape is told apart in so many steps, and weighs as much as all runs.
SHAPE_STEPS = 8
SHAPE_WEIGHT = 0.5

_TERM_BYTES = 3
_SHAPES = 4
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_ROWS = 400
_LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
_CAPITALS = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"])


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row of term weights for each text: the runs of bytes, then steps of each shape."""
    words = split_words(texts)
    data, rows = words.data, len(texts)
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(rows), lengths)
    weights = np.zeros((rows, (1 << TERM_BITS) + _SHAPES * (SHAPE_STEPS + 1)), np.float32)
    if not len(data):
        return weights
    reach = max(len(data) - _TERM_BYTES + 1, 0)
    codes = sum(data[k:k + reach].astype(np.uint32) * _FACTORS[k] for k in range(_TERM_BYTES))
    inside = text[:reach] == text[_TERM_BYTES - 1:]
    cells = (text[:reach] << TERM_BITS) + ((codes ^ codes >> 15) * _FACTORS[0] >> (32 - TERM_BITS))
    counts = np.bincount(cells[inside], minlength=rows << TERM_BITS).reshape(rows, -1)
    runs = np.log1p(counts, dtype=np.float32)
    runs /= np.maximum(np.linalg.norm(runs, axis=1, keepdims=True), 1)
    weights[:, :1 << TERM_BITS] = runs

    def share(part: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(text, part, rows) / np.maximum(np.bincount(text, of, rows), 1)

    owner = np.repeat(np.arange(rows), words.counts())
    new = np.zeros(len(owner))
    order = np.lexsort([words.hashes, owner])
    new[order] = np.append(True, (np.diff(owner[order]) != 0)
                           | (words.hashes[order][1:] != words.hashes[order][:-1]))[:len(owner)]
    spaces = np.isin(data, [*b" \t\n\r"])
    shapes = [share(_LETTERS[data], ~spaces), share(_CAPITALS[data], _LETTERS[data]),
              share(spaces, np.ones(len(data))),
              np.bincount(owner, new, rows) / np.maximum(words.counts(), 1) ** 0.8]
    for number, shape in enumerate(shapes):
        # Neighbouring steps share the weight, so that nearby shapes stay similar.
        place = np.clip(shape, 0, 1) * (SHAPE_STEPS - 1)
        step = place.astype(np.int64)
        at = (1 << TERM_BITS) + number * (SHAPE_STEPS + 1) + step
        weights[np.arange(rows), at] = SHAPE_WEIGHT * (1 - place + step)
        weights[np.arange(rows), at + 1] = SHAPE_WEIGHT * (place - step)
    return weights * (lengths > 0)[:, None]


@dataclass
class Voters:
    """The labelled texts in latent dimensions, and how to bring other texts there."""

    importance: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def latent(self, weights: np.ndarray) -> np.ndarray:
        placed = (weights * self.importance) @ self.projection
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The share of votes for good quality, from 0 to 1; 0 for a text without characters."""
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if len(self.good) else 0, _ROWS):
            weights = term_weights(texts.slice(start, _ROWS))
            filled = np.flatnonzero(weights.any(axis=1))
            rows = start + filled
            near = self.latent(weights[filled]) @ self.vectors.T
            count = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(-near, count - 1, axis=1)[:, :count]
            votes = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** SHARPNESS
            scores[rows] = (votes * self.good[best]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(scores, 0, 1)


def fit_voters(texts: list[str], good: np.ndarray, seed: int = 17) -> Voters:
    """Find the latent dimensions of labelled texts by a randomized singular value decomposition."""
    column = pa.array(texts, pa.string())
    weights = np.concatenate([term_weights(column.slice(start, _ROWS))
                              for start in range(0, max(len(texts), 1), _ROWS)])
    importance = np.log((1 + len(texts)) / (1 + (weights > 0).sum(axis=0))).astype(np.float32) + 1
    weights *= importance
    rng = np.random.default_rng(seed)
    span = rng.standard_normal((weights.shape[1], DIMENSIONS + 10)).astype(np.float32)
    for _ in range(6):
        span, _ = np.linalg.qr(weights.T @ (weights @ span))
    _, _, inner = np.linalg.svd(weights @ span, full_matrices=False)
    voters = Voters(importance, span @ inner[:DIMENSIONS].T, np.zeros((0, 0)), good.astype(float))
    voters.vectors = voters.latent(weights / importance)
    return voters


def learn(docs: DataFrame, labels: DataFrame) -> Voters:
    """Choose the voters among documents whose ``labels.quality`` is 0 or 1.

    Takes up to 1,500 whole texts of each label, of any length, in the order of a hash of their ids;
    fewer if they have over 8 million characters together.
    """
    known = docs.where(F.length("text") > 0).select("doc_id", F.length("text").alias("size")).join(
        labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    sample = set()
    for quality in (0, 1):
        size = 0
        for row in (known.where(F.col("quality") == quality)
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "size").limit(SAMPLE_TEXTS).collect()):
            if size < SAMPLE_CHARS:
                sample.add((row["doc_id"], quality))
            size += row["size"]
    # The sample's size is fixed, so its ids can go to every task and no other text moves.
    ids = docs.sparkSession.createDataFrame(sorted(sample), T.StructType(
        [docs.schema["doc_id"], T.StructField("quality", T.IntegerType())]))
    rows = (docs.where(F.length("text") > 0).select("doc_id", "text")
            .join(F.broadcast(ids), "doc_id").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["text"], row["quality"]))
    return fit_voters([row["text"] for row in rows],
                      np.array([row["quality"] == 1 for row in rows], bool))


def score_quality(docs: DataFrame, voters: Voters, **carry: Column) -> DataFrame:
    """The quality of each whole text: the ``carry`` columns, then ``score`` from 0 to 1.

    A null or empty text scores 0, and so does every text if there are no voters.
    """
    rows = docs.select(*[c.alias(name) for name, c in carry.items()], "text")
    schema = T.StructType([*[f for f in rows.schema.fields if f.name != "text"],
                           T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                names = [name for name in block.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*[block[name] for name in names], pa.array(voters.scores(block["text"]))],
                    [*names, "score"])

    return rows.mapInArrow(score, schema)


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labelled ones.

    Returns (doc_id, held_out, score, predicted); held-out documents taught nothing.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    voters = learn(docs.where(~held_out), read_table(spark, source_dir, "labels"))
    return score_quality(docs, voters, doc_id=F.col("doc_id"), held_out=held_out).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
