"""Find near-duplicate embeddings with spherical k-means cells.

Vectors are scaled to length 1 and go to the cell of the nearest centroid.  Linked
vectors are at most a known distance apart, so a vector can only be linked across the border
of its cell if it is that near to the border.  Such vectors also visit the neighbouring cell, of
the two always the one with the smaller number: every linked pair meets in exactly one cell,
whatever the centroids are.  A cell that is still large is cut again, by centroids of its own, so
the work per vector stays level while a corpus grows.  Inside a cell, blocks of vectors are compared by
matrix products.

Equal vectors are compared once and counted.  A cell with many vectors is split into
blocks, and each pair of blocks is a group of its own, so no task holds a whole cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.plans.components import connected_components, local_components
from podium.llm.corpus import read_table, stored

SIMILARITY = 0.98
#: Centroids are fitted on at most this many vectors.
SAMPLE_ROWS = 20_000
#: Cells that vectors are compared with at once.
MAX_CELLS = 1024
#: Cells of more vectors are cut again.
LARGE_CELL_ROWS = 16_000
#: Vectors per cell to aim for, and the most that one block holds.
CELL_ROWS = 2000
BLOCK_ROWS = 2000
ROUNDS = 8

_CELL = ["label", "cell", "width"]
_VISIT_ROWS = 1000
_CHUNK_ROWS = 10_000


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one per row, from lists of equal length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = rows.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int) -> np.ndarray:
    """Unit centroids of a spherical k-means over unit vectors."""
    rng = np.random.default_rng(17)
    centroids = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def _places(vectors: np.ndarray, cells: np.ndarray, similarity: float
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector, cell, and whether it is a visit: for each vector its own cell and those it must visit."""
    reach = np.sqrt(2 - 2 * similarity) + 1e-9
    near = vectors @ cells.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * cells @ cells.T, 0))
    margin = near[np.arange(len(near)), home][:, None] - near
    goes = (margin <= reach * apart[home]) & (np.arange(len(cells)) < home[:, None])
    goes[np.arange(len(near)), home] = True
    row, cell = np.nonzero(goes)
    return row, cell, cell != home[row]


def _visits(centroids: dict[int, np.ndarray], similarity: float):
    """A task that sends each vector to its own cell and to the cells it must visit."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in set(sizes := batch["width"].to_pylist()):
                same = batch.filter(pa.array([s == width for s in sizes]))
                for start in range(0, same.num_rows, _VISIT_ROWS):
                    yield send(same.slice(start, _VISIT_ROWS), centroids[width])

    def send(rows: pa.RecordBatch, cells: np.ndarray) -> pa.RecordBatch:
        row, cell, away = _places(_matrix(rows["vector"]), cells, similarity)
        sent = rows.take(pa.array(row))
        return pa.RecordBatch.from_arrays(
            [*sent.columns, pa.array(cell.astype(np.int32)), pa.array(away.astype(np.int32))],
            [*sent.schema.names, "cell", "away"])

    return visit


def _fit_parts(similarity: float):
    """A task that fits the centroids of one large cell on a sample of its vectors."""

    def fit(sample: pa.Table) -> pa.Table:
        vectors = _matrix(sample["vector"])
        parts = fit_cells(vectors, min(MAX_CELLS, -(-sample["rows"][0].as_py() // CELL_ROWS)))
        visitors = np.bincount(_places(vectors, parts, similarity)[1]).astype(float)
        if 2 * (visitors ** 2).sum() > len(vectors) ** 2:
            # So dense that most vectors would visit most parts: it stays whole.
            parts = parts[:1]
        keys = [sample[name].slice(0, 1).take(pa.array([0] * len(parts))) for name in _CELL]
        return pa.table([*keys, pa.array(range(len(parts)), pa.int32()), pa.array(list(parts))],
                        [*_CELL, "number", "vector"])

    return fit


def _cut(similarity: float):
    """A task that sends vectors of a large cell to its parts."""

    def cut(rows: pa.Table, parts: pa.Table) -> pa.Table:
        parts = _matrix(parts.sort_by("number")["vector"])
        row, part, away = _places(_matrix(rows["vector"]), parts, similarity)
        sent = rows.take(pa.array(row))
        away = sent["away"].to_numpy() + 2 * away
        return (sent.set_column(sent.schema.get_field_index("away"), "away", pa.array(away.astype(np.int32)))
                .set_column(sent.schema.get_field_index("part"), "part", pa.array(part.astype(np.int32)))
                .drop_columns("chunk"))

    return cut


def _cut_large_cells(visits: DataFrame, similarity: float) -> DataFrame:
    """``visits`` with a column ``part``: the part of its cell that a vector goes to.

    The centroids of a cell are fitted in one task on at most about ``SAMPLE_ROWS`` vectors; its
    vectors meet them in chunks of bounded size.
    """
    whole = visits.withColumn("part", F.lit(0))
    large = stored(visits.groupBy(*_CELL).agg(F.count("*").alias("rows"))
                   .where(F.col("rows") > LARGE_CELL_ROWS), "large-cells")
    if large.isEmpty():
        return whole
    key = [visits.schema[name] for name in _CELL]
    sample = visits.join(large, _CELL).where(
        F.pmod(F.xxhash64(F.lit(3), "node"), "rows") < SAMPLE_ROWS)
    centroids = stored(sample.groupBy(*_CELL).applyInArrow(_fit_parts(similarity), T.StructType(
        [*key, T.StructField("number", T.IntegerType()),
         T.StructField("vector", T.ArrayType(T.DoubleType()))])), "cell-parts")
    chunks = F.ceil(F.col("rows") / _CHUNK_ROWS).cast("int")
    chunked = whole.join(large, _CELL).withColumn(
        "chunk", F.pmod(F.xxhash64(F.lit(4), "node"), chunks).cast("int")).drop("rows")
    everywhere = centroids.join(large, _CELL).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), chunks - 1))).drop("rows")
    cut = chunked.groupBy(*_CELL, "chunk").cogroup(everywhere.groupBy(*_CELL, "chunk")).applyInArrow(
        _cut(similarity), whole.schema)
    return stored(whole.join(large, _CELL, "left_anti").select(*whole.columns).union(cut), "parts")


def _compare(similarity: float):
    """A task that links the vectors of two blocks of a cell (or of one block with itself)."""

    def compare(table: pa.Table) -> pa.Table:
        vectors = _matrix(table["vector"])
        ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        away = table["away"].to_numpy()
        block = table["block"].to_numpy()
        one = np.flatnonzero(block == table["low"][0].as_py())
        two = np.flatnonzero(block == table["high"][0].as_py())
        linked = vectors[one] @ vectors[two].T >= similarity
        # Two visitors of a cell, or of a part of it, meet elsewhere.
        linked &= (away[one][:, None] & away[two]) == 0
        if table["low"][0] == table["high"][0]:
            linked = np.triu(linked, 1)
        a, b = np.nonzero(linked)
        a, b = one[a], two[b]
        links = (np.bincount(a, copies[b], len(ids))
                 + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(ids))
        root = ids[order][local_components(len(ids), rank[a], rank[b])[rank]]
        found = links > 0
        return pa.table({"node": ids[found], "links": links[found], "reaches": root[found]})

    return compare


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    Takes (vec_id, embedding, label) and returns one row per row: (vec_id, n_links,
    component_id, kept).  ``n_links`` counts the other rows linked directly, ``component_id``
    is the smallest id reachable over links, and ``kept`` marks one row per component.

    A row links with nothing if its label is null, or its vector is null, empty or zero or holds a
    null or a number that is not finite.  Vectors of different lengths are not compared.
    """
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    keys = [F.xxhash64(F.lit(seed), "label", "embedding").alias(name)
            for seed, name in ((1, "key1"), (2, "key2"))]
    rows = vectors.select("vec_id", F.coalesce(usable, F.lit(False)).alias("usable"), "label",
                          "embedding", *keys)
    distinct = stored(
        rows.where("usable and vec_id is not null").groupBy("key1", "key2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"),
             F.first("label").alias("label"), F.first("embedding").alias("vector")), "vectors")

    width = F.size("vector")
    centroids = {}
    for size, count in distinct.groupBy(width).count().collect():
        sample = (distinct.where(width == size).orderBy(F.xxhash64("node"), "node")
                  .limit(SAMPLE_ROWS).select("vector").toArrow())
        centroids[size] = fit_cells(_matrix(sample["vector"]),
                                    min(MAX_CELLS, -(-count // CELL_ROWS)))

    sent = distinct.select("node", "copies", "label", "vector", width.alias("width"))
    schema = sent.select("*", F.lit(0).alias("cell"), F.lit(0).alias("away")).schema
    visits = _cut_large_cells(
        stored(sent.mapInArrow(_visits(centroids, similarity), schema), "cells"), similarity)
    group = [*_CELL, "part"]
    sizes = visits.groupBy(*group).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, "block").alias("low"), F.greatest(other, "block").alias("high")))
    blocks = (visits.join(sizes, group).withColumn("block", block)
              .withColumn("pair", F.explode(meets)).select("*", "pair.low", "pair.high"))
    links = stored(blocks.groupBy(*group, "low", "high").applyInArrow(
        _compare(similarity), "node long, links long, reaches long"), "links")

    copies = distinct.select("key1", "key2", "node", "copies")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(links.select("node", "reaches")).withColumnRenamed("id", "node")
    nodes = copies.join(counted, "node", "left").join(reached, "node", "left")
    component = F.when(F.col("usable"), F.coalesce("component", "node")).otherwise(
        F.col("vec_id"))
    return (rows.select("vec_id", "usable", "key1", "key2").join(nodes, ["key1", "key2"], "left")
            .select("vec_id",
                    F.when(F.col("usable"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                    .otherwise(0).cast("long").alias("n_links"),
                    F.coalesce(component, "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def run_embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: (vec_id, n_links, component_id, kept)."""
    return near_duplicates(read_table(spark, source_dir, "embeddings"))
