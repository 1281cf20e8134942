"""Connected components: of a distributed edge table, and of small graphs inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.sources.parquet import materialize, shared_work_dir

#: Edges that a task holds at once while it contracts its share of them.
TASK_EDGES = 2_000_000


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a task by stars: each node linked to the smallest one it reaches."""
    one, two, rows = [], [], 0

    def stars() -> pa.RecordBatch:
        ends = np.concatenate([*one, *two])
        nodes, numbers = np.unique(ends, return_inverse=True)
        root = local_components(len(nodes), numbers[:len(ends) // 2], numbers[len(ends) // 2:])
        leaf = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[leaf]), pa.array(nodes[root[leaf]])], ["a", "b"])

    for batch in batches:
        one.append(batch["a"].to_numpy())
        two.append(batch["b"].to_numpy())
        rows += batch.num_rows
        if rows >= TASK_EDGES:
            yield stars()
            one, two, rows = [], [], 0
    if rows:
        yield stars()


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges, shared_work_dir(edges.sparkSession, "edges"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node reaches: (id, component), for the nodes of ``edges``.

    ``edges`` has two columns of integer ids; direction, repeats, loops and nulls don't matter.
    In every step each task first contracts its own share of the edges to stars.  Once a single
    share is left, its stars are the components.  Until then the stars are joined: each node's
    larger neighbours are linked to its smallest one, then its smaller ones (alternating stars),
    which never adds edges and ends after a number of steps that grows with the logarithm of the
    longest path.
    """
    one, two = (F.col(c).cast("long") for c in edges.columns)
    pairs = _stored(edges.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).where(
        one.isNotNull() & two.isNotNull() & (one != two)).mapInArrow(
        _contract, "a long, b long"))
    before = None
    while True:
        shares = -(-pairs.count() // TASK_EDGES)
        pairs = _stored(pairs.coalesce(max(shares, 1)).mapInArrow(_contract, "a long, b long"))
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if shares <= 1 or state == before:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        before = state
        around = pairs.union(pairs.select("b", "a"))
        smallest = around.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = around.where("b > a").join(smallest, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b > m").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = _stored(small.union(smallest).distinct())


def local_components(size: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``size`` nodes reaches over the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[one], root[two])
        new = root.copy()
        np.minimum.at(new, root[one], low)
        np.minimum.at(new, root[two], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
