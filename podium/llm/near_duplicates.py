"""Find near-duplicate documents by sketches of their word shingles.

A document is the set of its runs of five words.  Sets are sketched with fast similarity
sketching: in each round every shingle is hashed into one of 128 bins, and a bin that is
still empty keeps the smallest hash that falls into it.  Later rounds fill what earlier ones left
empty, and after as many rounds as bins each empty bin takes the minimum over the whole set, so
every coordinate is filled.  Two sets agree on a coordinate with a probability equal to their
similarity, concentrated as well as for independent minima.

Documents that agree on a band of four coordinates become candidates.  Chains of candidates form
clusters, inside which the full sets are compared.  A cluster too large for one task is cut into
blocks: links are found inside blocks, then between the blocks' main groups, and last every
document outside its cluster's main group is compared with all blocks.  Any link between
two groups involves such a document, so none is lost and no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.plans.components import connected_components
from podium.llm.corpus import read_table, stored
from podium.llm.words import blocks, mix, split_words

SHINGLE_WORDS = 5
#: Documents are linked if 100 times their common shingles reach this many times all of theirs.
SIMILARITY_PERCENT = 75
COORDINATES = 128
BAND_COORDINATES = 4
#: Shingles that one task compares at once.
BLOCK_SHINGLES = 250_000

_GOLDEN = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    starts, hashes = words.windows(SHINGLE_WORDS)
    first = np.searchsorted(starts, words.first)
    whole = words.text_hashes()
    return [np.unique(hashes[a:b]) if b > a else whole[i:i + 1][:n]
            for i, (a, b, n) in enumerate(zip(first[:-1], first[1:], words.counts(), strict=True))]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 128 coordinates for each set, none of which may be empty."""
    sizes = np.array([len(s) for s in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    sketches = np.zeros((len(sets), COORDINATES), np.uint64)
    empty = np.ones((len(sets), COORDINATES), bool)
    shift = np.uint64(64 - COORDINATES.bit_length() + 1)
    most = np.uint64(_MASK)
    for round_ in range(COORDINATES):
        hashes = mix(items + np.uint64((round_ + 1) * _GOLDEN & _MASK))
        smallest = np.full(empty.size, most)
        np.minimum.at(smallest, owner * COORDINATES + (hashes >> shift).astype(np.int64), hashes)
        smallest = smallest.reshape(empty.shape)
        filled = empty & (smallest != most)
        sketches[filled] = smallest[filled]
        empty &= ~filled
        left = empty.any(axis=1)
        if not left.any():
            return sketches
        stay = left[owner]
        items, owner = items[stay], owner[stay]
    rows = np.flatnonzero(left)
    starts = np.searchsorted(owner, rows)
    for bin_ in range(COORDINATES):
        hashes = mix(items + np.uint64((COORDINATES + bin_ + 1) * _GOLDEN & _MASK))
        smallest = np.minimum.reduceat(hashes, starts)
        need = empty[rows, bin_]
        sketches[rows[need], bin_] = smallest[need]
    return sketches


def _bands(sketches: np.ndarray) -> np.ndarray:
    parts = sketches.reshape(len(sketches), -1, BAND_COORDINATES)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for column in range(BAND_COORDINATES):
        keys = mix(keys * np.uint64(_GOLDEN) + parts[:, :, column])
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: the size of its set, a 128-bit digest of it, and its bands."""
    for batch in batches:
        for block in blocks(batch, "text"):
            sets = shingle_sets(block["text"])
            sizes = np.array([len(s) for s in sets])
            digests = np.array([[mix(s ^ np.uint64(seed)).sum() for seed in (1, 2)]
                                for s in sets], np.uint64).view(np.int64)
            bands = np.zeros((0, COORDINATES // BAND_COORDINATES), np.uint64)
            if sizes.any():
                bands = _bands(sketch([s for s in sets if len(s)]))
            ends = np.cumsum(np.where(sizes > 0, bands.shape[1], 0))
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(sizes), pa.array(digests[:, 0].copy()),
                 pa.array(digests[:, 1].copy()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                          pa.array(bands.reshape(-1).view(np.int64)))],
                ["doc_id", "n_shingles", "set1", "set2", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "text"):
            sets = shingle_sets(block["text"])
            yield pa.RecordBatch.from_arrays(
                [block["cluster"], block["node"], pa.array([s.tobytes() for s in sets]),
                 pa.array([len(s) for s in sets])], ["cluster", "node", "shingles", "size"])


class _Sets:
    """Sets of shingles side by side, to compare one with all of them."""

    def __init__(self, shingles: pa.ChunkedArray):
        sets = [np.frombuffer(s, np.uint64) for s in shingles.to_pylist()]
        self.sizes = np.array([len(s) for s in sets])
        values, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.ends = np.cumsum(self.sizes)
        self.marks = np.zeros(len(values), np.int32)

    def linked(self, one: int, among: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Which of the sets ``among``, whose shingles are ``items``, are linked with ``one``."""
        own = self.items[self.ends[one] - self.sizes[one]:self.ends[one]]
        self.marks[own] = 1
        sizes = self.sizes[among]
        common = np.add.reduceat(self.marks[items], np.cumsum(sizes) - sizes)
        self.marks[own] = 0
        return 100 * common >= SIMILARITY_PERCENT * (self.sizes[one] + sizes - common)


def _link_all(table: pa.Table) -> pa.Table:
    """The groups that the documents of a block form: (node, reaches)."""
    sets, nodes = _Sets(table["shingles"]), table["node"].to_numpy()
    order = np.argsort(nodes, kind="stable")
    rest = np.arange(len(nodes))
    items = sets.items
    group = np.zeros(len(nodes), np.int64)
    for seed in order:
        if not (rest == seed).any():
            continue
        queue = [seed]
        group[seed] = nodes[seed]
        stay = rest != seed
        while queue:
            items = items[np.repeat(stay, sets.sizes[rest])] if not stay.all() else items
            rest = rest[stay]
            if not len(rest):
                break
            found = sets.linked(queue.pop(), rest, items)
            group[rest[found]] = nodes[seed]
            queue.extend(rest[found])
            stay = ~found
        else:
            items = items[np.repeat(stay, sets.sizes[rest])] if not stay.all() else items
            rest = rest[stay]
    return pa.table({"node": nodes, "reaches": group})


def _link_queries(table: pa.Table) -> pa.Table:
    """Links of the block's queries with its other documents, one for each group they reach."""
    sets, nodes = _Sets(table["shingles"]), table["node"].to_numpy()
    groups, query = table["label"].to_numpy(), table["query"].to_numpy(zero_copy_only=False)
    others = np.flatnonzero(~query)
    items = sets.items[np.repeat(~query, sets.sizes)]
    one, two = [], []
    for asked in np.flatnonzero(query) if len(others) else ():
        found = others[sets.linked(asked, others, items)]
        _, first = np.unique(groups[found], return_index=True)
        one.append(np.full(len(first), nodes[asked]))
        two.append(nodes[found[first]])
    none = [np.zeros(0, np.int64)]
    return pa.table({"node": np.concatenate(one or none), "reaches": np.concatenate(two or none)})


def _links_between_blocks(sets: DataFrame, chosen: DataFrame) -> DataFrame:
    """Compare the ``chosen`` documents with every block of their clusters.

    ``sets`` has (cluster, node, shingles, size, blocks, block, label); ``chosen`` has (node).
    """
    asked = stored(sets.join(chosen, "node", "left_semi"), "queries")
    slices = asked.groupBy("cluster").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("slices"))
    columns = ["cluster", "node", "shingles", "label", "block", "slice", "query"]
    queries = asked.join(slices, "cluster").withColumn(
        "slice", F.pmod(F.xxhash64("node"), "slices").cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "query", F.lit(True)).select(*columns)
    others = sets.join(slices, "cluster").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).withColumn(
        "query", F.lit(False)).select(*columns)
    return stored(queries.union(others).groupBy("cluster", "block", "slice").applyInArrow(
        _link_queries, "node long, reaches long"), "links")


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    groups = connected_components(links).select(F.col("id").alias("node"), "component")
    return sets.join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))


def _verified_links(sets: DataFrame) -> DataFrame:
    """Links (node, reaches) that connect exactly the documents that true links connect."""
    blocks_ = sets.groupBy("cluster").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = sets.join(blocks_, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    links = stored(dealt.groupBy("cluster", "block").applyInArrow(
        _link_all, "node long, reaches long"), "links")
    split = dealt.where("blocks > 1")
    if split.isEmpty():
        return links
    names = ["cluster", "node", "shingles", "size", "blocks", "block", "label"]
    inside = stored(_labelled(split, links).select(*names), "blocks")
    largest = Window.partitionBy("cluster", "block").orderBy(F.desc("n"), "label")
    main = (inside.groupBy("cluster", "block", "label").agg(F.count("*").alias("n"))
            .withColumn("rank", F.row_number().over(largest)).where("rank = 1")
            .select(F.col("label").alias("node")))
    links = links.union(_links_between_blocks(inside, main))
    joined = stored(_labelled(inside.drop("label"), links).select(*names), "blocks")
    groups = joined.groupBy("cluster", "label").agg(F.count("*").alias("n"))
    main = groups.groupBy("cluster").agg(F.max(F.struct("n", "label")).alias("main")).select(
        "cluster", F.col("main.label").alias("main"))
    outside = joined.join(main, "cluster").where("label != main").select("node")
    return links.union(_links_between_blocks(joined, outside))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least 0.75.

    Takes (doc_id, text) and returns one row per row: (doc_id, n_shingles, component_id, kept).
    ``component_id`` is the smallest id reachable over links, the document's own included, and
    ``kept`` marks the document of that id.  Words are compared in lower case (ASCII letters).

    A null or empty text has no shingles and links with nothing.  Rows that repeat an id count as
    one document for linking.  Rows without an id get the group of their text, if others share it.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("n_shingles", T.LongType()), T.StructField("set1", T.LongType()),
        T.StructField("set2", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    rows = stored(docs.select("doc_id", "text").mapInArrow(_sketches, schema), "sketches")
    nodes = stored(rows.where("n_shingles > 0").groupBy("set1", "set2").agg(
        F.min(F.col("doc_id").cast("long")).alias("node"), F.first("bands").alias("bands")), "sets")

    banded = nodes.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    candidates = banded.join(shared.where("first < last"), "band").select("node", "first")
    clusters = stored(connected_components(candidates).select(
        F.col("id").alias("node"), F.col("component").alias("cluster")), "clusters")
    # The candidates grow with the corpus, so the texts are joined the same way at every size.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(
        clusters.hint("merge"), "node")
    sets = stored(texts.select("cluster", "node", "text").mapInArrow(
        _full_sets, "cluster long, node long, shingles binary, size long").where("size > 0"),
        "shingles")
    groups = connected_components(_verified_links(sets))

    members = nodes.select("set1", "set2", "node").join(
        groups.withColumnRenamed("id", "node"), "node", "left").select(
        "set1", "set2", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "n_shingles", "set1", "set2")
            .join(members, ["set1", "set2"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def run_near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: (doc_id, n_shingles, component_id, kept)."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
