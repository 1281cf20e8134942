"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source gets a target number of words.  Its documents queue in a shuffled
order, pass after pass, and each copy of a document has a virtual finish time: the
words its source has served by then, divided by the source's target.  Serving all
queues in order of that time interleaves the sources in proportion to their
targets; since the targets add up to the word budget, the budget is spent at
virtual time 1, where the mix is cut.

The running word counts need no task that holds a whole source: the shuffle order
is cut into slices, sums per slice give each slice its starting count, and
only the counting inside a slice looks at single documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.corpus import WORD, read_table, stored

#: The shuffle order of each source is cut into 2 ** SLICE_BITS slices.
SLICE_BITS = 12


def word_count(text: str) -> Column:
    """Number of words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(source_sizes: DataFrame, weights: Sequence[float], share: float,
                   max_passes: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in code point order, null last, take the ``weights`` in turn and split
    ``share`` times all words by them.  No target exceeds ``max_passes`` times its
    source; what a full source leaves over goes to the others by their weights.
    The input has one row per source, with its ``source_size``.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_fill = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = (source_sizes
               .withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * F.lit(float(max_passes)))
               .withColumn("fills_at", F.col("most") / F.col("weight"))
               .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share))))
    # Words per unit of weight, if exactly the sources that fill up earlier are full.
    level = ((F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    levels = limited.withColumn("level", level)
    settled = F.min(F.when(F.col("level") <= F.col("fills_at"),
                           F.struct("fills_at", "level"))).over(every)["level"]
    target = F.least(F.col("most"), F.coalesce(settled * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def schedule(docs: DataFrame, carry: Sequence[str] | None = None,
             weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_passes: int = 2,
             seed: int = 17) -> DataFrame:
    """When each document's copies are served: (row, size, source_size, target, finishes).

    ``row`` holds the ``carry`` columns of ``docs`` (all by default) as a struct, so no
    column name can clash.  ``finishes`` lists the virtual finish times of the copies that
    the mix takes, at most ``max_passes``; a document it leaves out has an empty list.
    A copy is taken if the middle of its words is served by virtual time 1, so each
    source misses its target by half a document at most.

    Documents without words take part with size 0 and are left out; documents without a
    source form a source of their own.  Equal ids are served next to each other.  The
    order depends only on the ids and ``seed``, so reruns agree.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    # Never null, so that the join and the running sums can use the same partitions.
    queue = F.coalesce(F.concat(F.lit("source "), "source"), F.lit("none"))
    rows = docs.select(
        F.struct(*(carry or docs.columns)).alias("row"), F.col("source"), queue.alias("queue"),
        word_count("text").alias("size"), place.alias("place"),
        F.shiftrightunsigned(place, 64 - SLICE_BITS).alias("slice"))
    slices = stored(rows.groupBy("queue", "source", "slice").agg(
        F.sum("size").alias("slice_size")), "slices")
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
        weights, share, max_passes).withColumn("queue", queue).drop("source")
    earlier = (Window.partitionBy("queue").orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (slices.drop("source")
               .withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
               .join(targets, "queue").drop("slice_size"))
    placed = rows.drop("source").join(offsets, ["queue", "slice"])
    within = (Window.partitionBy("queue", "slice").orderBy("place", "row.doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    served = F.col("offset") + F.sum("size").over(within)
    passes = F.array(*[F.col("served") + F.col("source_size") * n for n in range(max_passes)])
    taken = F.filter(passes, lambda end: (F.col("size") > 0)
                     & (end - F.col("size") / 2 <= F.col("target")))
    return (placed.withColumn("served", served)
            .select("row", "size", "source_size", "target",
                    F.transform(taken, lambda end: end / F.col("target")).alias("finishes")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` and ``served_at``, a row per copy taken.

    Options are those of :func:`schedule`.  Rows are sorted over all partitions by their
    virtual finish time ``served_at``, so reading the first part of the output reads a smaller mix
    in the same proportions.  Files need not come back in order, but the column keeps it: all rows up
    to 0.1, say, are a tenth of the mix.  If ``docs`` has such a column, the new one gets another
    underscore in front.
    """
    served_at = "served_at"
    while served_at in docs.columns:
        served_at = f"_{served_at}"
    copies = schedule(docs, **options).select("row", F.explode("finishes").alias("finish"))
    return copies.orderBy("finish", "row.doc_id").select("row.*", F.col("finish").alias(served_at))


def run_mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns (doc_id, size, source_size, target, taken).
    """
    docs = read_table(spark, source_dir, "documents")
    return schedule(docs, carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("finishes")).alias("taken"))
