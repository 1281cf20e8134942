"""Mine collocations: phrases of two to four words that occur together far more than apart.

Phrases grow word by word.  Each round reads the texts, pairs every frequent phrase with the word
after it, and keeps the pairs that are frequent themselves as the phrases of the next round.

Inside a task the pairs are counted by direct addressing.  The most frequent phrases and words are
numbered by rank, and the table of their pairs is split into tiles.  A tile with many
pairs is counted as a dense array, one cell per pair; a tile with few, and all pairs of rarer words, as
sorted lists.  Spark then adds up the counts of all tasks.  Only pairs whose parts are
frequent are counted at all, which a bitmap of fixed size tells (a few others may slip through;
their true counts sort them out).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.corpus import read_table, stored
from podium.llm.words import blocks, byte_class, mix, split_words

MOST_WORDS = 4
MIN_COUNT = 30
PHRASES_PER_LANGUAGE = 2000
#: A phrase is dropped if a longer one around it has at least this share of its occurrences.
CONTAINED_SHARE = (4, 5)
SCORE_SCALE = 2_000_000

#: Phrases and words that get a rank, and the side of a tile of ranks.
RANKS = 8192
TILE_SIDE = 1024
#: A tile is dense if it has at least one pair for so many cells.
DENSE_CELLS_PER_PAIR = 16
#: Pairs that a task collects before it counts them.
BUFFER_PAIRS = 500_000
BITMAP_BITS = 1 << 26

_PAGE_BITS = 32768  # bits per value of Spark's bitmap_construct_agg
_PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
#: Words are separated by white space and by the marks that end a piece.
_PIECE_WORDS = byte_class((0x20, 0x20), (0x09, 0x0D), *[(c, c) for c in b".,;:!?"])
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The words of a block of texts: a key for each word of a language, and its piece."""

    def __init__(self, block: pa.RecordBatch):
        self.words = words = split_words(block["text"], _PIECE_WORDS, lower=True)
        self.text = np.repeat(np.arange(block.num_rows), words.counts())
        language = block["language"].to_numpy().view(np.uint64)
        self.keys = mix(words.hashes + language[self.text])
        self.piece = np.cumsum(_PIECE_ENDS[words.data])[words.starts] + self.text

    def phrases(self, size: int) -> np.ndarray:
        """The key of the phrase of ``size`` words at every word, whatever pieces it crosses."""
        keys = self.keys[:max(len(self.keys) - size + 1, 0)]
        for later in range(1, size):
            keys = longer(keys, self.keys[later:later + len(keys)])
        return keys


def longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a phrase with one more word."""
    return mix(phrase * _GOLDEN + word)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a block of texts, per language."""
    for batch in batches:
        for block in blocks(batch, "text"):
            found = _Words(block)
            keys, first, counts = np.unique(found.keys, return_index=True, return_counts=True)
            data = found.words.data.tobytes()
            spans = zip(found.words.starts[first].tolist(), found.words.ends[first].tolist(),
                        strict=True)
            yield pa.RecordBatch.from_arrays(
                [block["lang"].take(pa.array(found.text[first])), _signed(keys),
                 pa.array([data[a:b] for a, b in spans], pa.binary()).view(pa.string()),
                 pa.array(counts)], ["lang", "key", "phrase", "count"])


class _Ranks:
    """Numbers for the most frequent phrases, 0 for the first."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.order = np.argsort(keys)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, -1 for those without one."""
        at = np.minimum(np.searchsorted(self.keys, keys, sorter=self.order), len(self.keys) - 1)
        return np.where(self.keys[self.order[at]] == keys, self.order[at], -1)


def count_pairs(phrase: np.ndarray, word: np.ndarray, phrases: _Ranks, words: _Ranks
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of keys with the number of its occurrences."""
    row, column = phrases.of(phrase), words.of(word)
    ranked = (row >= 0) & (column >= 0)
    rest_phrase, rest_word = phrase[~ranked], word[~ranked]
    _, first, counts = np.unique(longer(rest_phrase, rest_word), return_index=True,
                                 return_counts=True)
    found = [(rest_phrase[first], rest_word[first], counts)]

    row, column = row[ranked], column[ranked]
    across = RANKS // TILE_SIDE
    tile = (row // TILE_SIDE * across + column // TILE_SIDE).astype(np.uint8)
    cell = row % TILE_SIDE * TILE_SIDE + column % TILE_SIDE
    order = np.argsort(tile, kind="stable")
    tiles, starts = np.unique(tile[order], return_index=True)
    for number, cells in zip(tiles.tolist(), np.split(cell[order], starts[1:]), strict=False):
        if len(cells) * DENSE_CELLS_PER_PAIR >= TILE_SIDE ** 2:
            dense = np.bincount(cells, minlength=TILE_SIDE ** 2)
            used = np.flatnonzero(dense)
            counts = dense[used]
        else:
            used, counts = np.unique(cells, return_counts=True)
        found.append((phrases.keys[number // across * TILE_SIDE + used // TILE_SIDE],
                      words.keys[number % across * TILE_SIDE + used % TILE_SIDE], counts))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _pair_counts(size: int, frequent: np.ndarray, phrases: _Ranks, words: _Ranks
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts phrases of ``size`` words as pairs of a shorter phrase and a word."""

    def known(keys: np.ndarray) -> np.ndarray:
        bit = keys & np.uint64(BITMAP_BITS - 1)
        return (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def counted(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        one, two = (np.concatenate(part) for part in zip(*pairs, strict=True))
        one, two, counts = count_pairs(one, two, phrases, words)
        return pa.RecordBatch.from_arrays([_signed(one), _signed(two), pa.array(counts)],
                                          ["shorter", "last", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, waiting = [], 0
        for batch in batches:
            for block in blocks(batch, "text"):
                found = _Words(block)
                shorter = found.phrases(size - 1)
                starts = max(len(found.keys) - size + 1, 0)
                wanted = known(shorter)
                wanted = (wanted[:starts] & wanted[1:starts + 1]
                          & (found.piece[:starts] == found.piece[size - 1:]))
                pairs.append((shorter[:starts][wanted], found.keys[size - 1:][wanted]))
                waiting += len(pairs[-1][0])
                if waiting >= BUFFER_PAIRS:
                    yield counted(pairs)
                    pairs, waiting = [], 0
        if waiting:
            yield counted(pairs)

    return count


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = longer(*[batch[name].to_numpy().view(np.uint64) for name in ("shorter", "last")])
        yield pa.RecordBatch.from_arrays([*batch.columns, _signed(keys)],
                                         [*batch.schema.names, "key"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the phrases' keys; its size is the same for any number of them."""
    bit = F.col("key").bitwiseAND(F.lit(BITMAP_BITS - 1))
    pages = (phrases.groupBy((bit / _PAGE_BITS).cast("int").alias("page"))
             .agg(F.bitmap_construct_agg(bit % _PAGE_BITS).alias("bits")).toLocalIterator())
    bitmap = np.zeros((BITMAP_BITS // _PAGE_BITS, _PAGE_BITS // 8), np.uint8)
    for page, bits in pages:
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _ranks(phrases: DataFrame) -> _Ranks:
    top = phrases.orderBy(F.desc("a"), "key").limit(RANKS).select("key").collect()
    return _Ranks(np.array([row["key"] for row in top], np.int64).view(np.uint64))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words with at least ``min_count`` occurrences in their language.

    Takes (lang, text).  Returns them as (lang, phrase, size, a), and the number of all word
    occurrences per language as (lang, n).
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.where("text is not null").select(
        lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    counts = texts.mapInArrow(_word_counts, "lang string, key long, phrase string, count long")
    every = stored(counts.groupBy("lang", "key", "phrase").agg(F.sum("count").alias("a")), "words")
    names = ["key", "lang", "phrase", "a"]
    words = stored(every.where(F.col("a") >= min_count).select(*names), "phrases")
    word_ranks, rounds = _ranks(words), [words]
    for size in range(2, MOST_WORDS + 1):
        shorter = rounds[-1]
        ranks = word_ranks if size == 2 else _ranks(shorter)
        if not len(ranks.keys):
            break
        pairs = (texts.select("language", "text")
                 .mapInArrow(_pair_counts(size, _bitmap(shorter), ranks, word_ranks),
                             "shorter long, last long, count long")
                 .groupBy("shorter", "last").agg(F.sum("count").alias("a"))
                 .where(F.col("a") >= min_count)
                 .mapInArrow(_with_keys, "shorter long, last long, a long, key long"))
        rounds.append(stored(
            pairs.join(shorter.select(F.col("key").alias("shorter"), "lang",
                                      F.col("phrase").alias("start")), "shorter")
            .join(words.select(F.col("key").alias("last"), F.col("phrase").alias("end")), "last")
            .select("key", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "a"),
            "phrases"))
    phrases = rounds[0].withColumn("size", F.lit(1))
    for size, found in enumerate(rounds[1:], 2):
        phrases = phrases.union(found.withColumn("size", F.lit(size)))
    return (phrases.select("lang", "phrase", "size", "a"),
            every.groupBy("lang").agg(F.sum("a").alias("n")))


def _part(words: str, start: Column, size: Column | int) -> Column:
    return F.concat_ws(" ", F.slice(words, start, size))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, most: int = PHRASES_PER_LANGUAGE
                 ) -> DataFrame:
    """The best phrases of two to four words in each language.

    Takes (lang, text) and returns (lang, rank, phrase, a, l, r, n, score).  Texts are lower-cased
    (ASCII letters) and split into pieces at ``. , ; : ! ?`` and line ends; a phrase lies
    within a piece and occurs ``a`` times, overlaps included.  Cut in two, its parts occur ``l`` and ``r``
    times, and the score is 2,000,000 times ``a`` / (``l`` + ``r``), rounded down, at the cut where it is
    lowest (the first of equal ones).  ``n`` counts all words of the language.

    Phrases below ``min_count`` are left out, and so are those of which a longer such phrase around
    them has at least 80 % of the occurrences.  Ties go to the more frequent phrase, then to the
    smaller text.  A null ``lang`` counts as ``und``; null and empty texts have no phrases, and
    repeated rows all count.
    """
    phrases, totals = frequent_phrases(docs, min_count)
    phrases = stored(phrases, "phrases")
    found = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = found.select("lang", "phrase", "a", "words", "size", F.explode(
        F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part("words", F.lit(1), F.col("cut")).alias("first"),
        _part("words", F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr(f"cast({SCORE_SCALE} as decimal(18, 0)) * cast(a as decimal(19, 0))"
                   " div cast(l + r as decimal(19, 0))")
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .withColumn("score", score)
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))

    inner = found.where("size > 2").select("lang", F.col("a").alias("around"), "words", "size", F.explode(
        F.sequence(F.lit(2), F.col("size") - 1)).alias("part")).select(
        "lang", "around", "words", "part",
        F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("start")).select(
        "lang", "around", _part("words", F.col("start"), F.col("part")).alias("phrase"))
    inside = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    share, whole = CONTAINED_SHARE
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("around") * whole < F.col("a") * share, F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                    F.col("lowest.l").alias("l"), F.col("lowest.r").alias("r"), "n",
                    F.col("lowest.score").cast("long").alias("score")))


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language over all documents."""
    return collocations(read_table(spark, source_dir, "documents"))
