"""Identify the language of texts with hyperdimensional letter profiles.

Every letter has a fixed random vector of signs.  A run of three letters is bound into one
vector by multiplying the vectors of its letters, each rotated by its place in the run; a text is
the sum of its runs.  A language's prototype bundles the texts known to be in it, and
a text is in the language whose prototype has the largest cosine with it.

Letter vectors come from a hash of the code point, so any script works and nothing but the
prototypes, one vector per language, is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.corpus import id_remainder, read_table
from podium.llm.words import blocks, mix

DIMENSIONS = 1024
UNDETERMINED = "und"

_SPACE = 32
_ROWS = 256  # texts counted at once
_RUNS = 4096  # distinct letter runs bound at once
_DENSE_RUNS = 1 << 21
_MOST_COUNTS = 1 << 24


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _signs(codes: np.ndarray) -> np.ndarray:
    """The vector of each code point, one row each, of -1 and 1."""
    keys = mix(codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS)
               + np.arange(DIMENSIONS // 64, dtype=np.uint64))
    return np.unpackbits(keys.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _run_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Letter runs of each text: (text, run) as columns of counts, and each run's letters.

    Runs have a letter in the middle; anything else than a letter counts as a space.  Returns None for
    several texts whose counts would not fit into ``_MOST_COUNTS``.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, _SPACE)
    alphabet = np.flatnonzero(np.bincount(codes, minlength=_SPACE + 1))
    places = np.zeros(int(alphabet[-1]) + 1 if len(alphabet) else 1, np.int64)
    places[alphabet] = np.arange(len(alphabet))
    letter, size = places[codes], len(alphabet)
    middle = np.flatnonzero(codes[1:-1] != _SPACE) + 1
    run = (letter[middle - 1] * size + letter[middle]) * size + letter[middle + 1]
    if size ** 3 <= _DENSE_RUNS:
        runs = np.flatnonzero(np.bincount(run, minlength=1))
        numbers = np.zeros(size ** 3 + 1, np.int64)
        numbers[runs] = np.arange(len(runs))
        number = numbers[run]
    else:
        runs, number = np.unique(run, return_inverse=True)
    if len(texts) > 1 and len(texts) * len(runs) > _MOST_COUNTS:
        return None
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])[middle]
    counts = np.bincount(text * len(runs) + number, minlength=len(texts) * len(runs))
    letters = np.stack([runs // size // size, runs // size % size, runs % size])
    return (counts.reshape(len(texts), len(runs)).astype(np.float32), alphabet,
            letters.astype(np.int64))


def _bundle(counts: np.ndarray, alphabet: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The sum of the bound vectors of all runs, for each row of ``counts``."""
    signs = _signs(alphabet)
    turned = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs
    total = np.zeros((len(counts), DIMENSIONS), np.float32)
    for start in range(0, letters.shape[1], _RUNS):
        some = letters[:, start:start + _RUNS]
        bound = turned[0][some[0]] * turned[1][some[1]] * turned[2][some[2]]
        total += counts[:, start:start + _RUNS] @ bound
    return total


def _counted(rows: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    """Rows with the counts of their runs; fewer rows at once if their scripts have many letters."""
    found = _run_counts([t or "" for t in rows["text"].to_pylist()])
    if found is not None:
        yield rows, found
        return
    half = rows.num_rows // 2
    yield from _counted(rows.slice(0, half))
    yield from _counted(rows.slice(half))


def _counted_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    for block in blocks(batch, "text"):
        for start in range(0, block.num_rows, _ROWS):
            yield from _counted(block.slice(start, _ROWS))


def _language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, the sum of its texts' vectors, each text weighing the same."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, (counts, alphabet, letters) in _counted_slices(batch):
            counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
            langs = np.array(rows["lang"].to_pylist(), object)
            names = sorted(set(langs))
            by_lang = np.stack([counts[langs == name].sum(axis=0) for name in names])
            for name, total in zip(names, _bundle(by_lang, alphabet, letters), strict=True):
                sums[name] = sums.get(name, 0) + total.astype(np.float64)
    if sums:
        yield pa.RecordBatch.from_pydict({"lang": list(sums), "total": [*map(list, sums.values())]})


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector per language from texts with a known ``lang``.

    Rows without a text or language teach nothing.  The result holds one vector of
    1,024 numbers per language.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    sums = (known.mapInArrow(_language_sums, "lang string, total array<double>")
            .select("lang", F.posexplode("total").alias("dimension", "part"))
            .groupBy("lang", "dimension").agg(F.sum("part").alias("part"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("dimension", "part")))
                                 .alias("total")).collect())
    totals = {row["lang"]: np.array([part for _, part in row["total"]]) for row in sums}
    return {lang: total / norm for lang, total in sorted(totals.items())
            if (norm := np.linalg.norm(total))}


def _predictions(prototypes: dict[str, np.ndarray]):
    names = np.array([*prototypes, UNDETERMINED], object)
    profiles = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, (counts, alphabet, letters) in _counted_slices(batch):
                vectors = _bundle(counts, alphabet, letters)
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                cosines = vectors @ profiles.T / np.maximum(norms, 1e-9)
                cosines[:, -1] = -2
                cosines[counts.sum(axis=1) == 0, -1] = 2
                best = cosines.argmax(axis=1)
                score = np.where(best == len(names) - 1, 0, cosines[np.arange(len(best)), best])
                yield pa.RecordBatch.from_arrays(
                    [*[rows[c] for c in rows.schema.names if c != "text"],
                     pa.array(names[best], pa.string()),
                     pa.array(np.clip(score, 0, 1).astype(np.float64))],
                    [*[c for c in rows.schema.names if c != "text"], "lang_pred", "score"])

    return predict


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: Column | str = "text",
             **carry: Column) -> DataFrame:
    """The language of every text: the ``carry`` columns, then (lang_pred, score).

    ``score`` is the cosine with the chosen prototype, from 0 to 1.  A text that is null or has
    no letter is ``und`` with score 0, as is every text if no language was learned.  The whole
    text counts, whatever its length.
    """
    rows = docs.select(*[c.alias(name) for name, c in carry.items()],
                       (F.col(text) if isinstance(text, str) else text).alias("text"))
    schema = T.StructType([f for f in rows.schema.fields if f.name != "text"]
                          + [T.StructField("lang_pred", T.StringType()),
                             T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_predictions(prototypes), schema)


def run_language_identification(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them.

    Returns (doc_id, held_out, lang_pred, score); held-out documents taught nothing.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    return identify(docs, learn_prototypes(docs.where(~held_out)), doc_id=F.col("doc_id"),
                    held_out=held_out)
