"""Score texts for toxicity with a small bidirectional recurrent network.

Each word enters as the sum of two inputs: a vector for the word, and vectors for its runs of three
bytes, so unseen forms of a known stem are recognised.  A gated recurrent unit reads windows of
16 words in both directions, attention pools its states, and a window gets the log-odds of being
toxic.  Windows overlap by half, so no passage is seen only at an edge.  A second attention pools the
windows of a text, each weighing by its own odds.  The strongest windows speak for the text, so one
toxic passage is enough, while any number of harmless windows adds nothing.

The network is trained in numpy on a bounded sample of labelled texts; only the labels of whole
texts are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.corpus import id_remainder, read_table
from podium.llm.words import PLAIN_WORDS, Words, blocks, mix, split_words

WINDOW_WORDS, STRIDE_WORDS = 16, 8
#: Whole texts of each label are learned from until they are this many, or have so many characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 1500, 8_000_000

WORD_BUCKETS, CHAR_BUCKETS, INPUTS, STATES = 1 << 14, 1 << 13, 12, 8
STEPS, BATCH_TEXTS, LEARNING_RATE = 170, 64, 0.01
#: The first steps ask for at least one toxic window in a toxic text, which finds out what is toxic;
#: the others make the strongest windows decide.
FIRST_STEPS = 110
#: Log-odds taken off every text, as the strongest of very many harmless windows is a bit above zero.
MARGIN = 2.0
#: A step takes fewer texts if they are long, but always one.
BATCH_CHARS = 500_000

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 17) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"word": (WORD_BUCKETS, INPUTS), "char": (CHAR_BUCKETS, INPUTS),
              "attend": (2 * STATES,), "out": (2 * STATES,)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_in": (INPUTS, 3 * STATES), f"{way}_state": (STATES, 3 * STATES),
                   f"{way}_bias": (3 * STATES,)}
    weights = {name: rng.normal(0, 0.1 if name in ("word", "char") else 0.3, shape)
               for name, shape in shapes.items()}
    weights["bias"] = np.array([-4.0])
    return {name: w.astype(np.float32) for name, w in weights.items()}


class Windows:
    """The overlapping windows of a block of texts, as numbers of its distinct words."""

    def __init__(self, words: Words):
        _, sample, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.buckets = (mix(words.hashes[sample]) % np.uint64(WORD_BUCKETS)).astype(np.int64)
        sizes = words.ends[sample] - words.starts[sample]
        self.char_starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(words.starts[sample] - self.char_starts, sizes)
        data = np.append(words.data, 0).astype(np.uint64)
        before = np.where(at == np.repeat(words.starts[sample], sizes), 0, data[at - 1])
        after = np.where(at + 1 == np.repeat(words.ends[sample], sizes), 0, data[at + 1])
        runs = (before << np.uint64(16)) | (data[at] << np.uint64(8)) | after
        self.chars = (mix(runs) % np.uint64(CHAR_BUCKETS)).astype(np.int64)

        counts = words.counts()
        each = np.where(counts > 0, np.maximum(-(-(counts - STRIDE_WORDS) // STRIDE_WORDS), 1), 0)
        self.text = np.repeat(np.arange(len(counts)), each)
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        start = words.first[self.text] + nth * STRIDE_WORDS
        place = start[:, None] + np.arange(WINDOW_WORDS)
        self.inside = place < words.first[self.text + 1][:, None]
        padding = len(sample)
        self.words = np.where(self.inside, np.append(number, padding)[
            np.minimum(place, len(number))], padding)


def _gates(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _recur(inputs: np.ndarray, words: np.ndarray, state: np.ndarray, steps: range,
           trace: list | None) -> np.ndarray:
    """States of a gated recurrent unit after each word, in the order of ``steps``."""
    h = np.zeros((len(words), STATES), np.float32)
    states = np.empty((WINDOW_WORDS, *h.shape), np.float32)
    for t in steps:
        x, own = inputs[words[:, t]], h @ state
        gates = _gates(x[:, :2 * STATES] + own[:, :2 * STATES])
        update, reset = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(x[:, 2 * STATES:] + reset * own[:, 2 * STATES:])
        if trace is not None:
            trace.append((t, h, own[:, 2 * STATES:], update, reset, new))
        h = new + update * (h - new)
        states[t] = h
    return states


def forward(weights: Weights, windows: Windows, trace: dict | None = None) -> np.ndarray:
    """Log-odds of each window."""
    vectors = weights["word"][windows.buckets]
    if len(vectors):
        vectors = vectors + np.add.reduceat(weights["char"][windows.chars], windows.char_starts)
    vectors = np.vstack([vectors, np.zeros((1, INPUTS), np.float32)])
    both = []
    for way, steps in (("ahead", range(WINDOW_WORDS)), ("back", range(WINDOW_WORDS)[::-1])):
        steps_seen = None if trace is None else trace.setdefault(way, [])
        inputs = vectors @ weights[f"{way}_in"] + weights[f"{way}_bias"]
        both.append(_recur(inputs, windows.words, weights[f"{way}_state"], steps, steps_seen))
    states = np.concatenate(both, axis=2)
    attention = np.where(windows.inside.T, states @ weights["attend"], -1e9)
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention[:, :, None] * states).sum(axis=0)
    if trace is not None:
        trace |= {"vectors": vectors, "states": states, "attention": attention, "pooled": pooled}
    return pooled @ weights["out"] + weights["bias"]


def backward(weights: Weights, windows: Windows, trace: dict, slope: np.ndarray) -> Weights:
    """Gradients of all weights, given the loss's slope for each window's log-odds."""
    states, attention, pooled = trace["states"], trace["attention"], trace["pooled"]
    to_pooled = slope[:, None] * weights["out"]
    to_attention = attention * ((states - pooled) * to_pooled).sum(axis=2)
    to_states = (attention[:, :, None] * to_pooled
                 + to_attention[:, :, None] * weights["attend"])
    grads = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True),
             "attend": np.einsum("tb,tbs->s", to_attention, states)}
    to_vectors = np.zeros_like(trace["vectors"])
    for way, part in (("ahead", slice(None, STATES)), ("back", slice(STATES, None))):
        state = weights[f"{way}_state"]
        to_inputs = np.zeros((len(trace["vectors"]), 3 * STATES), np.float32)
        to_state, carried = np.zeros_like(state), 0
        for t, h, own, update, reset, new in reversed(trace[way]):
            to_h = to_states[t][:, part] + carried
            to_new = to_h * (1 - update) * (1 - new ** 2)
            to_update = to_h * (h - new) * update * (1 - update)
            to_reset = to_new * own * reset * (1 - reset)
            np.add.at(to_inputs, windows.words[:, t],
                      np.concatenate([to_update, to_reset, to_new], axis=1))
            to_own = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            to_state += h.T @ to_own
            carried = to_h * update + to_own @ state.T
        grads |= {f"{way}_state": to_state, f"{way}_bias": to_inputs.sum(axis=0),
                  f"{way}_in": trace["vectors"].T @ to_inputs}
        to_vectors += to_inputs @ weights[f"{way}_in"].T
    sizes = np.diff(np.append(windows.char_starts, len(windows.chars)))
    grads["word"], grads["char"] = np.zeros_like(weights["word"]), np.zeros_like(weights["char"])
    np.add.at(grads["word"], windows.buckets, to_vectors[:-1])
    np.add.at(grads["char"], windows.chars, np.repeat(to_vectors[:-1], sizes, axis=0))
    return grads


def pool_windows(log_odds: np.ndarray, text: np.ndarray, texts: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of each text, and how they change with those of each window.

    A text without words has log-odds of minus infinity.
    """
    odds = log_odds.astype(np.float64)
    most = np.full(texts, -np.inf)
    np.maximum.at(most, text, odds)
    weight = np.exp(odds - most[text])
    weight /= np.bincount(text, weight, texts)[text]
    pooled = np.where(np.isfinite(most), np.bincount(text, weight * odds, texts), -np.inf)
    return pooled, weight * (1 + odds - pooled[text])


def text_scores(log_odds: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The probability that each text is toxic; 0 for a text without words."""
    return _gates(pool_windows(log_odds, text, texts)[0] - MARGIN)


def train(texts: list[str], toxic: np.ndarray, seed: int = 17) -> Weights:
    """Fit the network to labelled texts by stochastic gradient descent with Adam.

    Without any words to learn from, the weights give every text a score of 0.
    """
    weights, rng = new_weights(seed), np.random.default_rng(seed)
    means = {name: np.zeros_like(w) for name, w in weights.items()}
    squares = {name: np.zeros_like(w) for name, w in weights.items()}
    order = np.zeros(0, np.int64)
    sizes = np.array([len(text) for text in texts], np.int64)
    learned = False
    for step in range(1, STEPS + 1 if len(texts) else 1):
        if not len(order):
            order = rng.permutation(len(texts))
        fitting = np.searchsorted(np.cumsum(sizes[order[:BATCH_TEXTS]]), BATCH_CHARS, side="right")
        count = max(int(fitting), 1)
        chosen, order = order[:count], order[count:]
        windows = Windows(split_words(pa.array([texts[n] for n in chosen], pa.string()),
                                      PLAIN_WORDS, lower=True))
        if not len(windows.text):
            continue
        learned = True
        trace: dict = {}
        log_odds = forward(weights, windows, trace)
        pooled, share = pool_windows(log_odds, windows.text, len(chosen))
        slope = (_gates(pooled) - toxic[chosen])[windows.text] * share
        if step <= FIRST_STEPS:
            clean = np.exp(-np.bincount(windows.text, np.logaddexp(0, log_odds), len(chosen)))
            slope = np.where(toxic[chosen], -clean / np.maximum(1 - clean, 1e-6), 1)[windows.text]
            slope = slope * _gates(log_odds)
        slope = (slope / len(chosen)).astype(np.float32)
        for name, grad in backward(weights, windows, trace, slope).items():
            means[name] += 0.1 * (grad - means[name])
            squares[name] += 0.01 * (grad ** 2 - squares[name])
            weights[name] -= (LEARNING_RATE * (means[name] / (1 - 0.9 ** step))
                              / (np.sqrt(squares[name] / (1 - 0.99 ** step)) + 1e-6))
    if not learned:
        weights["bias"][:] = -np.inf
    return weights


def learn(docs: DataFrame, labels: DataFrame) -> Weights:
    """Train on documents whose ``labels.toxic`` is 0 or 1.

    Takes up to 1,500 whole texts of each label, of any length, in the order of a hash of their ids;
    fewer if they have over 8 million characters together.
    """
    known = docs.where(F.length("text") > 0).select("doc_id", F.length("text").alias("size")).join(
        labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    sample = set()
    for toxic in (0, 1):
        size = 0
        for row in (known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id", "size")
                    .limit(SAMPLE_TEXTS).collect()):
            if size < SAMPLE_CHARS:
                sample.add((row["doc_id"], toxic))
            size += row["size"]
    # The sample's size is fixed, so its ids can go to every task and no other text moves.
    ids = docs.sparkSession.createDataFrame(
        sorted(sample), T.StructType([docs.schema["doc_id"], T.StructField("toxic", T.IntegerType())]))
    rows = (docs.where(F.length("text") > 0).select("doc_id", "text")
            .join(F.broadcast(ids), "doc_id").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    return train([row["text"] for row in rows], np.array([row["toxic"] == 1 for row in rows]))


def _scores(weights: Weights):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 1 << 18):
                windows = Windows(split_words(block["text"], PLAIN_WORDS, lower=True))
                scores = np.zeros(block.num_rows)
                if len(windows.text):
                    scores = text_scores(forward(weights, windows), windows.text, block.num_rows)
                names = [name for name in block.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*[block[name] for name in names], pa.array(scores)], [*names, "score"])

    return score


def score_toxicity(docs: DataFrame, weights: Weights, **carry: Column) -> DataFrame:
    """How likely each text is toxic: the ``carry`` columns, then ``score`` from 0 to 1.

    All windows of the whole text count.  A text that is null or has no words scores 0.
    """
    rows = docs.select(*[c.alias(name) for name, c in carry.items()], "text")
    schema = T.StructType([*[f for f in rows.schema.fields if f.name != "text"],
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_scores(weights), schema)


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones.

    Returns (doc_id, held_out, score, predicted); held-out documents taught nothing.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    weights = learn(docs.where(~held_out), read_table(spark, source_dir, "labels"))
    return score_toxicity(docs, weights, doc_id=F.col("doc_id"), held_out=held_out).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
