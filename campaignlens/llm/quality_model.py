"""Text quality from word vectors made by random indexing and a small neural network.

Every word type has a fixed sparse random vector.  The vector of a word is the sum of those of its
neighbours over a sample, so no co-occurrence matrix is built.  A document is the mean of its words'
vectors; a network with one hidden layer turns it into a probability, and a temperature fitted on
documents kept out of the training makes the probabilities match their frequencies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage
from campaignlens.llm.texts import utf8

LABELLED_DOCS = 8000  # labelled documents that the model is fitted on, about
FREQUENT_WORDS = 8192  # words with a vector of their own; the others share one by their shape
SHAPES = 1024
SIZE = 64
NEIGHBOURS = 2
HIDDEN = 32

_SHAPE = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 48 if 48 <= b <= 57 else b for b in range(256)
)


@dataclass
class WordVectors:
    """``words``: the frequent words; ``vectors``: one row per word, then per shape, then for "the
    same word again"."""

    words: list[bytes]
    vectors: np.ndarray = field(default_factory=lambda: _index_vectors())

    @cached_property
    def number(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words)}

    def ids(self, text: bytes) -> np.ndarray:
        """Row of each word.  The shape of a word is the kinds of its first and last two characters."""
        number, found = self.number, []
        for word in text.split():
            i = number.get(word)
            if i is None:
                kinds = word.translate(_SHAPE)
                i = FREQUENT_WORDS + zlib.crc32(kinds[:2] + kinds[-2:]) % SHAPES
            found.append(i)
        return np.array(found, np.int64)

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean vector of a text; zeros for a text without words."""
        ids = self.ids(text)
        if not len(ids):
            return np.zeros(SIZE, np.float32)
        again = np.count_nonzero(ids[1:] == ids[:-1])
        uses = np.bincount(ids, minlength=len(self.vectors)) if len(ids) > len(self.vectors) else None
        total = uses.astype(np.float32) @ self.vectors if uses is not None else self.vectors[ids].sum(0)
        return (total + again * self.vectors[-1]) / len(ids)


def _index_vectors(seed: int = 7) -> np.ndarray:
    """Sparse random vectors of 1, -1 and mostly 0."""
    chance = np.random.default_rng(seed).random((FREQUENT_WORDS + SHAPES + 1, SIZE))
    return ((chance < 0.06).astype(np.float32) - (chance > 0.94)).astype(np.float32)


def _context_sums(batches: Iterator[pa.RecordBatch], words) -> Iterator[pa.RecordBatch]:
    """Sum over a partition of the index vectors of each word's neighbours, as one row."""
    index = words.value.vectors
    sums = np.zeros_like(index)
    for batch in batches:
        for text in utf8(batch.column(0)):
            ids = words.value.ids(text)
            for step in range(1, NEIGHBOURS + 1):
                np.add.at(sums, ids[step:], index[ids[:-step]])
                np.add.at(sums, ids[:-step], index[ids[step:]])
    yield pa.record_batch({"sums": pa.array([sums.tobytes()], pa.binary())})


@dataclass
class QualityModel:
    words: WordVectors
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logit(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum(features @ w1 + b1, 0) @ w2 + b2)[..., 0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(features) / self.temperature, -30, 30)))


def fit_network(features: np.ndarray, labels: np.ndarray, steps: int = 1500, seed: int = 7) -> tuple[list[np.ndarray], float]:
    """Two layers by Adam on four fifths of the rows; the temperature by search on the rest."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    kept, rest = order[len(labels) // 5 :], order[: len(labels) // 5]
    layers = [draw.normal(0, 0.2, (features.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.2, (HIDDEN, 1)), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for t in range(1, steps + 1 if len(kept) else 1):
        rows = draw.choice(kept, min(len(kept), 512))
        x, y = features[rows], labels[rows, None]
        inner = np.maximum(x @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -30, 30))) - y) / len(rows)
        back = error @ layers[2].T * (inner > 0)
        for i, slope in enumerate((x.T @ back, back.sum(0), inner.T @ error, error.sum(0))):
            slope = slope + 1e-4 * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] = layers[i] - 0.01 * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    tried = np.geomspace(0.25, 8, 41)
    if not len(rest):
        return layers, 1.0
    logits = QualityModel(None, layers).logit(features[rest])
    signs = np.where(labels[rest] > 0, 1, -1)
    return layers, float(tried[np.argmin([np.logaddexp(0, -signs * logits / t).mean() for t in tried])])


def learn(labelled: DataFrame, labelled_docs: int = LABELLED_DOCS) -> QualityModel:
    """Fit to columns ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad) of about ``labelled_docs``
    documents, chosen by a hash of ``doc_id`` and stored once.  Rows without a label teach nothing, rows
    that repeat teach twice, and a null text is an empty one; without any label every text scores one half."""
    context = labelled.sparkSession.sparkContext
    usable = labelled.where("quality is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality")
    share = min(1.0, labelled_docs / max(1, usable.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) < share * (1 << 53)
    sample = cut_lineage(usable.where(drawn).select("text", "quality"))
    frequent = (
        sample.select(F.explode(F.split("text", "[ \\t-\\r]+")).alias("word")).where("word <> ''")
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    )
    words = WordVectors([r["word"].encode() for r in frequent.collect()])
    shared = context.broadcast(words)
    sums = sum(
        (np.frombuffer(r["sums"], np.float32).reshape(-1, SIZE) for r in sample.select("text").coalesce(8).mapInArrow(lambda b: _context_sums(b, shared), "sums binary").toLocalIterator()),
        np.zeros_like(words.vectors),
    )
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    words = WordVectors(words.words, (sums / np.maximum(length, 1e-6) + words.vectors / 4).astype(np.float32))
    shared = context.broadcast(words)

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.pooled(t) for t in utf8(texts)], pa.list_(pa.float32()))

    rows = sample.select(features("text").alias("x"), F.col("quality").cast("double").alias("y")).collect()
    x = np.array([r["x"] for r in rows], np.float64).reshape(-1, SIZE)
    if not rows:
        return QualityModel(words, [np.zeros((SIZE, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    return QualityModel(words, *fit_network(x, np.array([r["y"] for r in rows])))


def quality(text: Column, model: QualityModel, context) -> Column:
    """Probability (0 to 1) that a whole text is good.  Null and empty texts get that of no words; equal
    texts get equal scores, and a text of any length is pooled whole."""
    shared = context.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        pooled = np.array([shared.value.words.pooled(t) for t in utf8(texts)], np.float64).reshape(-1, SIZE)
        return pa.array(shared.value.probability(pooled), pa.float64())

    return score(text)
