"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to four bytes long.  A byte costs its code length under
the longest context that the language knows, or an escape and its cost under the next shorter one.
Statistics are frozen after training, so the cost of a byte depends on its context alone: the trees
are laid out as one table of (context, byte) → code length per language, and a text's code length
is a sum of table entries.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage
from campaignlens.llm.frequent import most_frequent
from campaignlens.llm.texts import utf8

ORDER = 4
DOCS_PER_LANGUAGE = 1500  # labelled documents that the trees are learned from, about
MOST_GRAMS = 200_000  # distinct context-byte runs of each language that reach the driver, the most frequent
TABLE_BYTES = 16_000_000  # size of the cost table for each language, which bounds the number of contexts
UNKNOWN = "und"

_BYTES_AT_ONCE = 1 << 20
# Letters as lower case, other ASCII as a space; other bytes as they are.
_FOLD = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in bytes(range(256)).lower())


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of runs of ORDER + 1 bytes per language; a text starts after spaces."""
    for batch in batches:
        languages, texts = batch.column(0).to_pylist(), utf8(batch.column(1))
        for language in set(languages):
            joined = b"".join(b" " * ORDER + t.translate(_FOLD) for t, own in zip(texts, languages) if own == language)
            codes = np.frombuffer(joined, np.uint8).astype(np.int64)
            grams = sum(codes[k : len(codes) - ORDER + k] << 8 * (ORDER - k) for k in range(ORDER + 1)) if len(codes) > ORDER else codes[:0]
            values, counts = np.unique(grams, return_counts=True)
            yield pa.record_batch({"lang": pa.array([language] * len(values)), "gram": pa.array(values), "n": pa.array(counts)})


@dataclass
class ContextTrees:
    """``code``: symbol of each byte; ``step``: next context; ``cost``: bits per language."""

    languages: list[str]
    code: np.ndarray
    step: np.ndarray
    cost: np.ndarray
    start: int

    def bits(self, text: bytes) -> np.ndarray:
        """Code length of a text in each language."""
        total, state = np.zeros(len(self.languages)), self.start
        folded = np.frombuffer(text.translate(_FOLD), np.uint8)
        for at in range(0, len(folded), _BYTES_AT_ONCE):
            symbols = self.code[folded[at : at + _BYTES_AT_ONCE]]
            states = np.zeros(len(symbols) + 1, np.int32)
            states[0] = state
            for _ in range(ORDER):  # a context reaches back ORDER bytes, so this many rounds settle it
                states[1:] = self.step[states[:-1] + symbols]
            total += self.cost[states[:-1] + symbols].sum(0, dtype=np.float64)
            state = states[-1]
        return total


def build_trees(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray, table_bytes: int = TABLE_BYTES) -> ContextTrees:
    """Lay out the context trees from counts of (language index, run of ORDER + 1 bytes)."""
    seen = np.unique(np.concatenate([grams & 0xFF, [32]]))
    width = len(seen) + 1  # the last symbol stands for bytes that training never saw
    code = np.full(256, width - 1, np.int32)
    code[seen] = np.arange(len(seen))
    symbol, past = code[grams & 0xFF], grams >> 8
    # Contexts as their bytes with a leading 1, so that lengths differ; the most frequent ones fit the table.
    named = [(1 << 8 * k) | past & ((1 << 8 * k) - 1) for k in range(ORDER + 1)]
    names, where = np.unique(np.concatenate(named), return_inverse=True)
    if len(names) > (most := max(1, table_bytes // (4 * width))):
        # Every language in turn puts in its next most frequent context, however small it is.
        rank = np.full(len(names), len(names))
        for own in range(len(languages)):
            uses = np.bincount(where, np.tile(counts * (language == own), ORDER + 1), len(names))
            order = np.argsort(-uses, kind="stable")[: np.count_nonzero(uses)]
            rank[order] = np.minimum(rank[order], np.arange(len(order)))
        names = names[np.argsort(rank, kind="stable")[:most]]
    names = np.unique(np.concatenate([[1], names]))

    def find(wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
        return np.where(names[at] == wanted, at, -1)

    def longest(length: int, values: np.ndarray) -> np.ndarray:
        """The longest known context that ends the given bytes."""
        state = np.zeros(values.shape, np.int64)
        for k in range(1, length + 1):
            at = find((1 << 8 * k) | values & ((1 << 8 * k) - 1))
            state = np.where(at >= 0, at, state)
        return state

    n = np.zeros((len(names), width, len(languages)), np.float32)
    for context in named:
        at = find(context)
        np.add.at(n, (at[at >= 0], symbol[at >= 0], language[at >= 0]), counts[at >= 0])
    total, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        own, escape = -np.log2(n / (total + kinds)), -np.log2(kinds / (total + kinds))
    cost, step = np.empty_like(n), np.zeros((len(names), width), np.int64)
    lengths = np.searchsorted([1 << 8 * k for k in range(1, ORDER + 1)], names, "right")
    for k in range(ORDER + 1):
        rows = np.flatnonzero(lengths == k)
        tail = names[rows] & ((1 << 8 * k) - 1)
        shorter = cost[longest(k - 1, tail)] if k else np.full((len(rows), width, len(languages)), 8, np.float32)
        cost[rows] = np.where(n[rows] > 0, own[rows], np.where(total[rows] > 0, escape[rows] + shorter, shorter))
        for s, byte in enumerate(seen):
            step[rows, s] = longest(min(k + 1, ORDER), tail << 8 | int(byte))
    start = int(longest(ORDER, np.array([int.from_bytes(b" " * ORDER)]))[0])
    return ContextTrees(languages, code, (step * width).astype(np.int32).ravel(), cost.reshape(-1, len(languages)), start * width)


def learn(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ContextTrees:
    """Learn from ``text`` and ``lang`` of about ``docs_per_language`` documents of each language,
    chosen by a hash of ``doc_id``.  Rows without a text or language teach nothing, and repeated rows
    teach twice.  All bounds are per language, so a small one keeps its tree beside large ones."""
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return build_trees([UNKNOWN], *(np.empty(0, np.int64) for _ in range(3)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    counted = usable.where(drawn).select("lang", "text").mapInArrow(_gram_counts, "lang string, gram long, n long")
    rows = most_frequent(cut_lineage(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))), MOST_GRAMS, "lang").toArrow()
    languages = sorted(sizes)
    index = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    return build_trees(languages, index.astype(np.int64), rows["gram"].to_numpy(), rows["n"].to_numpy())


def predicted(text: Column, trees: ContextTrees, context) -> Column:
    """``lang_pred`` and ``score``, its share of the probability (0 to 1), for whole texts.
    A text that is null or has no letter is ``und`` with score 0.  Of languages with equal code lengths the
    first by name is taken; a text of any length is read whole."""
    model = context.broadcast(trees)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        trees = model.value
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
        names, scores = [], []
        for text, known in zip(utf8(texts), lettered):
            bits = trees.bits(text) if known else np.zeros(1)
            names.append(trees.languages[int(bits.argmin())] if known else UNKNOWN)
            scores.append(float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum()) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)
