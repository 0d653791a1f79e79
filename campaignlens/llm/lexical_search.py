"""Ranked search for the documents that share the most telling words with each item.

Documents are read once for the items' terms.  What they have of them is stored, and blocks of it
become grids of terms by documents that are searched for all items (:mod:`impact_grid`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from campaignlens.functions.lineage import cut_lineage
from campaignlens.llm.impact_grid import ImpactGrid
from campaignlens.llm.texts import plain_words, utf8

BEST = 50
ITEM_BYTES = 4_000_000  # text of the items that one pass over the documents searches for, about
BLOCK_TERMS = 1_000_000  # terms of one grid, about
BLOCK_DOCS = 1 << 15
LENGTH_SHARE = 50  # per cent of a document's length, against the mean, that dampens its terms


def _found_terms(terms: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document with a word: its id, number of words, and which of ``terms`` it has how often."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(terms.value)}
        for batch in batches:
            sizes, held, uses = [], [], []
            for text in utf8(batch.column(1)):
                words = plain_words(text).split()
                numbers, counts = np.unique([i for i in map(number.get, words) if i is not None], return_counts=True)
                sizes.append(len(words))
                held.append(numbers.astype("<i4").tobytes())
                uses.append(counts.astype("<i4").tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.binary()), pa.array(uses, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n", "terms", "uses"]).filter(pa.array([s > 0 for s in sizes], pa.bool_()))

    return find


def _numbers(column: pa.Array) -> np.ndarray:
    """All numbers of a binary column, one row after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4")


def _documents_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term, df = np.unique(_numbers(batch.column(0)), return_counts=True)
        yield pa.record_batch({"term": pa.array(term, pa.int64()), "df": pa.array(df, pa.int64())})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A task's stored documents in blocks that one grid takes."""
    held, terms, docs = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            held.append(part)
            terms, docs = terms + sum(map(len, part.column(2).to_pylist())) // 4, docs + len(part)
            if terms >= BLOCK_TERMS or docs >= BLOCK_DOCS:
                yield pa.Table.from_batches(held)
                held, terms, docs = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _searched(items: Broadcast, n_docs: int, n_words: int, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of each block for every item: item number, document and score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = items.value
        least = np.ones(len(wanted), np.int64)  # the score that a later block must reach to matter
        best = [np.empty(0, np.int64)] * len(wanted)
        for block in _blocks(batches):
            block = block.sort_by("n")  # short documents have high impacts; side by side they share few ranges
            sizes = block["n"].to_numpy()
            terms, uses = _numbers(block["terms"]), _numbers(block["uses"]).astype(np.int64)
            columns = np.repeat(np.arange(len(block)), [len(t) // 4 for t in block["terms"].to_pylist()])
            dampened = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * n_docs // n_words
            impacts = 1_000_000_000 * uses // (1000 * uses + 20 * dampened[columns])
            present, rows = np.unique(terms, return_inverse=True)
            if not len(present):
                continue
            grid = ImpactGrid(rows, columns, impacts, len(present), len(block))
            for i, asked in enumerate(wanted):
                at = np.minimum(np.searchsorted(present, asked), len(present) - 1)
                known = present[at] == asked
                if not known.any():
                    continue
                found, scores = grid.best(at[known], weights[asked[known]], limit, int(least[i]))
                best[i] = np.sort(np.concatenate([best[i], scores]))[-limit:]
                if len(best[i]) == limit:
                    least[i] = max(1, best[i][0])
                yield pa.record_batch([pa.array(np.full(len(found), i)), block["doc_id"].take(pa.array(found)).combine_chunks(), pa.array(scores)], ["item", "doc_id", "score"])

    return search


def _best_documents(docs: DataFrame, items: list[tuple], limit: int) -> DataFrame:
    """Number of the item, ``rank``, ``doc_id`` and ``score`` for items as (id, text)."""
    context, id_type = docs.sparkSession.sparkContext, docs.schema["doc_id"].dataType
    words = [{*plain_words((text or "").encode()).split()} for _, text in items]
    terms = sorted(set().union(*words))
    asked = context.broadcast(terms)
    stored = StructType([StructField("doc_id", id_type)]).add("n", "long").add("terms", "binary").add("uses", "binary")
    held = cut_lineage(docs.select("doc_id", "text").mapInArrow(_found_terms(asked), stored))
    n_docs, n_words = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(terms), np.int64)
    for term, df in held.select("terms").mapInArrow(_documents_per_term, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        frequency[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    number = {term: i for i, term in enumerate(terms)}
    wanted = context.broadcast(([np.sort(np.array([number[w] for w in own], np.int64)) for own in words], weights))
    hits = StructType([StructField("item", LongType()), StructField("doc_id", id_type)]).add("score", "long")
    found = held.mapInArrow(_searched(wanted, n_docs, max(1, n_words), limit), hits)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def ranked_documents(docs: DataFrame, items: DataFrame, limit: int = BEST, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``limit`` best documents of every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    Every row of ``items`` is searched for by itself, also if its id repeats or is null.  Null texts and
    texts without a word find nothing and are never found.  Equal scores rank by ``doc_id``, and repeated
    documents take a rank each.  The size of the items is measured first: each ``item_bytes`` of text take
    one pass over the documents.
    """
    spark, asked = docs.sparkSession, cut_lineage(items.select("item_id", "text").where("text is not null"))
    passes = -(-asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // item_bytes)
    results = []
    for n in range(passes):
        part = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()]
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(part)],
                                    StructType([StructField("item", LongType()), StructField("item_id", items.schema["item_id"].dataType)]))
        best = _best_documents(docs, part, limit).join(ids, "item")
        results.append(cut_lineage(best.select("item_id", "rank", "doc_id", "score")))
    if not results:
        return items.select("item_id").join(docs.select("doc_id"), F.lit(False)).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    every = results[0]
    for more in results[1:]:
        every = every.union(more)
    return every
