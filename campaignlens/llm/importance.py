"""Importance resampling: draw the documents that look most like a target collection.

Runs of one to three words are hashed into buckets.  A bucket gains by how much more often the
target has it than the documents do, a document weighs the sum of its buckets' gains, and a random
term per document turns the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage
from campaignlens.functions.ordering import with_position
from campaignlens.llm.span_crc import crc32_of_spans
from campaignlens.llm.texts import plain_words, utf8

BUCKETS = 10_000
LONGEST_RUN = 3
FEWEST_WORDS = 20
PER_CENT = 5
SEED = 42
_WORDS_AT_ONCE = 1 << 17


def word_counts(texts: list[bytes]) -> np.ndarray:
    """Number of words of each text, from :func:`plain_words`."""
    return np.array([t.count(b" ") + bool(t) for t in texts], np.int64)


def hashed_runs(texts: list[bytes], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every run of words of the texts (from :func:`plain_words`), in parts.
    A part's size is bounded however long a text is."""
    data = np.frombuffer(b"".join(t + b" " for t in texts if t), np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    owner = np.repeat(np.arange(len(texts)), word_counts(texts))
    for at in range(0, len(ends), _WORDS_AT_ONCE):
        for more in range(LONGEST_RUN):
            first = np.arange(at, min(at + _WORDS_AT_ONCE, len(ends) - more))
            first = first[owner[first] == owner[first + more]]
            yield owner[first], crc32_of_spans(data, starts[first], ends[first + more]) % buckets


def _bucket_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs of a task's texts fall into each bucket."""
    uses = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, found in hashed_runs([plain_words(t) for t in utf8(batch.column(0))]):
            uses += np.bincount(found, minlength=BUCKETS)
    yield pa.record_batch({"bucket": pa.array(np.arange(BUCKETS)), "uses": pa.array(uses)})


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Gain of each bucket, in thousandths of a natural logarithm."""
    count = lambda df: df.select("text").mapInArrow(_bucket_uses, "bucket long, uses long")
    none = F.lit(0).cast("long")
    both = count(docs).select("bucket", F.col("uses").alias("s"), none.alias("t")).union(count(target).select("bucket", none, "uses"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"), none, none)  # also if a table has no partition
    sums = both.union(every).groupBy("bucket").agg(*[F.sum(c).cast("double").alias(c) for c in "st"])
    total = lambda c: F.sum(c).over(Window.partitionBy()) + BUCKETS  # over the fixed number of buckets
    ratio = (F.col("t") + 1) * total("s") / ((F.col("s") + 1) * total("t"))
    rows = sums.select("bucket", F.floor(1000 * F.ln(ratio)).alias("gain")).collect()
    return np.array([r["gain"] for r in sorted(rows)], np.int64)


def resampled(docs: DataFrame, target: DataFrame, per_cent: int = PER_CENT, fewest_words: int = FEWEST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Drawn are the ``per_cent`` of the documents with ``fewest_words`` or more that score highest; they have a
    rank from 1 on, all others none.  Both tables need ``text``, and ``docs`` a ``doc_id``; other columns are
    ignored.  A null or empty text has no runs and weight 0.  Equal scores go to the smaller id, and a null id
    comes first; rows that repeat are drawn each by itself.  No documents give no rows; an empty target still
    gives every document a weight.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target))

    @F.arrow_udf("struct<n_words long, n_features long, weight long>")
    def weigh(texts: pa.Array) -> pa.Array:
        plain = [plain_words(t) for t in utf8(texts)]
        runs, weight = np.zeros(len(plain), np.int64), np.zeros(len(plain), np.int64)
        for owner, found in hashed_runs(plain):
            runs += np.bincount(owner, minlength=len(plain))
            weight += np.bincount(owner, gains.value[found], len(plain)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in (word_counts(plain), runs, weight)], ["n_words", "n_features", "weight"])

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296)))
    weighed = docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + luck))
    drawable = F.col("n_words") >= fewest_words
    drawn = scored.where(drawable).count() * per_cent // 100
    placed = with_position(scored, [(~drawable).asc(), F.col("score").desc(), F.col("doc_id").asc()])
    return placed.withColumn("rank", F.when(F.col("position") <= drawn, F.col("position"))).drop("position")
