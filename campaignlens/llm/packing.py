"""Harmonic packing of documents into training sequences of a fixed number of tokens.

A piece longer than capacity/(k+1) and no longer than capacity/k belongs to class k, whose
sequences take k pieces each, whatever their exact lengths.  A class therefore fills its sequences
by counting alone, on all workers at once.  A document that would leave too much room in its class
gives off a piece that fits the next class exactly, and its rest is classed again.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.numbering import number_within
from campaignlens.llm.tokenizer import read_encoder

CAPACITY = 2048
END_ID = 1
SLACK = 0.04  # share of a sequence that whole pieces of one length may leave empty

_PIECES = "array<struct<start long, length long, ids_crc32 long, doc_tokens long, ids binary>>"


@lru_cache(None)
def cuts(length: int, capacity: int = CAPACITY) -> tuple[int, ...]:
    """Lengths of the pieces that a document's last ``length`` < capacity tokens are cut into."""
    if not length:
        return ()
    fit = capacity // length
    if capacity - fit * length <= SLACK * capacity:
        return (length,)
    piece = capacity // (fit + 1)
    return (piece, *cuts(length - piece, capacity))


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut them: one row per piece with its
    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and ``ids`` if asked for."""
    encoder = docs.sparkSession.sparkContext.broadcast(read_encoder(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(_PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        encode = encoder.value.encode
        offsets, starts, lengths, sums, totals, kept = [0], [], [], [], [], []
        for text in texts:
            ids = encode(text.as_py() or "") + end
            whole, rest = divmod(len(ids) // 4, capacity)
            start = 0
            for length in (*[capacity] * whole, *cuts(rest, capacity)):
                own = ids[4 * start : 4 * (start + length)]
                starts.append(start)
                lengths.append(length)
                sums.append(zlib.crc32(own))
                totals.append(len(ids) // 4)
                kept.append(own if with_ids else None)
                start += length
            offsets.append(len(starts))
        rows = pa.StructArray.from_arrays(
            [*(pa.array(column, pa.int64()) for column in (starts, lengths, sums, totals)), pa.array(kept, pa.binary())],
            ["start", "length", "ids_crc32", "doc_tokens", "ids"],
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    rows = docs.select("doc_id", F.explode(cut("text")).alias("p")).select("doc_id", "p.*")
    return rows if with_ids else rows.drop("ids")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Put every token of every document into exactly one sequence of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per piece: the columns
    of :func:`pieces` with ``sequence_id`` and ``offset``, the piece's place in its sequence.  A null
    or empty text is packed as its end token; repeated rows are packed each; no rows give none.
    """
    fit = F.floor(F.lit(capacity) / F.col("length")).cast("int")
    classed = pieces(docs, tokenizer_file, capacity, end_id, with_ids).withColumn("fit", fit)
    placed = number_within(classed, "fit", ["doc_id", "start", "length", "ids_crc32"], "place")
    numbered = placed.withColumn("bin", F.floor(F.col("place") / F.col("fit")))
    sequence = F.col("bin") * (capacity + 1) + F.col("fit")
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.withColumn("sequence_id", sequence.cast("long"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids)
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from :func:`pack` with ``with_ids``: ``sequence_id``, ``ids``
    (little-endian unsigned 32-bit, without padding) and ``doc_starts``, where each piece begins."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # of one token each at the shortest
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.col("parts.offset").alias("doc_starts"),
    )
