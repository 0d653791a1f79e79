"""Shards for documents by a hierarchical weighted hash tree, in SQL functions alone.

A tree is a list of regions, a region a list of racks, and a rack a list of shard weights.  At each
level every branch draws an exponential variate for a document, from a hash of the document and the
branch's place, divided by the weight below the branch; the document descends into the smallest.
A changed weight changes the draws on its own path only, so documents move into a branch that gained
weight or out of one that lost some, and all others stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.numbering import number_within

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 3
RECORD_BYTES = 8  # stored beside each text


def _groups(items: list, size: int) -> list[list]:
    return [items[i : i + size] for i in range(0, len(items), size)]


def even_tree(shards: int) -> list[list[list[float]]]:
    """A tree of equal shards."""
    return _groups(_groups([1.0] * shards, SHARDS_PER_RACK), RACKS_PER_REGION)


def _weight(branch: Sequence | float) -> float:
    return sum(map(_weight, branch)) if isinstance(branch, Sequence) else branch


def _descended(key: Column, place: tuple[int, ...], branches: Sequence) -> Column:
    """Number of the branch below ``place`` that a key descends into."""
    draws = []
    for number, branch in enumerate(branches):
        hashed = F.xxhash64(key, *map(F.lit, (*place, number)))
        uniform = (F.shiftrightunsigned(hashed, 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / _weight(branch)).alias("draw"), F.lit(number).alias("branch")))
    return F.least(*draws)["branch"] if len(draws) > 1 else F.lit(0)


def with_shard(df: DataFrame, key: str, tree: Sequence, name: str) -> DataFrame:
    """Add ``name``, the shard that column ``key`` falls into.  Shards are numbered through the whole
    tree; weights are positive."""
    level, at = [((), tree)], F.lit(0)
    while isinstance(level[0][1], Sequence):
        chosen, first = F, 0
        for number, (place, branches) in enumerate(level):
            chosen = chosen.when(at == number, _descended(F.col(key), place, branches) + first)
            first += len(branches)
        df, at = df.withColumn(name, chosen), F.col(name)
        level = [((*place, i), branch) for place, branches in level for i, branch in enumerate(branches)]
    return df


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document into one of ``shards`` equal shards by its ``doc_id``.

    Returns one row per input row: ``doc_id``, ``size`` (bytes of the text and its record), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... within the shard) and ``grown_shard``, its shard if one more is
    added.  The added shard opens a region, so that documents move into it and nowhere else.  A null
    text has size 8 and checksum 0; rows with a null ``doc_id`` share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    tree = even_tree(shards)
    placed = with_shard(with_shard(measured, "doc_id", tree, "shard"), "doc_id", [*tree, [[1.0]]], "grown_shard")
    return number_within(placed, "shard", ["doc_id", "size", "text_crc32"], "slot")
