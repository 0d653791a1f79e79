"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint is mapped to the bit counts of its two-bit segments.  Two fingerprints that differ
in d bits have count vectors at Manhattan distance d at most, so that distance is a lower bound.
The segments form groups of axes; k differing bits leave all but k groups unchanged, so close
fingerprints share a grid cell in one of the projections on the other groups.  Members of a cell are
compared by Manhattan distance, then by their exact bit distance.  More fingerprints get more groups:
cells become finer, so that few meet by chance.

Counts are kept in unary (0, 01, 11), which turns Manhattan distance into a bit count.  A cell
with many members is dealt out in blocks, and each block reports a spanning forest of its links
instead of every pair: the groups that follow from the links are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from campaignlens.functions.lineage import cut_lineage
from campaignlens.llm.components import components
from campaignlens.llm.texts import utf8

SEED = 42
BLOCK = 4096  # members of a cell that one group compares with as many others
SEGMENTS = 32
PAIRS_PER_MEMBER = 50  # comparisons that take as long as listing a fingerprint in one more cell, about
_SHINGLES_AT_ONCE = 1 << 16
_LOW_BITS = 0x5555555555555555


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of lower-cased word shingles, repeats included; a bit is set if over half the
    shingle hashes have it.  Fewer words form one shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in utf8(texts)], pa.int64())

    return of(text)


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in unary in the segment's own two bits."""
    low, half = F.lit(_LOW_BITS), F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(half).bitwiseAND(low)
    both = fingerprint.bitwiseAND(half).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def segment_groups(fingerprints: int, max_bits: int) -> int:
    """The number of groups that takes the least work for so many distinct fingerprints: each lies in one
    cell per projection, and shares it with others by chance."""

    def work(groups: int) -> float:
        unchanged = SEGMENTS * (groups - max_bits) // groups
        by_chance = fingerprints * (3 / 8) ** unchanged  # two random bits have the same count in 3 of 8 cases
        return comb(groups, max_bits) * (1 + by_chance / PAIRS_PER_MEMBER)

    return min(range(max(1, 2 * max_bits), SEGMENTS + 1), key=work)


def projections(groups: int, max_bits: int) -> list[int]:
    """Bit masks of every choice of all but ``max_bits`` groups of segments."""
    parts = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(SEGMENTS), groups)]
    masks = (sum(chosen) for chosen in combinations(parts, groups - max_bits))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(cells: np.ndarray, prints: np.ndarray, counts: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that join the members of each cell as all its links would.
    Rows come sorted by cell."""
    root, links = np.arange(len(cells)), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    left, step = np.arange(len(cells) - 1), 1
    while len(left := left[left + step < len(cells)]) and len(left := left[cells[left] == cells[left + step]]):
        right = left + step
        near = (root[left] != root[right]) & (np.bitwise_count(counts[left] ^ counts[right]) <= max_bits)
        near &= np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        for a, b in zip(left[near].tolist(), right[near].tolist()):
            if (x := find(a)) != (y := find(b)):
                root[max(x, y)] = min(x, y)
                links.append((a, b))
        if near.any():
            while (root[root] != root).any():
                root = root[root]
        step += 1
    return links


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of each cell; a cell that a batch cuts off waits for its rest."""
    held = np.empty((0, 3), np.int64)
    for batch in chain(batches, [None]):
        if batch is None:
            ready = held
        else:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            rows = np.concatenate([held, rows])
            cut = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            ready, held = rows[:cut], rows[cut:]
        if len(ready):
            prints, counts = ready[:, 1].view(np.uint64), ready[:, 2].view(np.uint64)
            links = _forest(ready[:, 0], prints, counts, max_bits)
            a, b = (ready[[link[i] for link in links], 1] if links else np.empty(0, np.int64) for i in (0, 1))
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})


def links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK, groups: int = 6) -> DataFrame:
    """Links (a, b) between distinct values of column ``fingerprint`` that differ in ``max_bits``
    bits or fewer.  Not every pair is listed, but all that are close end in one component.  The number of
    ``groups`` of segments, more than ``max_bits``, changes the work and not the result."""
    cells = prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts")).select(
        "fingerprint",
        "counts",
        F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in projections(groups, max_bits)])).alias("plane", "at"),
    )
    shared = cells.groupBy("plane", "at").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    dealt = (
        cells.join(shared, ["plane", "at"])
        .withColumn("pair", F.explode(pairs))
        .select(F.xxhash64("plane", "at", "pair").alias("cell"), "fingerprint", "counts")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return dealt.mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the documents whose fingerprints are linked by ``max_bits`` differing bits or fewer.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored.  Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of
    the group.  Null and blank texts share fingerprint zero; repeated rows are each returned; a null
    ``doc_id`` names a group only if the group has no other.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = marked.agg(F.approx_count_distinct("fingerprint")).first()[0]
    member_of = components(links(prints, max_bits, groups=segment_groups(distinct, max_bits)))
    grouped = prints.join(member_of, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
