"""Token shards in training order.

Texts become one stream of token ids per input partition, cut into sequences of one length.  A keyed
Feistel permutation, walked until it lands inside the range, gives every sequence its own slot of the
global training order, computed from its number alone.  Slots are cut into ranges, one file each, and
every record of a file takes the same number of bytes: a reader finds slot s at a known offset, reads
on from there in order, and can resume anywhere.

Record: ``length`` token ids as little-endian unsigned 16-bit (or 32-bit for larger vocabularies), then
one newline.  File ``part-00007-...`` holds slots 7 x shard_sequences and on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage
from campaignlens.llm.tokenizer import read_encoder

LENGTH = 2048
END_ID = 1
SHARD_SEQUENCES = 4096
BLOCK = 1024  # sequences that are stored and handled together
_ROUNDS = 4


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each value (constants of the splitmix64 generator)."""
    x = values + np.uint64((key * 0x9E3779B97F4A7C15) & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The place of each number in a permutation of 0 .. total-1."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for turn in range(_ROUNDS):
            left, right = right, left ^ (_mix(right, key * _ROUNDS + turn + 1) & low)
        return left << half | right

    placed = permute(numbers.astype(np.uint64))
    while (outside := placed >= total).any():
        placed[outside] = permute(placed[outside])
    return placed.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], encode, kind: str, length: int, end_id: int) -> Iterator[bytes]:
    """Sequences of a partition's texts; the last one is filled up with ``end_id``."""
    held, end = b"", np.array([end_id], kind).tobytes()
    size = length * len(end)
    for batch in batches:
        for text in batch.column(0):
            held += np.frombuffer(encode(text.as_py() or ""), "<u4").astype(kind).tobytes() + end
            whole = len(held) // size * size
            yield from (held[i : i + size] for i in range(0, whole, size))
            held = held[whole:]
    if held:
        yield held + end * ((size - len(held)) // len(end))


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, key: int, length: int = LENGTH, end_id: int = END_ID, shard_sequences: int = SHARD_SEQUENCES) -> int:
    """Write the whole ``text`` of every row to new files in ``folder`` and return the number of sequences.

    Texts are encoded once; the sequences wait in the checkpoint folder, compressed, until their number
    is known.  A null or empty text gives its end token alone; no rows give no files.  Spark's file
    writer commits the output, so a lost executor leaves nothing half-written.
    """
    tokens = read_encoder(tokenizer_file)
    kind = "<u2" if max(*tokens.vocabulary.values(), *tokens.special.values()) < 1 << 16 else "<u4"
    size = length * np.dtype(kind).itemsize
    encoder = docs.sparkSession.sparkContext.broadcast(tokens)

    def cut(batches):
        part, done = TaskContext.get().partitionId(), 0
        made = _sequences(batches, encoder.value.encode, kind, length, end_id)
        while held := list(islice(made, BLOCK)):
            block = pa.Codec("zstd", 6).compress(b"".join(held), asbytes=True)
            yield pa.record_batch({
                "part": pa.array([part], pa.int32()), "done": pa.array([done], pa.int64()),
                "n": pa.array([len(held)], pa.int64()), "block": pa.array([block], pa.binary()),
            })
            done += len(held)

    stored = cut_lineage(docs.select("text").mapInArrow(cut, "part int, done long, n long, block binary"))
    total, first = 0, {}
    for part, n in sorted(map(tuple, stored.groupBy("part").agg(F.sum("n")).collect())):
        first[part], total = total, total + n
    if not total:
        return 0

    def place(batches):
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            for part, done, n, block in zip(*(column.to_pylist() for column in batch.columns)):
                ids = memoryview(pa.decompress(block, n * size, "zstd", asbytes=True))
                packed = [codec.compress(ids[i * size : (i + 1) * size], asbytes=True) for i in range(n)]
                at = slots(np.arange(done, done + n) + first[part], total, key)
                yield pa.record_batch({"slot": pa.array(at), "packed": pa.array(packed, pa.binary())})

    def unpack(batches):
        for batch in batches:
            for part in (batch.column(0)[i : i + BLOCK] for i in range(0, batch.num_rows, BLOCK)):
                yield pa.record_batch({"ids": pa.array([pa.decompress(ids.as_buffer(), size, "zstd", asbytes=True) for ids in part], pa.binary())})

    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    ranged = stored.mapInArrow(place, "slot long, packed binary").repartitionById(-(-total // shard_sequences), shard)
    ordered = ranged.sortWithinPartitions("slot").select("packed").mapInArrow(unpack, "ids binary")
    ordered.select(F.col("ids").cast("string")).write.option("lineSep", "\n").text(folder)
    return total


def read_shards(spark: SparkSession, folder: str, width: int = 2, length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES, first_slot: int = 0) -> DataFrame:
    """``slot``, ``shard`` and ``ids`` of all sequences from ``first_slot`` on; earlier files are not opened.
    ``width`` is the number of bytes of an id."""
    stride = width * length + 1

    def cut(batches):
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                view = memoryview(content.as_buffer())
                for at in range(0, len(view) // stride, 1024):
                    numbers = range(at, min(at + 1024, len(view) // stride))
                    yield pa.record_batch({
                        "slot": pa.array([shard * shard_sequences + i for i in numbers], pa.int64()),
                        "shard": pa.array([shard] * len(numbers), pa.int32()),
                        "ids": pa.array([bytes(view[i * stride : (i + 1) * stride - 1]) for i in numbers], pa.binary()),
                    })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("int")
    wanted = files.where(number >= first_slot // shard_sequences).select(number.alias("shard"), "content")
    return wanted.mapInArrow(cut, "slot long, shard int, ids binary").where(F.col("slot") >= first_slot)
