"""Language-model scores from a weighted backoff automaton over word n-grams.

The states are all n-grams that occur often enough, and all words; none is left out for size.  An
n-gram has the log-probability of its last word, and a failure arc to its longest shorter ending at
the cost of a backoff weight.  Probabilities are interpolated: a discounted share of each n-gram's
count, and the rest spread as the next shorter context has it, down to smoothed word frequencies.

No process holds the whole automaton.  Texts are stored in blocks.  Each block sends its distinct
n-grams to the tasks that count them, one range of hashes each, and gets back the states that its own
words can reach.  The same way leads to the backoff weights.  Then the block's texts are read.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from campaignlens.functions.lineage import cut_lineage
from campaignlens.llm.texts import utf8

ORDER = 3  # 3 at most: the two lowest bits of a hash hold the number of words
FEWEST_USES = 2  # of an n-gram that becomes a state
DISCOUNT = 0.75
SMOOTHING = 0.1
BLOCK_WORDS = 500_000  # words of one block, about; a longer text is a block of its own
RANGE_WORDS = 1_500_000  # words of all texts for each range of hashes
ROUNDS = 3  # that n-grams are counted in, so that only a part of them is on disk at a time
WEIGHT_ROUNDS = 2  # the same for backoff weights

_TEXTS, _USES, _FOLLOWED = range(3)  # kinds of rows that a block is put together from
_MESSAGE = "block long, range int, grams binary, amounts binary"
_REPLY = "block long, kind int, range int, body binary, words long"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _stored(df: DataFrame) -> DataFrame:
    """Store ``df`` and free the shuffle files that it was made from."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return cut_lineage(df.select("*"))  # a new frame, since a frame keeps the setting it was made under
    finally:
        conf.set(_FREE_SHUFFLES, before)


def _bytewise(values: np.ndarray) -> bytes:
    """First bytes of all values, then the second ones, and so on: most high bytes are 0 and compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(stored: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(stored, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed(*arrays: np.ndarray) -> bytes:
    plain = pickle.dumps([(_bytewise(a), a.dtype.str) for a in arrays], 5)
    return len(plain).to_bytes(8) + pa.Codec("zstd", 3).compress(plain, asbytes=True)


def _unpacked(body: bytes) -> list[np.ndarray]:
    return [_values(*stored) for stored in pickle.loads(pa.decompress(memoryview(body)[8:], int.from_bytes(body[:8]), "zstd", asbytes=True))]


def _blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as word numbers, with the hashes of the words.  The empty word begins and ends a text."""
    first, made = TaskContext.get().partitionId() << 32, 0
    names, trained, lengths, ids, number = [], [], [], [], {b"": 0}

    def block(kind: pa.DataType) -> pa.RecordBatch:
        hashes = np.array([xxh64_intdigest(w) for w in number], np.uint64) & ~np.uint64(3) | np.uint64(1)
        body = _packed(np.array(ids, np.int32), hashes, np.array(lengths), np.array(trained))
        words = sum(n - 1 for n, own in zip(lengths, trained) if own)
        columns = {"block": [first + made], "body": [body], "words": [len(ids)], "trained": [words]}
        return pa.record_batch({"doc_ids": pa.array([names], pa.list_(kind)), **{k: pa.array(v) for k, v in columns.items()}})

    for batch in batches:
        for name, text, own in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
            start = len(ids)
            ids.append(0)
            ids += [number.setdefault(w, len(number)) for w in text.lower().split()]
            ids.append(0)
            names.append(name)
            trained.append(bool(own))
            lengths.append(len(ids) - start)
            if len(ids) >= block_words:
                yield block(batch.schema.field(0).type)
                made += 1
                names, trained, lengths, ids, number = [], [], [], [], {b"": 0}
    if names:
        yield block(batch.schema.field(0).type)


def _joined(before: np.ndarray, word: np.ndarray, length: int) -> np.ndarray:
    """Hashes of n-grams of ``length`` words from those of the shorter n-grams and of the last words."""
    x = before * np.uint64(0x9E3779B97F4A7C15) + word
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(31)) * np.uint64(factor)
    return (x ^ x >> np.uint64(32)) & ~np.uint64(3) | np.uint64(length)


def _edge(number: int, ranges: int) -> int:
    """The first hash of a range."""
    return (number << 64) // ranges


class Block:
    """``levels[k]``: hashes of the (k+1)-grams that end at each place but the first k.  n-grams across
    two texts are never counted."""

    def __init__(self, body: bytes):
        ids, hashes, self.lengths, self.trained = _unpacked(body)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.levels = [hashes[ids]]
        for k in range(1, ORDER):
            self.levels.append(_joined(self.levels[-1][:-1], self.levels[0][k:], k + 1))

    def uses(self, lowest: int, highest: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes from ``lowest`` to ``highest`` and their uses in the training texts of the block."""
        place = np.arange(self.lengths.sum()) - np.repeat(self.starts, self.lengths)
        own, grams, counted = np.repeat(self.trained, self.lengths), [], []
        for k, level in enumerate(self.levels):
            picked = (level >= np.uint64(lowest)) & (level <= np.uint64(highest))
            grams.append(level[picked])
            counted.append((own & (place >= max(k, 1)))[k:][picked])
        grams, where = np.unique(np.concatenate(grams), return_inverse=True)
        return grams, np.bincount(where, np.concatenate(counted), len(grams)).astype(np.uint32)

    def index(self) -> None:
        """Set ``grams``, the sorted hashes of all distinct n-grams, their ``length`` and ``at``, the index
        of each hash of ``levels``."""
        self.grams, where = np.unique(np.concatenate(self.levels), return_inverse=True)
        self.at = np.split(where, np.cumsum([len(level) for level in self.levels])[:-1])
        self.length = (self.grams & np.uint64(3)).astype(np.int8)

    def contexts(self, uses: np.ndarray, fewest_uses: int) -> np.ndarray:
        """n-grams that a longer state can begin with."""
        return np.flatnonzero((uses >= fewest_uses) & (self.length < ORDER))

    def followed(self, uses: np.ndarray, counted_here: np.ndarray) -> np.ndarray:
        """Discounted uses of the states that begin with each n-gram, of those counted here."""
        before = np.zeros(len(self.grams), np.int64)
        for shorter, at in zip(self.at, self.at[1:]):
            before[at] = shorter[:-1]
        states = np.flatnonzero(counted_here & (self.length > 1))
        return np.bincount(before[states], uses[states] - DISCOUNT, len(before))

    def scores(self, uses: np.ndarray, followed: np.ndarray, total: int, distinct: int) -> list[np.ndarray]:
        """Per text the number of words, of words seen in training, the base score and the score."""
        spread = np.maximum(1 - followed / np.maximum(uses, 1), 1e-9)
        words = uses[self.at[0]]
        base = (words + SMOOTHING) / (total + SMOOTHING * (distinct + 1))
        chance = base.copy()
        # From the root up: a state that lacks the word has the chance behind its failure arc, times its weight.
        for k in range(1, ORDER):
            before, n = self.at[k - 1][:-1], uses[self.at[k]]
            share = np.where(n > 0, n - DISCOUNT, 0) / np.maximum(uses[before], 1)
            chance[k:] = share + spread[before] * chance[k:]
        known = (words > 0).astype(np.int64)
        columns = [known, np.log10(base), np.log10(chance)]
        for column in columns:
            column[self.starts] = 0
        return [self.lengths - 1, *(np.add.reduceat(column, self.starts) for column in columns)]


def _messages(block: int, grams: np.ndarray, amounts: np.ndarray, numbers: range, ranges: int) -> pa.RecordBatch:
    """Sorted n-grams of a block and an amount for each, cut at the ranges of hashes."""
    cuts = [0, *np.searchsorted(grams, np.array([_edge(i, ranges) for i in numbers[1:]], np.uint64)).tolist(), len(grams)]
    parts = lambda values: pa.array([_bytewise(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
    steps = np.diff(grams, prepend=np.uint64(0))
    steps[[c for c in cuts if c < len(grams)]] = grams[[c for c in cuts if c < len(grams)]]
    return pa.record_batch({
        "block": pa.array([block] * len(numbers), pa.int64()), "range": pa.array(numbers, pa.int32()),
        "grams": parts(steps), "amounts": parts(amounts),
    })


def _replies(messages: pa.Table, kind: int, fewest_uses: int) -> pa.Table:
    """Sums over all blocks for the n-grams of each message, in their order.  Uses are 0 for n-grams
    that are no states; their lowest bit, put behind them, marks the first block that has the n-gram."""
    messages = messages.sort_by("block")
    sent = [np.cumsum(_values(m, "u8"), dtype=np.uint64) for m in messages["grams"].to_pylist()]
    amounts = np.concatenate([_values(m, "u4" if kind == _USES else "f8") for m in messages["amounts"].to_pylist()])
    grams, first, where = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
    sums, words = np.bincount(where, amounts, len(grams)), 0
    if kind == _USES:
        single = grams & np.uint64(3) == 1
        words = int((sums[single] > 0).sum())
        sums = np.where(single | (sums >= fewest_uses), sums, 0).astype(np.int64)
    back = sums[where]
    if kind == _USES:
        back *= 2
        back[first] += back[first] > 0
    bodies = [_packed(part) for part in np.split(back, np.cumsum([len(s) for s in sent])[:-1])]
    return pa.table({
        "block": messages["block"], "kind": pa.array([kind] * len(sent), pa.int32()), "range": messages["range"],
        "body": pa.array(bodies, pa.binary()), "words": pa.array([words, *[0] * (len(sent) - 1)], pa.int64()),
    })


def _put_together(rows: pa.Table) -> tuple[Block, list[np.ndarray]]:
    """A block and the replies to it, each kind as one array."""
    rows = rows.select(["kind", "range", "body"]).sort_by([("kind", "ascending"), ("range", "ascending")])
    kinds, bodies = rows["kind"].to_pylist(), rows["body"].to_pylist()
    told = [[_unpacked(b)[0] for k, b in zip(kinds, bodies) if k == kind] for kind in (_USES, _FOLLOWED)]
    block = Block(bodies[0])
    block.index()
    return block, [np.concatenate(parts) for parts in told if parts]


def score_texts(
    docs: DataFrame, trained: Column, block_words: int = BLOCK_WORDS, range_words: int = RANGE_WORDS, fewest_uses: int = FEWEST_USES
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) under a model of the rows where ``trained`` is true.
    Words are states however rare; longer n-grams need ``fewest_uses`` in training.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by
    word frequency alone) and ``score``, the log10 probability of the text.  A null or empty text is its
    end token; repeated rows are scored each; after training on nothing all words are equally likely.
    """
    name = docs.schema["doc_id"].dataType
    stored = T.StructType().add("doc_ids", T.ArrayType(name)).add("block", "long").add("body", "binary").add("words", "long").add("trained", "long")
    blocks = _stored(docs.select("doc_id", "text", trained.alias("trained")).mapInArrow(lambda batches: _blocks(batches, block_words), stored))
    words, total = blocks.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    in_round = -(-words // (ROUNDS * range_words)) or 1
    ranges = ROUNDS * in_round
    texts = blocks.select("block", F.lit(_TEXTS).alias("kind"), F.lit(0).alias("range"), "body", "doc_ids")

    def ask_uses(batches: Iterator[pa.RecordBatch], numbers: range) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                asked = Block(body.as_py()).uses(_edge(numbers.start, ranges), _edge(numbers.stop, ranges) - 1)
                yield _messages(number, *asked, numbers, ranges)

    def ask_followed(rows: pa.Table, numbers: range) -> pa.Table:
        block, (uses,) = _put_together(rows)
        followed, asked = block.followed(uses >> 1, uses & 1 > 0), block.contexts(uses >> 1, fewest_uses)
        lowest, highest = np.uint64(_edge(numbers.start, ranges)), np.uint64(_edge(numbers.stop, ranges) - 1)
        asked = asked[(block.grams[asked] >= lowest) & (block.grams[asked] <= highest)]
        return pa.Table.from_batches([_messages(rows["block"][0].as_py(), block.grams[asked], followed[asked], numbers, ranges)])

    within = lambda ask, numbers: lambda rows: ask(rows, numbers)

    def answered(messages: DataFrame, kind: int) -> DataFrame:
        return _stored(messages.groupBy("range").applyInArrow(lambda m: _replies(m, kind, fewest_uses), _REPLY))

    rounds = lambda size: [range(i, min(i + size, ranges)) for i in range(0, ranges, size)]
    bodies = blocks.select("block", "body")
    uses = reduce(DataFrame.union, [answered(bodies.mapInArrow(within(ask_uses, r), _MESSAGE), _USES) for r in rounds(in_round)])
    distinct = uses.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    known = texts.unionByName(uses.drop("words"), allowMissingColumns=True)
    whole = known.drop("doc_ids").groupBy("block")
    weights = [answered(whole.applyInArrow(within(ask_followed, r), _MESSAGE), _FOLLOWED) for r in rounds(-(-ranges // WEIGHT_ROUNDS))]
    followed = reduce(DataFrame.union, weights)

    def read(rows: pa.Table) -> pa.Table:
        block, (uses, told) = _put_together(rows)
        uses, followed = uses >> 1, np.zeros(len(uses))
        followed[block.contexts(uses, fewest_uses)] = told
        n_tokens, n_known, base, score = block.scores(uses, followed, total, distinct)
        names = rows["doc_ids"].combine_chunks().flatten()
        return pa.table({
            "doc_id": names, "n_tokens": n_tokens, "n_known": n_known, "train_tokens": np.full(len(names), total, np.int64), "base_score": base, "score": score,
        })

    scored = T.StructType().add("doc_id", name).add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long").add("base_score", "double").add("score", "double")
    return known.unionByName(followed.drop("words"), allowMissingColumns=True).groupBy("block").applyInArrow(read, scored)
