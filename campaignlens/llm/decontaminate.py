"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are normalised byte by byte (A-Z lower-cased, ASCII other than letters and digits to spaces),
so a word keeps its place in the original text.  The automaton holds every window of consecutive
item words and reads each document once.  A word is written as three signs, which takes less memory
than its characters would and gives no node many branches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import utf8

WINDOW = 10
AUTOMATON_BYTES = 2_000_000  # item text of one automaton, which takes over 200 times that; more text takes more of them

_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_NORMAL = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())
_MATCH = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "stop")])
_FOUND = pa.struct([("matches", pa.list_(_MATCH)), ("items", pa.list_(pa.string()))])
_SUMMARY = "struct<n_words long, n_hit long, items array<string>, spans array<struct<start long, stop long>>>"
_FOUND_TYPE = "struct<matches: array<struct<first: long, last: long, start: long, stop: long>>, items: array<string>>"


_UNKNOWN = "\0\0\0"


def _signs(words: set[bytes]) -> dict[bytes, str]:
    """Three signs for each word.  First, second and third signs differ, so matches begin where words do."""
    base = 1 + int(len(words) ** (1 / 3))
    return {w: chr(1 + i % base) + chr(1 + base + i // base % base) + chr(1 + 2 * base + i // base**2) for i, w in enumerate(sorted(words))}


@dataclass
class Windows:
    """Every window of the items: the ``signs`` of their words, ``sizes`` in words, and ``holders``, the ids
    of the items that have it."""

    signs: dict[bytes, str]
    sizes: list[int]
    holders: list[tuple]
    built: ahocorasick.Automaton


def automaton(items: Iterable[tuple[str, str]], window: int = WINDOW) -> Windows:
    """Index every window of ``window`` words of the items; an item of fewer words is one window."""
    texts = [(item_id, (text or "").encode().translate(_NORMAL).split()) for item_id, text in items]
    signs, holders = _signs({w for _, words in texts for w in words}), defaultdict(set)
    for item_id, words in texts:
        written = [signs[w] for w in words]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            holders["".join(written[i : i + window])].update([] if item_id is None else [item_id])
    built, shared = ahocorasick.Automaton(ahocorasick.STORE_INTS), {}
    for i, written in enumerate(holders):
        built.add_word(written, i)
    built.make_automaton()
    ids = [tuple(sorted(own, key=str)) for own in holders.values()]
    return Windows(signs, [len(written) // 3 for written in holders], [shared.setdefault(own, own) for own in ids], built)


def matches(text: bytes, windows: Windows) -> list[tuple]:
    """Occurrences of windows: first and last word, first character and the one after the last, item ids."""
    if not windows.sizes:
        return []
    normal = text.translate(_NORMAL)
    found = list(windows.built.iter("".join([windows.signs.get(w, _UNKNOWN) for w in normal.split()])))
    if not found:
        return []
    letters = np.frombuffer(b" " + normal + b" ", np.uint8) != 32
    starts, stops = np.flatnonzero(~letters[:-1] & letters[1:]), np.flatnonzero(letters[:-1] & ~letters[1:])
    character = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])  # of a byte offset
    lasts, which = np.array(found).T
    lasts //= 3
    firsts = lasts - np.array([windows.sizes[i] for i in which]) + 1
    columns = (firsts, lasts, character[starts[firsts]], character[stops[lasts]])
    return list(zip(*(c.tolist() for c in columns), [windows.holders[i] for i in which]))


class Passages:
    """Items to broadcast; each task process builds their automaton once."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items, self.window = items, window

    @cached_property
    def automaton(self) -> Windows:
        return automaton(self.items, self.window)


def _scanned(text: Column, passages) -> Column:
    """Matches of the broadcast passages in a text column, and once each the items that have them."""

    @F.arrow_udf(_FOUND_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        names, windows, rows = [field.name for field in _MATCH], passages.value.automaton, []
        for text in utf8(texts):
            found = matches(text, windows)
            items = set().union(*{m[4] for m in found})
            rows.append({"matches": [dict(zip(names, m)) for m in found], "items": sorted(items)})
        return pa.array(rows, _FOUND)

    return scan(text)


def _summary(texts: pa.Array, *found: pa.Array) -> pa.Array:
    """Number of words and of words in matches, the items, and the joined character spans."""
    rows = []
    for text, *parts in zip(utf8(texts), *(part.to_pylist() for part in found)):
        n_hit, reached, spans = 0, -1, []
        for hit in sorted((m for part in parts for m in part["matches"]), key=lambda h: (h["first"], h["last"])):
            n_hit += max(0, hit["last"] - max(reached, hit["first"] - 1))
            if spans and hit["first"] <= reached + 1:
                spans[-1]["stop"] = max(spans[-1]["stop"], hit["stop"])
            else:
                spans.append({"start": hit["start"], "stop": hit["stop"]})
            reached = max(reached, hit["last"])
        items = sorted({i for part in parts for i in part["items"]})
        rows.append({"n_words": len(text.translate(_NORMAL).split()), "n_hit": n_hit, "items": items, "spans": spans})
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES) -> Column:
    """Column over ``docs.text``: ``n_words``, ``n_hit`` (words inside occurrences of item windows),
    ``items`` (ids as strings, sorted) and ``spans`` (character offsets in the original text).

    ``benchmark`` has ``item_id`` and ``text``.  Its size is measured first: each ``automaton_bytes``
    of text make one automaton and one pass over the documents.  Null texts have no words, and an
    item without words matches nothing; repeated documents are scanned each, and texts of any length whole.
    Words of an item without an id count as hit, but name no item.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-total // automaton_bytes) or 1
    context, found = docs.sparkSession.sparkContext, []
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        found.append(_scanned(docs["text"], context.broadcast(Passages([tuple(r) for r in part.collect()], window))))
    return F.arrow_udf(_summary, _SUMMARY)(docs["text"], *(found or [F.lit(None)]))
