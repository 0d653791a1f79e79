"""Token ids of whole texts under a byte-level BPE vocabulary file.

The file (``tokenizer.json`` layout) is read where the job starts and sent to the tasks, so tasks
need no local copy.  Words recur, so each task process remembers the ids of those it has met.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import tiktoken

# How the vocabulary's tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 300_000
_SPACE_RUN = re.compile(r"\s\s")


def _byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable bytes stand for themselves, the
    others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte sequence → id.  Ids must follow the order of merges, as byte-level BPE files number them."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", [])}
    letters = _byte_of_letter()
    ids = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    if any(ids[bytes(letters[c] for c in a + b)] != 256 + i for i, (a, b) in enumerate(merges)):
        raise ValueError(f"{path}: ids don't follow the merges")
    return ids


def read_encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, with its special tokens."""
    with open(path, encoding="utf-8") as file:
        special = {t["content"]: t["id"] for t in json.load(file).get("added_tokens", [])}
    return Encoder(read_vocabulary(path), special)


class Encoder:
    """Encodes texts under a vocabulary; broadcast it, and each task process builds its tables once.

    A text that spells out a special token gets that token's id, as in the tokenizers library.
    """

    def __init__(self, vocabulary: dict[bytes, int], special: dict[str, int]):
        self.vocabulary, self.special = vocabulary, special

    @cached_property
    def encode(self) -> Callable[[str], bytes]:
        """A function from a text to its ids as little-endian unsigned 32-bit integers.

        No token spans a single space between two words, so words are encoded one by one; a text
        with runs of white space is encoded whole.
        """
        bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=self.vocabulary, special_tokens={})
        opens_word = np.zeros(max(self.vocabulary.values()) + 1, bool)
        opens_word[[i for token, i in self.vocabulary.items() if token.startswith(b" ")]] = True
        after_space: dict[str, bytes] = {}  # ids of a word with the space before it

        def ids(text: str) -> np.ndarray:
            return np.array(bpe.encode_ordinary(text), "<u4")

        def learn(words: set[str]) -> None:
            """Encode new words in one run; each begins at a token that opens with a space."""
            found = ids(" " + " ".join(words))
            starts = np.flatnonzero(opens_word[found]) * 4
            raw = found.tobytes()
            after_space.update(zip(words, map(raw.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(raw)]))))

        special = {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}
        cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

        def of(text: str) -> bytes:
            if cut and cut.search(text):
                return b"".join(special.get(part) or plain(part) for part in cut.split(text) if part)
            return plain(text)

        def plain(text: str) -> bytes:
            if _SPACE_RUN.search(text):
                return ids(text).tobytes()
            first, *rest = text.split(" ")
            if len(after_space) > REMEMBERED_WORDS:
                after_space.clear()
            if not after_space:
                after_space[""] = ids(" ").tobytes()  # a space that ends the text
            if new := {*rest}.difference(after_space):
                learn(new)
            return ids(first).tobytes() + b"".join(map(after_space.__getitem__, rest))

        return of
