"""Whole texts of an Arrow batch as UTF-8 bytes, for code that works on ASCII-only rules.

``bytes.lower`` changes A-Z alone and ``bytes.split`` splits at space and \\t..\\r alone, so words
found this way do not depend on Unicode tables.
"""

from __future__ import annotations

import pyarrow as pa


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as bytes; a null text is an empty one."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [text or b"" for text in texts.cast(kind).to_pylist()]


# ASCII letters in lower case, digits and all bytes beyond ASCII; anything else is a space.
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes) -> bytes:
    """The words of a text, lower-cased and with one space between them."""
    return b" ".join(text.translate(_WORDS_ONLY).split())
