"""Text rules: missing-value tokens and Unicode title case, as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignlens.config import MISSING_TOKENS

# A cased character: lowercase, uppercase or titlecase in the Unicode sense.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# Split before every cased character that does not follow a cased character.
_RUN_START = rf"(?<![{_CASED}])(?=[{_CASED}])"
# Letters that upper-case to several, with their title case: 'ß' → 'Ss', 'ŉ' → 'ʼN', 'ᾳ' → 'ᾼ'.
_LONG_UPPER = {c: c.title() for c in map(chr, range(0x80, 0xFFFF)) if len(c.upper()) > 1}
# Uppercase digraphs and their titlecase forms (DŽ→Dž, LJ→Lj, NJ→Nj, DZ→Dz).
_DIGRAPH_UPPER = "ǄǇǊǱ"
_DIGRAPH_TITLE = "ǅǈǋǲ"


def null_tokens(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null for a value exactly equal to a missing-value token; otherwise the value unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*tokens), c)


def _title_piece(piece: Column) -> Column:
    letter = F.substring(piece, 1, 1)
    head = F.upper(letter)
    titles = F.create_map(*[F.lit(text) for pair in _LONG_UPPER.items() for text in pair])
    first = F.when(F.length(head) > 1, F.coalesce(titles[letter], head)).otherwise(F.translate(head, _DIGRAPH_UPPER, _DIGRAPH_TITLE))
    return F.concat(first, F.lower(F.substring(piece, 2, 1 << 30)))


def title_case(c: Column | str) -> Column:
    """Unicode title case: a cased character after a cased one is lower-cased, every other
    cased character gets its title case; uncased characters stay; nothing is trimmed.

    'guinea-bissau' → 'Guinea-Bissau', '3rd st' → '3Rd St', 'LinkedIn' → 'Linkedin'.
    """
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.split(c, _RUN_START)
    general = F.array_join(F.transform(pieces, _title_piece), "")
    # ASCII letters and spaces only: words are space-delimited, so the built-in initcap agrees and is cheaper.
    return F.when(c.rlike("^[A-Za-z ]*$"), F.initcap(c)).when(c.isNotNull(), general)
