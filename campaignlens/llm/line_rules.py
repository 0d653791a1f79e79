"""Line-first quality rules, in SQL functions alone.

Every line is held against rules for punctuation, navigation and boilerplate.  Failing lines are
removed, and a document that loses too much text that way is rejected, as is one that is too short
or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_LOST_PERCENT = 50
WINDOW = 5

_SPACE = "[ \\t-\\r]"
_SYMBOL = "[#*$%&|<>]"
# Marks that end sentences, those of Armenian, Ethiopic, Burmese, Khmer and Tibetan included.  Thai and Lao have
# none, so any of their letters (U+0E00 to U+0EFF) will do.
_SENTENCE = r"[.!?:;…。！？।؟։።፧။។།\x{0E00}-\x{0EFF}]"
# Notices that sites repeat on every page.
_BOILERPLATE = (
    r"(?i)\b(all rights reserved|(licensed|released) under|privacy policy|terms of (use|service)"
    r"|cookie policy|accept cookies|sign (in|up)|log ?in|enable javascript|subscribe to our)\b"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern)) - 1


def line_fails(line: Column) -> Column:
    """Whether a line is navigation (a separator for every five words or fewer), decoration (a symbol
    or exclamation mark for every two words or fewer), a site notice, or prose without any mark that
    ends a sentence.  Blank lines pass."""
    trimmed = F.trim(line)
    words = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1

    def judged(words: Column) -> Column:
        marked = _let(_count(line, "[#*$%&|<>!»›•]"), lambda marks: (marks * 2 >= words) | (marks * 5 >= words) & (_count(line, "[|»›•]") * 5 >= words))
        unfinished = (words >= 4) & ~line.rlike(_SENTENCE)
        return marked | unfinished | (words <= 20) & line.rlike(_BOILERPLATE)

    return (trimmed != "") & _let(words, judged)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more, the first time included."""

    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(firsts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def twins(placed: Column) -> Column:
        """Places of equal windows, from (window, place) in order."""
        pairs = F.zip_with(
            placed, F.slice(placed, 2, F.size(placed)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
        )
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def covered(places: Column) -> Column:
        """Each window adds its words up to the next window; least() skips the null after the last."""
        reach = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(b - a, F.lit(WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda n, x: n + x)

    def counted(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = F.size(F.array_distinct(found)) < F.size(found)
        return F.when(repeats, _let(_let(placed, twins), covered)).otherwise(0)

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), counted)


def verdict(text: Column) -> Column:
    """Figures and verdict for a whole text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, and ``cleaned``, the text without failing lines.

    A null text is treated as an empty one and fails for having too few words.  Every text is judged by
    itself and whole, so repeated rows get the same verdict.
    """
    text = F.coalesce(text, F.lit(""))
    figure = lambda value, name: value.cast("long").alias(name)
    characters = lambda lines: F.aggregate(lines, F.lit(0), lambda n, line: n + F.length(line))

    def judged(lines: Column, passed: Column, pieces: Column, words: Column, repeated: Column) -> Column:
        filled = F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]"))
        failed = (F.size(words) < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * F.size(words))
        enough = 100 * characters(passed) >= (100 - MOST_LOST_PERCENT) * characters(lines)
        return F.struct(
            figure(F.size(words), "n_words"),
            figure(F.length(text) - (F.size(pieces) - 1), "word_chars"),
            figure(_count(text, _SYMBOL), "n_symbols"),
            figure(_let(filled, lambda own: F.size(own) - F.size(F.array_distinct(own))), "n_dup_lines"),
            figure(repeated, "n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & enough).alias("kept"),
            F.array_join(passed, "\n").alias("cleaned"),
        )

    by_line = lambda pieces, words, repeated: _let(
        F.split(text, "\n"),
        lambda lines: _let(F.filter(lines, lambda line: ~line_fails(line)), lambda passed: judged(lines, passed, pieces, words, repeated)),
    )
    by_word = lambda pieces: _let(
        F.filter(pieces, lambda w: w != ""), lambda words: _let(_repeated_words(words), lambda repeated: by_line(pieces, words, repeated))
    )
    return _let(F.split(text, _SPACE), by_word)
