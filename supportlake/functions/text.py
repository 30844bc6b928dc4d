"""Column expressions for sentences, chunks and tokens.

All of them are native Spark expressions (regular expressions and
higher-order array functions), so they run inside the JVM with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: characters with the Unicode White_Space property plus the
# information separators U+001C to U+001F. This is the set Python's
# str.isspace() accepts; Java's \s misses several of them.
WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"

# The same 29 characters as a literal string: U+0009..U+000D, U+001C..U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# A sentence ends at a run of white space that follows one of these marks.
SENTENCE_BREAK = r"(?<=[.!?])" + WS + "+"


def strip_ws(col: Column) -> Column:
    """Remove white space from both ends (Spark's trim only removes spaces)."""
    return F.btrim(col, F.lit(WS_CHARS))


def sentences(text: Column) -> Column:
    """Array of the stripped, non-empty sentences of ``text`` (null stays null)."""
    pieces = F.split(text, SENTENCE_BREAK)
    return F.filter(F.transform(pieces, strip_ws), lambda s: s != "")


def sentence_windows(sents: Column, size: int = 3, overlap: int = 1) -> Column:
    """Overlapping windows of ``size`` sentences, joined by one space.

    A window starts at every multiple of ``step = max(1, size - overlap)``
    below the sentence count, so the last window may be a short tail.
    """
    step = max(1, size - overlap)
    n = F.size(sents)
    starts = F.sequence(F.lit(0), n - 1, F.lit(step))
    return F.when(
        n > 0,
        F.transform(starts, lambda i: F.array_join(F.slice(sents, i + 1, size), " ")),
    )


def tokens(text: Column) -> Column:
    """Lower-cased white-space tokens; punctuation stays attached.

    Every white-space character is first mapped to a plain space with
    ``translate`` (a character table, much cheaper than a regex), so the
    split is on one literal character.
    """
    spaced = F.translate(F.lower(text), WS_CHARS, " " * len(WS_CHARS))
    return F.filter(F.split(spaced, " "), lambda t: t != "")
