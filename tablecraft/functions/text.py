"""Text column helpers: tokens, white-space words, lines and cleaning.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: Unicode letters, digits and underscore, with apostrophes allowed
# only between such runs (so "l'été" is one word and "'x'" gives "x").
WORD_PATTERN = r"[\p{L}\p{N}_]+(?:'+[\p{L}\p{N}_]+)*"

# A word without the apostrophe rule, for keyword scoring.
PLAIN_WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Unicode White_Space code points, written out so that every engine agrees.
WHITE_SPACE_CLASS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# A maximal run of non-white-space characters, written out (for engines
# whose \S is ASCII-only) ...
NON_SPACE_RUN = "[^" + WHITE_SPACE_CLASS + "]+"

# ... and the same run in Java's Unicode mode, where \s is White_Space;
# this form is several times faster in Spark.
NON_SPACE_RUN_UNICODE = r"(?U)\S+"

# Words of four or more ASCII letters, the input of stemming.
ASCII_WORD_4 = "^[A-Za-z]{4,}$"


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Array of every match of ``pattern`` in ``text``, in order, case kept."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def whitespace_word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_col(text), F.lit(NON_SPACE_RUN_UNICODE)).cast("long")


def lines(text: Column | str) -> Column:
    """Split at every line feed; ``k`` line feeds give ``k + 1`` lines."""
    return F.split(_col(text), "\n", -1)


def strip_chars(text: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(text), chars, "")


def split_literal(text: Column | str, sep: str, drop_empty: bool = True) -> Column:
    """Split on an exact separator (not a regular expression)."""
    parts = F.split(_col(text), _regex_quote(sep), -1)
    if drop_empty:
        parts = F.filter(parts, lambda x: x != F.lit(""))
    return parts


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str, literals: list[str] = (), patterns: list[str] = (r"\[\d+\]",)) -> Column:
    """Remove literal substrings and regex matches (``[2]``-style footnotes by default), then trim."""
    c = _col(text)
    for lit in literals:
        c = F.replace(c, F.lit(lit), F.lit(""))
    for pat in patterns:
        c = F.regexp_replace(c, pat, "")
    return F.trim(c)


def pairs_to_map(cells: Column | str, skip: int = 0) -> Column:
    """Alternating key, value cells of an array to a map; a repeated key keeps its last value."""
    arr = F.slice(_col(cells), skip + 1, F.greatest(F.size(_col(cells)) - skip, F.lit(0)))
    n = F.floor(F.size(arr) / 2)
    idx = F.sequence(F.lit(0), n - 1)
    entries = F.transform(F.when(n > 0, idx).otherwise(F.array().cast("array<bigint>")),
                          lambda i: F.struct(F.element_at(arr, (2 * i + 1).cast("int")).alias("k"),
                                             F.element_at(arr, (2 * i + 2).cast("int")).alias("v")))
    # Keep the last entry of each key, then build the map (duplicate keys would fail).
    rev = F.reverse(entries)
    keep = F.filter(rev, lambda e, i: ~F.exists(F.slice(rev, 1, i), lambda x: x["k"] == e["k"]))
    return F.map_from_entries(F.reverse(keep))
