"""Text expressions: tokens, trimming and per-line keyword lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, marks or numbers (categories L, M, N).
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Han text has no spaces between words, so each Han character is one term.
HAN_CHAR_PATTERN = r"\p{IsHan}"
# Characters trimmed from both ends of a line: space, tab and carriage return.
LINE_BLANKS = " \t\r"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column, pattern: str = TOKEN_PATTERN, lowercase: bool = True) -> Column:
    """Array of the tokens of ``text``; NULL stays NULL.

    Lower-casing happens before matching, so the result does not depend on the case
    of the input.
    """
    t = col_of(text)
    if lowercase:
        t = F.lower(t)
    return F.regexp_extract_all(t, F.lit(pattern), 0)


def tokens_or_empty(text: str | Column, pattern: str = TOKEN_PATTERN, lowercase: bool = True) -> Column:
    """Like :func:`tokens` but NULL text gives an empty array."""
    return F.coalesce(tokens(text, pattern, lowercase), F.array().cast("array<string>"))


def distinct_keywords(text: str | Column, pattern: str = TOKEN_PATTERN,
                      stopwords: tuple[str, ...] = ()) -> Column:
    """Distinct tokens of one text in order of first occurrence; never NULL."""
    arr = tokens_or_empty(text, pattern)
    if stopwords:
        sw = F.array(*[F.lit(w) for w in stopwords])
        arr = F.filter(arr, lambda x: ~F.array_contains(sw, x))
    return F.array_distinct(arr)


def trim_blanks(text: str | Column) -> Column:
    """Remove spaces, tabs and carriage returns from both ends."""
    return F.btrim(col_of(text), F.lit(LINE_BLANKS))


def utf8_length(text: str | Column) -> Column:
    """Length in bytes of the UTF-8 encoding."""
    return F.octet_length(col_of(text))
