"""Text normalization used by the symbol matchers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols that are also common words or forum slang; never matched in free text.
STOP_WORDS = (
    "A", "IT", "ON", "ALL", "DD", "CEO", "EPS", "ATH", "FOR",
    "ARE", "NOW", "GO", "BIG", "RUN", "OPEN", "YOLO", "MOON", "HOLD",
)

# Java regex for a run of Unicode white space (includes non-breaking spaces).
UNICODE_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_text(c: Column | str) -> Column:
    """Matching form of a body: white-space runs to one space, trimmed, ':' and ';' removed, lower case."""
    collapsed = F.trim(F.regexp_replace(_col(c), UNICODE_SPACE_RUN, " "))
    return F.lower(F.translate(collapsed, ":;", ""))


def match_text_for_lookup(c: Column | str) -> Column:
    """Matching form used for symbol lookup: white space collapsed, ':' and ';' removed, lower case, trimmed."""
    collapsed = F.regexp_replace(_col(c), UNICODE_SPACE_RUN, " ")
    return F.trim(F.lower(F.translate(collapsed, ":;", "")))


def tokens_of(text: Column) -> Column:
    """Split on the single space; an empty text gives an empty array."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


def article_text(c: Column | str) -> Column:
    """Article form of a body: each newline becomes a space and apostrophes are removed."""
    return F.translate(F.regexp_replace(_col(c), "\n", " "), "'", "")
