"""Column expressions over text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.constants import MISSING_TOKENS, WHITESPACE_CLASS

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def is_missing_token(col: Column, extra: tuple[str, ...] = ()) -> Column:
    """True where the text is exactly one of the tokens a CSV reader reads as missing."""
    return col.isin(*MISSING_TOKENS, *extra)


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def looks_like_object(text: Column) -> Column:
    """Whether a text begins with ``{`` and ends with ``}``, JSON white space aside."""
    blank = F.lit(" \t\r\n")
    return F.startswith(F.ltrim(text, blank), F.lit("{")) & F.endswith(F.rtrim(text, blank), F.lit("}"))


def as_array(text: Column) -> Column:
    """The text of a JSON value as that of a one-element array, in which nothing may follow the value."""
    return F.concat(F.lit("["), text, F.lit("]"))
