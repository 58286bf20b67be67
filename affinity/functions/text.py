"""Text-level column expressions, all evaluated inside the JVM.

Tokens are maximal runs of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Non-ASCII spaces are ordinary token characters, so a token is exactly what a
byte-level splitter on ASCII white space would produce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate tokens and fields.
TOKEN_PATTERN = "[^ \\t\\n\\x0B\\f\\r]+"

# A decimal 64-bit id: optional sign, then ASCII digits, nothing else.
ID_PATTERN = "^[+-]?[0-9]+\\z"


def whitespace_tokens(text: Column | str) -> Column:
    """Array of the white-space separated tokens of ``text``, in order."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text,
                                F.lit(TOKEN_PATTERN), 0)


def id_or_null(piece: Column) -> Column:
    """``piece`` as a bigint when it is a decimal id that fits 64 bits, else null.

    Decimals, exponents, letters, empty strings and out-of-range values all give
    null; ``try_cast`` alone would accept surrounding blanks, so the shape is
    checked first.
    """
    return F.when(piece.rlike(ID_PATTERN), piece.try_cast("bigint"))


def java_double_text(value: Column) -> Column:
    """Shortest round-tripping decimal text of a double, Java style.

    Spark's double-to-string cast writes ``1.0``, ``0.6666666666666666`` and
    ``1.0E-4``: at least one digit after the point, and E notation below 10^-3 or
    from 10^7 up.
    """
    return value.cast("string")
