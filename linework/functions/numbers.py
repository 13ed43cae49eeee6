"""Number recognition and parsing with Java's text rules.

Integers accept only an optional sign and ASCII digits within the type's
width.  Floating-point text follows the grammar of ``Double.valueOf``:
surrounding characters up to U+0020 are ignored, then a sign, ``NaN``,
``Infinity``, a decimal or hexadecimal literal, and an optional f/F/d/D
suffix on the literal forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else (no padding, point or grouping).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# The floating-point grammar documented for java.lang.Double.valueOf.
JAVA_DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?("
    r"NaN|Infinity|"
    r"((([0-9]+)(\.)?([0-9]*)([eE][+-]?[0-9]+)?)|"
    r"(\.([0-9]+)([eE][+-]?[0-9]+)?)|"
    r"(((0[xX][0-9a-fA-F]+(\.)?)|(0[xX][0-9a-fA-F]*(\.)([0-9a-fA-F]+)))"
    r"[pP][+-]?[0-9]+))[fFdD]?"
    r")[\x00-\x20]*\z"
)

_WIDTH = {"int": "int", "long": "bigint", "bigint": "bigint"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(c) -> Column:
    """True when the text parses as a Java double; NULL stays NULL."""
    return _col(c).rlike(JAVA_DOUBLE_PATTERN)


def is_integer_text(c) -> Column:
    """True when the text is an optional sign and ASCII digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def _parse_integer(c, spark_type: str) -> Column:
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast(spark_type))


def parse_int(c) -> Column:
    """32-bit value of sign-and-digits text; NULL for anything else or overflow."""
    return _parse_integer(c, "int")


def parse_long(c) -> Column:
    """64-bit value of sign-and-digits text; NULL for anything else or overflow."""
    return _parse_integer(c, "bigint")


def numeric_not_integer(c, kind: str = "long") -> Column:
    """True when the text is a Java double but not a sign-and-digits integer of ``kind``.

    The full double grammar is only tried on text that is neither empty
    nor plain digits, which keeps the common cases cheap.
    """
    c = _col(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(False))
        .when(is_integer_text(c), c.try_cast(_WIDTH[kind]).isNull())
        .otherwise(is_numeric(c))
    )


def parse_float(c) -> Column:
    """Nearest 32-bit float of Java double-syntax text, else NULL.

    Spark casts text to float with Java's own parser, so the rounding is
    Java's; the guard keeps out spellings only Spark accepts (``inf``).
    """
    c = _col(c)
    return F.when(is_numeric(c), c.try_cast("float"))


def parse_number(c, kind: str) -> Column:
    """Parse to ``int``, ``long`` or ``float`` by the rules above."""
    if kind in _WIDTH:
        return _parse_integer(c, _WIDTH[kind])
    if kind == "float":
        return parse_float(c)
    raise ValueError(f"unknown number kind: {kind}")
