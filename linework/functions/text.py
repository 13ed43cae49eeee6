"""Splitting, token counting and case mapping as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, LF, CR and form feed, the
# default delimiters of a Java StringTokenizer.  A vertical tab or a
# no-break space is part of a token.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


_REGEX_SPECIAL = ".$|()[{^?*+\\"


def _quoted(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally.

    A single ordinary character (comma, tab) is passed as it is, or with
    one backslash when it is a regex metacharacter: Java splits on such
    patterns without compiling a regex for every row.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_SPECIAL else sep
    return "\\Q" + sep + "\\E"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(c, sep: str = ",") -> Column:
    """Split at every separator, keeping every empty field, trailing ones too.

    ``k`` separators give ``k + 1`` elements; the empty string gives ``[""]``.
    """
    return F.split(_col(c), _quoted(sep), -1)


def split_drop_trailing(c, sep: str = ",") -> Column:
    """Split at every separator and drop trailing empty fields.

    Inner empty fields stay.  The empty string gives ``[""]`` and a string
    made only of separators gives ``[]``, as Java's ``String.split`` does.
    """
    c = _col(c)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, "(?:" + _quoted(sep) + ")+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _quoted(sep), -1))
    )


def field(arr, i: int) -> Column:
    """Element ``i`` (0-based) of an array, NULL when the array is shorter."""
    return F.get(_col(arr), i)


def strip_line_terminator(c) -> Column:
    """Remove one trailing CR, the half of a CRLF a LF-split leaves behind."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def token_count(c) -> Column:
    """Number of maximal runs of characters other than space, TAB, LF, CR, FF."""
    return F.regexp_count(_col(c), F.lit(TOKEN_PATTERN))


def upper(c) -> Column:
    """Full Unicode upper case (one character may become several: ß -> SS)."""
    return F.upper(_col(c))
