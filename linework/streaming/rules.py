"""Validity rule for streamed city lines, shared with batch jobs."""

from __future__ import annotations

from pyspark.sql import Column

from linework.functions import field, parse_long, split_drop_trailing
from pyspark.sql import functions as F


def stream_fields(line: Column) -> Column:
    return split_drop_trailing(line)


def valid_stream_line(line: Column) -> Column:
    """At least seven fields (trailing empties dropped) and a 64-bit integer field 4.

    Empty codes, negative values and extra fields pass.
    """
    f = stream_fields(line)
    return (F.size(f) >= 7) & parse_long(field(f, 4)).isNotNull()
