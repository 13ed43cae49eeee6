"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from linework.functions.numbers import (
    JAVA_DOUBLE_PATTERN,
    INTEGER_PATTERN,
    is_integer_text,
    is_numeric,
    numeric_not_integer,
    parse_float,
    parse_int,
    parse_long,
    parse_number,
)
from linework.functions.text import (
    field,
    split_drop_trailing,
    split_keep_empty,
    strip_line_terminator,
    token_count,
    upper,
)

__all__ = [
    "JAVA_DOUBLE_PATTERN",
    "INTEGER_PATTERN",
    "field",
    "is_integer_text",
    "is_numeric",
    "numeric_not_integer",
    "parse_float",
    "parse_int",
    "parse_long",
    "parse_number",
    "split_drop_trailing",
    "split_keep_empty",
    "strip_line_terminator",
    "token_count",
    "upper",
]
