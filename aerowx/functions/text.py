"""Parsing helpers for raw catalog lines and file paths, as native column expressions.

All of them run inside Spark's generated code; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One comma-separated field, preceded by its comma: a double-quoted field
# (doubled quotes inside) or any run of non-comma characters. Possessive
# quantifiers keep matching linear on very long fields.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# A signed decimal that follows white space, such as ' +39.833'.
_SIGNED_DECIMAL = r'\s([-+][0-9]+\.[0-9]+)'

# A plain decimal number with optional sign, fraction and exponent.
_DECIMAL = r'^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$'


def is_blank(line: Column) -> Column:
    """True for an empty line or one of white space only."""
    return F.regexp_replace(line, r"\s+", "") == ""


def csv_fields(line: Column) -> Column:
    """The raw fields of a comma-separated line, honouring double quotes.

    Quotes stay on the fields (see ``unquote``); a trailing empty field counts.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def to_finite_double(text: Column) -> Column:
    """A decimal number read from text (surrounding white space allowed), else null.

    Non-numbers, NaN and infinities all give null.
    """
    value = F.when(text.rlike(_DECIMAL), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def space_count(line: Column) -> Column:
    """Number of space characters in a line."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))


def station_id(line: Column) -> Column:
    """The text before the second space of a line, white space removed; null with under two spaces."""
    return F.when(space_count(line) >= 2,
                  F.regexp_replace(F.substring_index(line, " ", 2), r"\s+", ""))


def signed_decimals(line: Column) -> Column:
    """All signed decimals that follow white space, in order, as text."""
    return F.regexp_extract_all(line, F.lit(_SIGNED_DECIMAL), 1)


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def file_stem(name: Column) -> Column:
    """A file name up to its first dot; null for a name without a dot."""
    return F.when(name.contains("."), F.substring_index(name, ".", 1))
