"""Field splitting, trimming and number validation for the raw text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: every code point up to U+0020
# (space, tab, carriage return, line feed and the other control characters).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# An integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal: optional sign, digits with an optional fraction (or a bare fraction),
# and an optional exponent, e.g. 4, 4.5, 4.50, -1, 5e0.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def trim_field(col: Column | str) -> Column:
    """Remove characters up to U+0020 at both ends; inner text stays as it is."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def split_fields(col: Column | str, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping trailing empty fields."""
    import re

    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(separator), -1)


def trimmed_fields(col: Column | str, separator: str) -> Column:
    """The trimmed fields of a line, for a ``select`` or ``withColumn``.

    Spark copies a plain expression into every place that uses it. The result of ``explode`` is computed once
    a row instead, so each line is split once however many fields are read from it.
    """
    return F.explode(F.array(F.transform(split_fields(col, separator), trim_field)))


def as_integer(field: Column) -> Column:
    """BIGINT of a trimmed integer field, NULL unless it is a valid 64-bit integer."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def as_finite_decimal(field: Column) -> Column:
    """DOUBLE of a trimmed decimal field, NULL unless it is a finite decimal number."""
    value = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
