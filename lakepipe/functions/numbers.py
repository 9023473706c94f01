"""Strict text-to-number parsing.

Spark's cast trims white space and accepts forms such as ``' 12'``; these
helpers accept only the plain forms a schema declares and give NULL for
everything else, without raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_INTEGER = r"^[+-]?[0-9]+$"
UNSIGNED_INTEGER = r"^[0-9]+$"
# Decimal number with optional sign, fraction and exponent; dot separator.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(c, spark_type: str = "int") -> Column:
    """A plain, optionally signed decimal integer that fits ``spark_type``."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast(spark_type))


def number_or_null(c) -> Column:
    """Trimmed decimal text (sign, fraction, exponent allowed) as a double."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def strip_space(c) -> Column:
    """Text without leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


