"""Reading typed values out of raw text columns.

Raw dumps deliver every column as text. These functions turn that text into
typed columns without raising on bad input: text that does not read as the
target type becomes NULL, and the ``unreadable`` helper makes that visible to
audits. All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, decimal digits, optional white space.
INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Optional white space, then a plain decimal number or the text NaN.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|NaN)\s*$"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, sentinel: str = "\\N") -> Column:
    """True where the raw value is NULL or exactly the missing-value sentinel."""
    c = _col(c)
    return c.isNull() | (c == F.lit(sentinel))


def parse_int32(c: Column | str) -> Column:
    """Text to a 32-bit integer: optional spaces and sign, then digits.

    Anything else (``90.5``, ``1e3``, ``abc``) and values beyond 32 bits give
    NULL; leading zeros do not matter. Parsing goes through a 64-bit cast, so
    an overflow of the 32-bit range is detected instead of wrapping.
    """
    digits = F.regexp_extract(_col(c), INT_PATTERN, 1)
    wide = digits.try_cast("bigint")
    return F.when(wide.between(INT32_MIN, INT32_MAX), wide.cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Text to a double: a plain decimal number with optional spaces, or ``NaN``.

    Comma decimals (``7,5``), exponents and other text give NULL.
    """
    text = F.regexp_extract(_col(c), DECIMAL_PATTERN, 1)
    return F.when(text != "", text.try_cast("double"))


def unreadable(raw: Column | str, parsed: Column, sentinel: str | None = "\\N") -> Column:
    """True where a raw value is present but did not parse."""
    raw = _col(raw)
    present = raw.isNotNull()
    if sentinel is not None:
        present = present & (raw != F.lit(sentinel))
    return present & parsed.isNull()


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Split a delimited list into an array; items are not trimmed, empties kept."""
    return F.split(_col(c), re.escape(sep), -1)
