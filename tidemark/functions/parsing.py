"""Parse text fields into declared types without UDFs.

Each parser accepts exactly one text form and gives NULL for anything else,
so a value never changes meaning by being coerced. Surrounding white space
is ignored. The patterns are checked with ``rlike`` and the conversion is a
``try_cast``, both Catalyst expressions that stay inside whole-stage code
generation.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optional sign, digits, and optionally a point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# yyyy-MM-dd, a space or T, HH:mm:ss, up to six fraction digits, an optional Z.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"


def _col(c: Union[str, Column]) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Union[str, Column]) -> Column:
    """Text without surrounding white space: spaces, tabs, line breaks and Unicode spaces."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def blank_as_null(c: Union[str, Column]) -> Column:
    """NULL for NULL, empty or white-space-only text; the stripped text otherwise."""
    s = stripped(c)
    return F.when(s != F.lit(""), s)


def parse_bigint(c: Union[str, Column]) -> Column:
    """A 64-bit integer from text, or NULL."""
    s = stripped(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_double(c: Union[str, Column]) -> Column:
    """A double from plain decimal text, or NULL."""
    s = stripped(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_timestamp_ntz(c: Union[str, Column]) -> Column:
    """A timestamp without zone from ISO-like text, or NULL.

    A trailing Z is ignored: the written wall-clock time is kept. Impossible
    dates such as February 30 give NULL.
    """
    s = stripped(c)
    canonical = F.regexp_replace(F.regexp_replace(s, "Z$", ""), "T", " ")
    return F.when(s.rlike(TIMESTAMP_PATTERN), canonical.try_cast("timestamp_ntz"))
