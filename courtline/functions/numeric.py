"""Number reading rules for landed text and doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, decimal point and exponent, with surrounding white space.
PLAIN_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# Clock time M:SS, seconds below 60, with surrounding white space.
CLOCK_TIME = r"^\s*([0-9]+):([0-5][0-9])\s*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so aggregates skip it and comparisons treat it as missing."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def lenient_number(c: Column | str) -> Column:
    """Text read as a number only if it is a plain decimal number once trimmed; anything else is NULL.

    '34' -> 34, ' 7 ' -> 7, '1e2' -> 100; '34:12', '', 'NaN', '1d' and NULL -> NULL.
    """
    c = _c(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.regexp_extract(c, PLAIN_NUMBER, 1).try_cast("double"))


def clock_minutes(c: Column | str) -> Column:
    """Minutes text read as clock time M:SS (M + SS/60), falling back to `lenient_number`."""
    c = _c(c)
    minutes = F.regexp_extract(c, CLOCK_TIME, 1).cast("double")
    seconds = F.regexp_extract(c, CLOCK_TIME, 2).cast("double")
    return F.when(c.rlike(CLOCK_TIME), minutes + seconds / 60.0).otherwise(lenient_number(c))


def fill_zero(c: Column | str) -> Column:
    return F.coalesce(nan_to_null(c), F.lit(0.0))
