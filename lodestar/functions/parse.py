"""Parsing dirty text columns into typed values.

All parsers return NULL for text they cannot read; none of them throws under
ANSI mode, and 'NaN' never survives as a floating-point NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, no thousands separators, no NaN or infinity.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: str | Column) -> Column:
    """Text read as a plain decimal number after trimming blanks, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def decimal_comma(c: str | Column) -> Column:
    """Text with a decimal comma (``2,6``) read as a double, else NULL."""
    text = F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def day_first_timestamp(date_text: str | Column, time_text: str | Column,
                        date_fmt: str = "dd/MM/yyyy",
                        time_fmt: str = "HH.mm.ss") -> Column:
    """Join a date column and a time-of-day column into one UTC timestamp.

    A time of day alone is never turned into a timestamp: the date is required.
    """
    joined = F.concat_ws(" ", _col(date_text), _col(time_text))
    return F.try_to_timestamp(joined, F.lit(f"{date_fmt} {time_fmt}"))


def date_and_clock(date_col: str | Column, clock_text: str | Column) -> Column:
    """A date column plus ``HH:MM:SS`` text as a timestamp; NULL if unparsable."""
    joined = F.concat_ws(" ", F.date_format(_col(date_col), "yyyy-MM-dd"), _col(clock_text))
    return F.try_to_timestamp(joined, F.lit("yyyy-MM-dd HH:mm:ss"))


def epoch_millis_text(c: str | Column) -> Column:
    """Epoch milliseconds written like ``1935628380120.0`` as a timestamp."""
    digits = F.regexp_extract(_col(c), r"^\s*([0-9]+)(\.0*)?\s*$", 1)
    millis = F.when(digits != "", digits.try_cast("long"))
    return F.timestamp_millis(millis)


def sentinel_to_null(value: str | Column, sentinel: float = -200.0) -> Column:
    """Treat a marker value (the sensor's 'no reading') as missing."""
    v = _col(value)
    return F.when(v != F.lit(sentinel), v)
