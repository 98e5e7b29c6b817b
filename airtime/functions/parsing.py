"""Strict parsers for manually entered dates, times and numbers.

Spark's casts accept far more than these formats (bare years, zone offsets, exponents), so each
value is validated against a regex first. Leading and trailing spaces are ignored. Malformed
input returns null and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from airtime.functions.clock import at_time
from airtime.functions.formats import (
    ISO_DATE,
    ISO_MINUTE,
    DateTimeFormat,
    date_format,
    time_format,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?"
)
_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A *({pattern}) *\z", 1)


def _reformat_fields(text: Column | str, fmt: DateTimeFormat, template: str) -> Column:
    """Fill ``template`` with the fields captured by ``fmt``, leaving them empty on a mismatch."""
    return F.regexp_replace(text, rf"(?s)\A(?: *{fmt.pattern} *\z|.*)", template)


def parse_date(text: Column | str, date_fmt: str = ISO_DATE) -> Column:
    """Parse a valid calendar date that exactly matches the given format."""
    return _reformat_fields(text, date_format(date_fmt), "${y}-${M}-${d}").try_cast(
        "date"
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing a ``T`` separator and up to six fractional digits."""
    return _extract_full_match(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_time_of_day(text: Column | str, time_fmt: str = ISO_MINUTE) -> Column:
    """Parse a time before 24:00 in the given format into an interval since midnight."""
    fmt = time_format(time_fmt)
    if fmt.has_seconds:
        return _reformat_fields(text, fmt, "${H}:${m}:${s}").try_cast(
            "interval hour to second"
        )
    return _reformat_fields(text, fmt, "${H}:${m}").try_cast("interval hour to minute")


def compose_timestamp(
    date_text: Column | str,
    time_text: Column | str,
    date_fmt: str = ISO_DATE,
    time_fmt: str = ISO_MINUTE,
) -> Column:
    """Combine date and time strings into a ``timestamp_ntz``; null if either is invalid."""
    return at_time(
        parse_date(date_text, date_fmt), parse_time_of_day(time_text, time_fmt)
    )


def parse_rounded(text: Column | str, dtype: DataType) -> Column:
    """Parse a plain number with optional thousands separators, rounding half away from zero."""
    return _extract_full_match(
        F.replace(F.trim(text), F.lit(",")), _NUMBER_PATTERN
    ).try_cast(dtype)


def parse_truncated(
    text: Column | str, dtype: DataType, allow_truncation: bool = True
) -> Column:
    """Parse a plain number, truncating it to the scale of ``dtype``.

    If ``allow_truncation`` is false, return null when a non-zero digit would be lost.
    """
    scale = dtype.scale if isinstance(dtype, DecimalType) else 0
    lossless_pattern = rf"-?\d+(?:\.(?=\d)\d{{0,{scale}}}0*)?"
    number = _extract_full_match(
        text, _NUMBER_PATTERN if allow_truncation else lossless_pattern
    )
    truncation_pattern = rf"-?\d+(?:\.\d{{1,{scale}}})?" if scale else r"-?\d+"
    return F.regexp_extract(number, truncation_pattern, 0).try_cast(dtype)


def parse_as(text: Column, dtype: DataType, allow_truncation: bool = True) -> Column:
    """Parse text as ``dtype``, with no coercion between booleans and numbers."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, DateType):
        return parse_date(text)
    if isinstance(dtype, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(dtype, BooleanType):
        return _extract_full_match(text, "(?i:true|false)").try_cast(dtype)
    if isinstance(dtype, (IntegralType, DecimalType)):
        return parse_truncated(text, dtype, allow_truncation)
    if isinstance(dtype, NumericType):
        return _extract_full_match(text, _NUMBER_PATTERN).try_cast(dtype)
    raise TypeError(f"text can't be converted to {dtype.simpleString()}")
