"""Scalar column functions for review text fields, all built from JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_year(text: Column) -> Column:
    """The first run of four consecutive digits, as an integer; NULL when there is none.

    ``'09 3, 2009'`` and ``'2009-09-03'`` both give 2009; ``'unknown'`` gives NULL.
    """
    return F.nullif(F.regexp_extract(text, r"[0-9]{4}", 0), F.lit("")).try_cast("int")


def _digit_run(text: Column, position: int) -> Column:
    runs = F.regexp_extract_all(text, F.lit(r"[0-9]+"), F.lit(0))
    return F.try_element_at(runs, F.lit(position)).try_cast("bigint")


def helpful_votes(text: Column) -> Column:
    """Helpful votes: the first run of digits in ``[helpful, total]`` text; NULL without one."""
    return _digit_run(text, 1)


def total_votes(text: Column) -> Column:
    """Total votes: the last run of digits (the first when there is only one); NULL without one."""
    return _digit_run(text, -1)


def unix_seconds_to_timestamp(seconds: Column) -> Column:
    """Seconds since 1970 UTC as a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(seconds)


def tokenize(text: Column) -> Column:
    """Lower-case and split at every run of ASCII white space.

    Each character is mapped to one character, whatever stands around it; two capitals need that
    said. A leading or trailing space yields an empty token, which is kept, as a plain split does.
    """
    return F.split(F.lower(F.translate(text, "Σİ", "σi")), r"[ \t\n\x0B\f\r]+")


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round the binary value to ``digits`` decimals with ties to even, as NumPy does."""
    scale = float(10**digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def clean_double(value: Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it instead of turning into NaN."""
    return F.when(~F.isnan(value), value)


def utc_date_of_seconds(seconds: Column) -> Column:
    """The UTC calendar date of a count of seconds since 1970, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_date_of_micros(micros: Column) -> Column:
    """The UTC calendar date of a count of microseconds since 1970."""
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
