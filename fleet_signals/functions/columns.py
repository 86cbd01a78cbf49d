"""Scalar column expressions: NaN handling, code normalisation, time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark's aggregates would otherwise propagate NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def normalize_code(c: Column | str) -> Column:
    """Event code with all white space deleted, lower-cased, cut at the first ';'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(F.lower(F.regexp_replace(c, r"\s+", "")), ";", 1)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp's wall-clock reading.
    Rebuilt in UTC from its fields, so no session time zone (or daylight-saving gap) enters."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.extract(F.lit("SECOND"), c), F.lit("UTC")))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds, independent of the session time zone."""
    return epoch_micros(end) - epoch_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional hours."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def truncate_hour(c: Column | str) -> Column:
    """Zone-less timestamp truncated to its hour. Built from the wall-clock fields, so the
    session time zone (and its daylight-saving gaps) never shifts a reading."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0),
                                F.lit(0))


def truncate_day(c: Column | str) -> Column:
    """Zone-less timestamp truncated to midnight."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0),
                                F.lit(0))


def sample_std(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares; NULL below two values."""
    var = (ss - s * s / n) / (n - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
