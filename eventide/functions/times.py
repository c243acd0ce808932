"""Timestamp parsing, epoch conversions, buckets and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times in log records: ISO-8601 in UTC with exactly three fractional digits and a 'Z'.
ISO_MILLIS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Text labels of instants and slice bounds.
LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Epoch milliseconds accepted as event times: years 0001 to 9999, so conversion cannot overflow.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_DAY = 86_400_000


def strict_iso_millis(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as a UTC instant; NULL for any other shape or an
    impossible date or time (month 13, Feb 30, hour 24). The zone is read from the text, so the
    result does not depend on the session zone."""
    return F.when(text.rlike(ISO_MILLIS_SHAPE),
                  F.try_to_timestamp(text, F.lit(ISO_MILLIS_PATTERN)))


def epoch_millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to an instant; NULL when outside years 1-9999."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to_span(ts: Column, span_seconds: int) -> Column:
    """Round an instant down to a whole multiple of ``span_seconds`` since the epoch (a true
    floor, also before 1970)."""
    if span_seconds <= 0:
        raise ValueError("span_seconds must be positive")
    span_us = span_seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(span_us)))


def utc_label(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC (fractions dropped); needs a UTC session."""
    return F.date_format(ts, LABEL_PATTERN)


def day_start_ms(day: Column, offset_hours: int) -> Column:
    """Epoch milliseconds of 00:00:00.000 on a calendar date at a fixed UTC offset."""
    return F.unix_date(day).cast("long") * MILLIS_PER_DAY - offset_hours * 3_600_000


def day_end_ms(day: Column, offset_hours: int) -> Column:
    """Epoch milliseconds of 23:59:59.999 on a calendar date at a fixed UTC offset."""
    return day_start_ms(day, offset_hours) + (MILLIS_PER_DAY - 1)


def date_at_offset(ts: Column, offset_hours: int) -> Column:
    """The calendar date of an instant at a fixed UTC offset."""
    return F.to_date(F.timestamp_micros(F.unix_micros(ts) + offset_hours * 3_600 * MICROS_PER_SECOND))
