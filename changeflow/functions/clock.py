"""Clock arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# ISO-8601 with a UTC offset; the seconds fraction is optional, up to six digits.
ISO_STAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def floor_time(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the Unix epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def minute_of(ts: Column) -> Column:
    return floor_time(ts, 60)


def hour_of(ts: Column) -> Column:
    return floor_time(ts, 3600)


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date((F.unix_seconds(floor_time(ts, 86_400)) / 86_400).cast("int"))


def epoch_seconds_time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; NULL when out of range."""
    return F.timestamp_micros(F.try_multiply(seconds, F.lit(MICROS_PER_SECOND)))


def parse_iso_stamp(text: Column) -> Column:
    """ISO-8601 text with an offset as a timestamp, NULL when unreadable."""
    return F.try_to_timestamp(text, F.lit(ISO_STAMP_PATTERN))


def latency_micros(stamp_text: Column, event_seconds: Column) -> Column:
    """Instant of an ISO stamp minus an epoch-seconds event time, in microseconds."""
    return F.try_subtract(F.unix_micros(parse_iso_stamp(stamp_text)),
                          F.try_multiply(event_seconds, F.lit(MICROS_PER_SECOND)))


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` in UTC; the fraction is
    left out when it is zero."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(wall, ".SSSSSS")
    has_frac = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)) != 0
    return F.concat(whole, F.when(has_frac, frac).otherwise(F.lit("")), F.lit("+00:00"))
