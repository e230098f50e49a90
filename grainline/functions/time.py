"""Calendar helpers and the strict parse of the source's timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only timestamp text the source writes: ISO date and time, no zone, no fraction.
SOURCE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_SOURCE_TIMESTAMP_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_source_timestamp(text: Column) -> Column:
    """True when non-null text is a valid ``yyyy-MM-ddTHH:mm:ss`` (null for null)."""
    parsed = F.try_to_timestamp(text, F.lit(SOURCE_TIMESTAMP_FORMAT))
    return text.rlike(_SOURCE_TIMESTAMP_REGEX) & parsed.isNotNull()


def parse_source_timestamp(text: Column) -> Column:
    """Timestamp without zone from valid text; null for null or invalid text."""
    return F.when(
        is_source_timestamp(text), F.to_timestamp_ntz(text, F.lit(SOURCE_TIMESTAMP_FORMAT))
    )


def parse_source_timestamp_strict(text: Column, what: str = "timestamp") -> Column:
    """As :func:`parse_source_timestamp`, but any invalid non-null text fails the job.

    The error message names the offending value.
    """
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(is_source_timestamp(text), F.to_timestamp_ntz(text, F.lit(SOURCE_TIMESTAMP_FORMAT)))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {what} text: '"), text, F.lit("'")))
            .cast("timestamp_ntz")
        )
    )


def reporting_year(ts: Column) -> Column:
    """Calendar year of a timestamp (not the market year)."""
    return F.year(ts)


_EPOCH_DATE = "1970-01-01"
_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01T00:00:00 to a timestamp without zone.

    Built from the calendar fields, so the result never depends on the
    session time zone (no daylight-saving shifts).
    """
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DATE).cast("date")).cast("bigint")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    micros_in_minute = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * _MICROS_PER_DAY + seconds.cast("bigint") * 1_000_000 + micros_in_minute


def from_epoch_micros(us: Column) -> Column:
    """Timestamp without zone from microseconds since 1970-01-01T00:00:00."""
    days = F.floor(us / _MICROS_PER_DAY).cast("int")
    rest = us - days.cast("bigint") * _MICROS_PER_DAY
    midnight = F.date_add(F.lit(_EPOCH_DATE).cast("date"), days).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", rest, midnight)


def hours_between(later: Column, earlier: Column) -> Column:
    """Wall-clock hours from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    micros = epoch_micros(later) - epoch_micros(earlier)
    return micros.cast("double") / F.lit(3_600_000_000.0)
