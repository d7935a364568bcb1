"""GPS fix times: text as the vehicles send it, read as local wall-clock time without a zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A fix time is year-month-day hour:minute:second with an optional fraction of a second.
FIX_TIME_PATTERN = "yyyy-M-d H:m:s[.SSSSSSSSS]"
# The form that nearly all of them have. A cast reads it like the pattern does, in a fraction of the time.
FULL_FIX_TIME = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_fix_time(time: Column) -> Column:
    """``TIMESTAMP_NTZ`` of a fix-time string, or NULL when it is not a real date-time.

    NULL for a null string, an ISO ``T`` form, a doubled space, a date without a clock part,
    and impossible dates or hours (30 February, hour 25): nothing rolls over. The value is the
    wall-clock time as written, independent of the session time zone.
    """
    valid = F.try_to_timestamp(time, F.lit(FIX_TIME_PATTERN)).isNotNull()
    return (F.when(time.rlike(FULL_FIX_TIME), time.try_cast("timestamp_ntz"))
            .when(valid, F.to_timestamp_ntz(time, F.lit(FIX_TIME_PATTERN))))


def fix_instant(fix_ts: Column, zone: str) -> Column:
    """The instant that a wall-clock time names in ``zone`` (such as ``Europe/Berlin`` or ``+01:00``).

    When clocks go back, an hour of wall-clock times occurs twice; the second one is meant. A time that clocks skip is
    moved on by what they skip. The result doesn't depend on the session's zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, fix_ts))
    first = F.to_utc_timestamp(wall, F.lit(zone))
    # The zone's offset a few hours on applies to the second occurrence, if there is one.
    later = first + F.expr("INTERVAL 3 HOURS")
    second = F.timestamp_micros(F.unix_micros(wall) - F.unix_micros(F.from_utc_timestamp(later, F.lit(zone))) + F.unix_micros(later))
    return F.when(F.from_utc_timestamp(second, F.lit(zone)) == wall, second).otherwise(first)


def fix_millis(fix_ts: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 of a wall-clock timestamp, rounded down.

    Computed on ``TIMESTAMP_NTZ`` so a clock change in the session's zone cannot stretch or
    shrink a duration.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, fix_ts)
    return F.floor(micros / F.lit(1000)).cast("bigint")


def duration_ms(fix_ms: Column, prev_fix_ms: Column) -> Column:
    """Signed milliseconds from the previous fix to this one; negative for a stale fix."""
    return fix_ms - prev_fix_ms
