"""Timestamp parsing and truncation to UTC hours, days and weeks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def time_or_null(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or its ISO 8601 form, assuming UTC if no offset is given."""
    with_offset = F.when(
        text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"), text)
    return with_offset.try_cast("timestamp")


def iso_text(time: Column) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC with microsecond precision."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))


def floor_div_micros(micros: Column, interval_micros: int) -> Column:
    """Floor-divide ``micros`` by ``interval_micros`` using integer arithmetic."""
    return F.call_function("div", micros, F.lit(interval_micros)) - (
        micros % interval_micros < 0
    ).cast("int")


def utc_hour(time: Column | str) -> Column:
    return F.timestamp_micros(
        F.try_multiply(
            floor_div_micros(F.unix_micros(time), MICROS_PER_HOUR),
            F.lit(MICROS_PER_HOUR),
        )
    )


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div_micros(F.unix_micros(time), MICROS_PER_DAY).cast("int")
    )


def utc_monday(time: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))
