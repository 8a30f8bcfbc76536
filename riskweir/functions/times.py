"""UTC date arithmetic and ISO 8601 parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    make_dt_interval,
    pmod,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_ISO_TIME = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(index * period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_index(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(period_index(timestamp, HOUR_SECONDS), HOUR_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return date_sub(date, weekday(date))


def delay_micros() -> Column:
    """Return the arrival delay in microseconds; negative if the client's clock runs ahead."""
    return unix_micros("received_at") - unix_micros("created_at")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp; null if invalid. Time defaults to midnight and offset to UTC."""
    timestamp_ntz = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (-5, -2))
    has_offset = sign.isin("+", "-") & (substring(text, -3, 1) == ":")
    offset_minutes = when(
        has_offset, (hours * 60 + minutes) * when(sign == "-", -1).otherwise(1)
    )
    seconds = (timestamp_ntz - expr(_EPOCH)).cast("decimal(18, 6)")
    return timestamp_seconds(seconds) - make_dt_interval(
        mins=offset_minutes.otherwise(0)
    )


def format_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``, including fractional seconds if nonzero."""
    timestamp_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))
    return concat(replace(timestamp_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_seconds(
        when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)
    )
