"""Date and time parsing. Instants are `timestamp_ntz` in UTC; malformed strings parse to null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    expr,
    get,
    hour,
    lit,
    make_dt_interval,
    replace,
    substring,
    when,
    zeroifnull,
)

MONTH_NAMES = """
    January February March April May June July August September October November December
""".split()
HOUR = 3600
DAY = 24 * HOUR

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ZONED_TIME = rf"^{_ISO_DATE}T{_HOUR_MINUTE}:[0-5]\d(Z|[+-]{_HOUR_MINUTE})\z"
_LOOSE_DATE = rf"{_YEAR}([/-])\d\d?\1\d\d?"
_LOOSE_TIME = r"([01]?\d|2[0-3])(:[0-5]?\d){1,2}"


def loose_date(text: Column) -> Column:
    """Read year/month/day or year-month-day, allowing outer spaces and unpadded numbers."""
    return when(
        text.rlike(rf"^ *{_LOOSE_DATE} *\z"),
        normalize_date_separators(text).try_cast("date"),
    )


def loose_timestamp(text: Column) -> Column:
    """Parse a `loose_date`, a space and hour:minute[:second], with no time zone conversion."""
    is_valid = text.rlike(rf"^ *{_LOOSE_DATE} {_LOOSE_TIME} *\z")
    return when(is_valid, normalize_date_separators(text).try_cast("timestamp_ntz"))


def padded_date(text: Column) -> Column:
    """Strictly parse YYYY-MM-DD or YYYY/MM/DD, the only valid archive date formats."""
    normalized = normalize_date_separators(text)
    return when(normalized.rlike(rf"^{_ISO_DATE}\z"), normalized.try_cast("date"))


def normalize_date_separators(text: Column) -> Column:
    """Replace slashes with dashes."""
    return replace(text, lit("/"), lit("-"))


def parse_local_timestamp(text: Column) -> Column:
    """The date and time that text like '2025-07-04T18:00:00-05:00' shows, ignoring its offset."""
    return when(
        text.rlike(_ZONED_TIME), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def instant(text: Column) -> Column:
    """The UTC time that text like '2025-07-04T18:00:00-05:00' or '...Z' names."""
    sign = substring(text, 20, 1)
    hours, minutes = (
        zeroifnull(
            when(sign != "Z", concat(sign, substring(text, pos, 2)).try_cast("int"))
        )
        for pos in (21, 24)
    )
    return parse_local_timestamp(text) - make_dt_interval(hours=hours, mins=minutes)


def format_iso_timestamp(utc_ts: Column) -> Column:
    """Format a UTC timestamp as an ISO 8601 string with its offset."""
    return concat(replace(utc_ts.cast("string"), lit(" "), lit("T")), lit("+00:00"))


def to_local_date(utc_ts: Column, time_zone: Column) -> Column:
    """Convert a UTC timestamp to the local date in an IANA time zone."""
    return convert_timezone(lit("UTC"), time_zone, utc_ts).cast("date")


def to_epoch_seconds(utc_ts: Column) -> Column:
    """Convert a UTC timestamp to Unix epoch seconds, truncating fractional seconds."""
    return (utc_ts - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def hour_start(utc_ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return utc_ts.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(utc_ts)
    )


def month_name(month_number: Column) -> Column:
    """Return the full English name for months 1 to 12, or 'All' for month 0."""
    return get(lit(["All", *MONTH_NAMES]), month_number)
