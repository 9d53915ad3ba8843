"""UTC timestamp arithmetic, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# The feed's timestamp format, e.g. "Tue Feb 27 03:12:40 +0000 2024".
_FEED_TIME_PATTERN = (
    rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:{'|'.join(_MONTHS)}) \d\d \d\d:\d\d:[0-5]\d"
    r" [+-](?:[01]\d|2[0-3])[0-5]\d (?!0000)\d{4}\z"
)


def from_epoch_millis(text: Column) -> Column:
    """Parse 1 to 13 digits of epoch milliseconds as a timestamp. Return null for any other input."""
    return F.when(
        text.rlike(r"\A\d{1,13}\z"), F.timestamp_millis(text.try_cast("long"))
    )


def from_feed_time(text: Column) -> Column:
    """Parse a ``created_at`` string as a timestamp. Return null unless it is a valid date in the feed's format."""

    def parse_int(start: int, length: int) -> Column:
        return text.substr(start, length).try_cast("int")

    month = F.array_position(F.lit(_MONTHS), text.substr(5, 3)).cast("int")
    local_time = F.try_make_timestamp(
        parse_int(27, 4),
        month,
        parse_int(9, 2),
        parse_int(12, 2),
        parse_int(15, 2),
        parse_int(18, 2),
        F.lit("UTC"),
    )
    offset = parse_int(22, 2) * HOUR + parse_int(24, 2) * 60
    utc_adjustment = F.when(text.substr(21, 1) == "-", offset).otherwise(-offset)
    return F.when(
        text.rlike(_FEED_TIME_PATTERN), add_seconds(local_time, utc_adjustment)
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` of elapsed time to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def ceil_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of `seconds` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def periods_since_epoch(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, e.g. ``2024-02-27 03``."""
    hour = F.pmod(periods_since_epoch(timestamp, HOUR), F.lit(24))
    return F.concat(
        utc_day(timestamp).cast("string"),
        F.lit(" "),
        F.lpad(hour.cast("string"), 2, "0"),
    )
