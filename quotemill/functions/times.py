"""Parse the feed's timestamp strings and truncate timestamps to UTC hours, days and weeks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions import ColumnOrName, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000

# Spark's cast also accepts strings such as "2025" or "10:30", so validate the format first.
_OFFSET = r"(?<offset>Z|[+-]\d\d(:?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?{_OFFSET}\z"
_LENIENT_TIMESTAMP_PATTERN = (
    r"^(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)([T ](?<hour>\d\d)"
    r"((?<colon>:?)(?<minute>\d\d)(\k<colon>(?<second>\d\d)([.,](?<fraction>\d+))?)?)?"
    rf"{_OFFSET}?)?\z"
)
_TIMESTAMP_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}${offset}"
)
_FETCH_TIME_PATTERN = r"(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.json\z"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 calendar date and time into a timestamp, or null if it is invalid.

    Both the basic and extended formats are accepted, and trailing time components are optional.
    Strings without an offset are interpreted as UTC.
    """
    return _normalize_timestamp(as_column(text)).try_cast("timestamp")


def written_date(text: ColumnOrName) -> Column:
    """Extract the local date from a valid timestamp string, ignoring its offset."""
    date = F.substring(_normalize_timestamp(as_column(text)), 1, 10).try_cast("date")
    return F.when(F.isnotnull(parse_instant(text)), date)


def _normalize_timestamp(text: Column) -> Column:
    """Add missing separators, zero-fill missing time components and default the offset to UTC."""
    with_separators = F.regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, _TIMESTAMP_REPLACEMENT
    )
    zero_filled = F.regexp_replace(with_separators, r"(?<=[T:.])(?!\d)", "0")
    with_offset = F.regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    return F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), with_offset
    )


def is_unreadable(text: ColumnOrName) -> Column:
    """Check whether a timestamp string is non-null but cannot be parsed."""
    return F.isnotnull(text) & F.isnull(parse_instant(text))


def parse_fetch_time(path: ColumnOrName) -> Column:
    """Return the UTC timestamp from a path ending in `YYYY-MM-DD_HH-MM-SS.json`, otherwise null."""
    timestamp_str = F.regexp_extract(path, _FETCH_TIME_PATTERN, 1)
    return F.regexp_replace(timestamp_str, r"_(..)-(..)-(..)", "T$1:$2:$3Z").try_cast(
        "timestamp"
    )


def fetch_date(path: ColumnOrName) -> Column:
    """Return the UTC date of `parse_fetch_time(path)`."""
    return utc_date(parse_fetch_time(path))


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")


def hour_start(hour: ColumnOrName) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return F.timestamp_seconds(as_column(hour) * HOUR_SECONDS)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return an array of calendar dates from `start_date` to `end_date`, inclusive."""
    return F.sequence(start_date, end_date, F.make_interval(days=F.lit(1)))
