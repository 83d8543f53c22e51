"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import ColumnOrName, as_column
from sluice.functions.text import null_if_empty

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"([T ]{_HOUR_MINUTE_PATTERN}(:[0-5][0-9](\.[0-9]+)?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)


def midnight_utc(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def epoch_day(instant: ColumnOrName) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(instant))


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    epoch_hours = F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def utc_text(instant: ColumnOrName) -> Column:
    """The instant written like ``2024-01-15 00:00:00+00:00``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp_ntz = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
    return F.date_format(utc_timestamp_ntz, "yyyy-MM-dd HH:mm:ss'+00:00'")


def format_date(day: ColumnOrName, pattern: str) -> Column:
    """Format a date using a Spark datetime pattern."""
    return F.date_format(as_column(day).cast("timestamp_ntz"), pattern)


def is_business_day(day: ColumnOrName) -> Column:
    """Return whether a date falls on Monday to Friday, ignoring holidays."""
    return F.weekday(day) < 5


def normalize_iso_date(text: ColumnOrName) -> Column:
    """Extract the date part of an ISO timestamp string without applying its UTC offset.

    Empty strings become null. All other strings, including invalid dates, are unchanged.
    """
    text = as_column(text)
    date_part = F.substring(text, 1, len("yyyy-MM-dd"))
    is_timestamp = text.rlike(_ISO_TIMESTAMP) & date_part.try_cast("date").isNotNull()
    return F.when(is_timestamp, date_part).otherwise(null_if_empty(text))
