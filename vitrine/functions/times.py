"""UTC date and time helpers, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * HOUR_SECONDS


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )
