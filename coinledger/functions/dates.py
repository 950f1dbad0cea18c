"""UTC time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Instant of an epoch-seconds value."""
    return F.timestamp_seconds(epoch_seconds)


def epoch_to_utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar day of an epoch-seconds value.

    ``to_date`` would follow ``spark.sql.session.timeZone`` and can land a
    day off, so the day number is computed arithmetically instead.
    """
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))
