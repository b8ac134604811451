"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    to_timestamp,
    trunc,
    unix_micros,
)

from repocensus.functions.expressions import ColumnOrName

MICROS_PER_DAY = 86_400_000_000


def timestamp_literal(iso_string: str) -> Column:
    """Build a timestamp literal from an ISO date or datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return to_timestamp(
        lit((parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)).isoformat())
    )


def utc_day(moment: ColumnOrName) -> Column:
    micros = unix_micros(moment)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_month(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(moment), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional 24-hour days."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_DAY
