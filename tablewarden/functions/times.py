"""Time helpers for zone-less timestamps (the tables' ``DATE``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.functions.text import col


def floor_to_second(c: str | Column) -> Column:
    """A zone-less timestamp floored to the whole second toward the past.

    Built from the wall-clock fields, so the result is independent of the
    session time zone and no daylight-saving shift applies (``date_trunc``
    on a zone-less value goes through the session zone).
    """
    c = F.to_timestamp_ntz(col(c)) if not isinstance(c, str) else F.col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c))


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp's wall-clock value.

    The fields are read as UTC, so differences never depend on the session
    zone (``timestamp_diff`` on zone-less values goes through it and is off
    by an hour across a daylight-saving change).
    """
    c = col(c)
    return F.unix_micros(
        F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                         F.extract(F.lit("SECOND"), c), F.lit("UTC"))
    )


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, microseconds as the fraction."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """``floor((end - start) / 86,400 s)``, negative when end comes first."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("bigint")


def month_start(c: str | Column) -> Column:
    """The first day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")
