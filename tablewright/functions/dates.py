"""Date Column helpers: strict ISO parsing and elapsed days, months and years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _as_date(value) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, str)):
        return F.lit(str(value)).cast("date")
    raise TypeError(f"not a date: {value!r}")


def strict_iso_date(col: Column) -> Column:
    """Text ``yyyy-MM-dd`` to a date; anything else (or an impossible date) gives NULL."""
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def days_since(start: Column, as_of=None) -> Column:
    """Days from ``start`` to ``as_of`` (today when omitted)."""
    return F.datediff(_as_date(as_of), start)


def months_since(start: Column, as_of=None, scale: int | None = None) -> Column:
    """Fractional months from ``start`` to ``as_of``: whole calendar months plus the
    day-of-month difference over 31, the day part being 0 when both days are equal or
    both are month ends (the rule of Spark's ``months_between``). Computed from date
    fields, so the session time zone cannot move it; optional rounding (half up)."""
    end = _as_date(as_of)
    whole = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    same_day = (F.dayofmonth(end) == F.dayofmonth(start)) | (
        (F.last_day(end) == end) & (F.last_day(start) == start)
    )
    day_part = F.when(same_day, F.lit(0.0)).otherwise((F.dayofmonth(end) - F.dayofmonth(start)) / F.lit(31.0))
    months = whole.cast("double") + day_part
    return months if scale is None else F.round(months, scale)


def years_since(start: Column, as_of=None, scale: int | None = None) -> Column:
    """Months from :func:`months_since` divided by 12; optional rounding."""
    years = months_since(start, as_of) / F.lit(12.0)
    return years if scale is None else F.round(years, scale)


def year_offset_365(start: Column, as_of=None) -> Column:
    """(start - as_of) in days / 365: negative for dates before ``as_of``."""
    return F.datediff(start, _as_date(as_of)) / F.lit(365.0)


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone.

    Built from the stored calendar fields, so it never depends on the session time zone
    (Spark's own timestamp arithmetic moves wall-clock times that fall into a daylight
    saving gap of the session zone).
    """
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long")
    return (
        days * 86_400_000_000
        + F.hour(col).cast("long") * 3_600_000_000
        + F.minute(col).cast("long") * 60_000_000
        + seconds
    )


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps without time zone)."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds (double, microseconds kept) from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def hour_start(col: Column) -> Column:
    """Start of the clock hour of a timestamp without time zone, keeping that type.

    ``date_trunc`` would return a zoned timestamp and shift with the session time zone;
    an hour-long tumbling window aligned to the epoch gives the same hour boundaries
    without any zone.
    """
    return F.window(col, "1 hour").start


def time_slot(col: Column, seconds: int) -> Column:
    """Number of the ``seconds`` long slot since the epoch that a timestamp without time zone falls in."""
    return F.floor(epoch_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def from_epoch_micros(col: Column) -> Column:
    """The timestamp without time zone so many microseconds after 1970-01-01 00:00; undoes :func:`epoch_micros`."""
    seconds = (col.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
