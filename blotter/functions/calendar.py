"""Calendar columns derived from a wall-clock timestamp, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.levels import encode_level

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Days that the reports count as the weekend.
WEEKEND_DAYS = ("Friday", "Saturday", "Sunday")

# Start hour of each part of the day.
DAY_PARTS = {"NIGHT": 0, "PRE-JOB": 5, "MORNING": 9, "AFTERNOON": 13, "EVENING": 18}


def zero_pad(number: Column, width: int) -> Column:
    text = number.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def calendar_labels(ts: Column) -> dict[str, Column]:
    """Return year, month, day, hour and year-month as strings that sort chronologically."""
    year = zero_pad(F.year(ts), 4)
    month = zero_pad(F.month(ts), 2)
    return {
        "year_text": year,
        "month_text": month,
        "day_text": zero_pad(F.dayofmonth(ts), 2),
        "hour_text": zero_pad(F.hour(ts), 2),
        "year_month": F.concat(year, F.lit("-"), month),
    }


def weekday_number(day_name: Column) -> Column:
    """Map a day name to 1 (Monday) through 7 (Sunday), or null for any other spelling."""
    return encode_level(day_name, WEEKDAYS)


def week_part(day_name: Column, weekend_days: Sequence[str] = WEEKEND_DAYS) -> Column:
    return F.when(day_name.isin(*weekend_days), "Weekend").otherwise("Weekday")


def nearest_date(ts: Column) -> Column:
    """Round `ts` to the nearest date. Noon rounds up to the next day."""
    return F.date_add(ts.cast("date"), (F.hour(ts) >= 12).cast("int"))


def day_part(ts: Column, start_hours: Mapping[str, int] = DAY_PARTS) -> Column:
    """Return the latest part of the day that starts at or before the hour of `ts`."""
    hour = F.hour(ts)
    latest_first = sorted(start_hours, key=start_hours.get, reverse=True)
    return F.coalesce(
        *[F.when(hour >= start_hours[name], name) for name in latest_first]
    )


def day_decade(ts: Column) -> Column:
    """Return the ten-day bucket of the month: 0 for days 1 to 9, up to 3 for days 30 and 31."""
    return (F.dayofmonth(ts) / 10).cast("int")
