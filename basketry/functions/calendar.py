"""Calendar fields and text-date parsing, free of time-zone shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text dates as exported by the shop system.
EXPORT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Parts of the day, one per four hours starting at midnight.
DAY_PARTS = ["Late Night", "Early Morning", "Morning", "Noon", "Evening", "Night"]

# Display order of the parts of the day in reports: morning first, night last.
DAY_PART_ORDER = ["Early Morning", "Morning", "Noon", "Evening", "Night", "Late Night"]

# Output column of each part of the day in the one-row report.
DAY_PART_COLUMNS = {
    "Late Night": "late_night", "Early Morning": "early_morning", "Morning": "morning",
    "Noon": "noon", "Evening": "evening", "Night": "night",
}


def parse_export_timestamp(col: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; anything else becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(EXPORT_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def day_part(ts: Column | str) -> Column:
    """Label of the four-hour part of the day of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.element_at(F.array(*[F.lit(p) for p in DAY_PARTS]), (F.hour(t) / 4).cast("int") + 1)


def day_part_position(label: Column | str) -> Column:
    """1-based report position of a day-part label."""
    c = F.col(label) if isinstance(label, str) else label
    return F.array_position(F.array(*[F.lit(p) for p in DAY_PART_ORDER]), c).cast("int")


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Year, English month and weekday abbreviations, yyyyMM text and month number."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "purchase_year": F.year(t),
        "purchase_month": F.date_format(t, "MMM"),
        "purchase_yearmonth": F.date_format(t, "yyyyMM"),
        "purchase_dayofweek": F.date_format(t, "E"),
        "month_num": F.month(t),
    }


def iso_weekday(ts: Column | str) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.weekday(t) + 1).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))
