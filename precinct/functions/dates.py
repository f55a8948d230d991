"""Date and time parsing that yields null instead of failing on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column, fmt: str = "MM/dd/yyyy") -> Column:
    """Date from text in ``fmt``; null when the text does not parse."""
    return F.try_to_date(text, fmt)


def parse_timestamp_ntz(text: Column, fmt: str) -> Column:
    """Zone-less timestamp from text in ``fmt``; null when the whole text does not parse."""
    return F.when(
        F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt))
    )


def parse_mixed_timestamp(text: Column, formats: tuple[str, ...] = ("M/d/yyyy h:mm:ss a", "M/d/yyyy")) -> Column:
    """First format that parses wins; a date-only format gives midnight."""
    return F.coalesce(*[parse_timestamp_ntz(text, f) for f in formats])


def date_parts(date: Column, prefix: str) -> list[Column]:
    """``<prefix>_YEAR``, ``_MONTH``, ``_DAY`` of a date, null with it."""
    return [
        F.year(date).alias(f"{prefix}_YEAR"),
        F.month(date).alias(f"{prefix}_MONTH"),
        F.dayofmonth(date).alias(f"{prefix}_DAY"),
    ]


def iso_weekday(ts: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return F.weekday(ts) + 1


def quarter_of_month(month: Column) -> Column:
    """Calendar quarter of a month number, ``ceil(month / 3)``."""
    return F.ceil(month / F.lit(3))
