"""Calendar keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(month: Column, year: Column) -> Column:
    """Unpadded ``month/year`` label such as ``3/2024``; NULL if either part is NULL."""
    return F.concat(month.cast("string"), F.lit("/"), year.cast("string"))


def year_month_text(year: Column, month: Column) -> Column:
    """``yyyy-MM`` text of a calendar month."""
    return F.format_string("%04d-%02d", year, month)


def run_label(ts: Column) -> Column:
    """Run label ``yyyy-MM-dd-HH-mm-ss`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd-HH-mm-ss")


def run_label_time(label: Column) -> Column:
    """The timestamp a run label spells, NULL when it does not parse."""
    return F.try_to_timestamp(label, F.lit("yyyy-MM-dd-HH-mm-ss")).cast("timestamp_ntz")
