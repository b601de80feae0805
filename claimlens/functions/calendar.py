"""Calendar and fiscal attributes of a date (fiscal years end September 30)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column) -> dict[str, Column]:
    """The fifteen calendar and fiscal attributes of ``d``, in date-dimension order."""
    iso_weekday = F.weekday(d) + 1  # Monday = 1 .. Sunday = 7
    return {
        "year": F.year(d),
        "quarter_of_year": F.quarter(d),
        "quarter_label": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "month_of_year": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "month_name_short": F.date_format(d, "MMM"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "week_of_year": F.weekofyear(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "day_of_week_iso": iso_weekday,
        "day_name": F.date_format(d, "EEE"),
        "is_weekend": iso_weekday.isin(6, 7),
        "fiscal_year": fiscal_year(d),
        "fiscal_quarter": fiscal_quarter(d),
    }


def fiscal_year(d: Column) -> Column:
    """Calendar year, plus one from October."""
    return F.year(F.add_months(d, 3))


def fiscal_quarter(d: Column) -> Column:
    """October-December is 1 through July-September 4."""
    return F.quarter(F.add_months(d, 3))


def year_start(year: Column) -> Column:
    """January 1 of ``year``: the date a yearly fact row is filed under."""
    return F.make_date(year, F.lit(1), F.lit(1))


def ntz(moment) -> Column:
    """A timestamp-without-time-zone literal for a naive ``datetime``.

    Built from text, so it means the same wall-clock time whatever the session time zone.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
