"""Reporting periods ('Mon-YYYY' labels) and fiscal years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Period labels are English three-letter month abbreviations and a
# four-digit year, e.g. 'Nov-2026'.
PERIOD_FORMAT = "MMM-yyyy"
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Fiscal years start on 1 April and are named by the year they start in.
FISCAL_START_MONTH = 4


def month_label(date) -> Column:
    return F.date_format(col_of(date), PERIOD_FORMAT)


def stored_period(time_period) -> Column:
    """The stored period trimmed, or NULL when NULL or blank."""
    t = F.trim(col_of(time_period))
    return F.when(t != "", t)


def effective_period(time_period, entry_date) -> Column:
    """A stored, non-blank period beats the entry date's month."""
    return F.coalesce(stored_period(time_period), month_label(entry_date))


def filled_period(time_period, entry_date) -> Column:
    """The stored period kept exactly as stored when non-blank, else the
    entry date's month label."""
    tp = col_of(time_period)
    return F.when(stored_period(tp).isNotNull(), tp).otherwise(month_label(entry_date))


def period_month(label) -> Column:
    """First day of the month a label names; NULL when it names none."""
    lab = col_of(label)
    pattern = "^(" + "|".join(MONTHS) + r")-[0-9]{4}$"
    parsed = F.try_to_date(F.concat(F.lit("01-"), lab), "dd-MMM-yyyy")
    return F.when(lab.rlike(pattern), parsed)


def label_to_month(label: str) -> dt.date | None:
    """Driver-side parse of a period parameter, for pushable pre-filters."""
    try:
        mon, year = label.split("-")
        return dt.date(int(year), MONTHS.index(mon) + 1, 1)
    except (ValueError, AttributeError):
        return None


def next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def period_prefilter(label: str, time_period="time_period", entry_date="entry_date") -> Column:
    """A predicate implied by ``effective_period == label`` that Parquet can
    evaluate: the stored text contains the label, or the entry date lies in
    the labelled month.  Used ahead of the exact test to skip row groups."""
    cond = col_of(time_period).contains(label)
    first = label_to_month(label)
    if first is not None:
        in_month = (col_of(entry_date) >= F.lit(first)) & (col_of(entry_date) < F.lit(next_month(first)))
        cond = cond | in_month
    return cond


def months_left(date) -> Column:
    """Months from a date's month to December 9999, the last one that a date can name."""
    d = col_of(date)
    return (F.lit(9999) - F.year(d)) * 12 + F.lit(12) - F.month(d)


def fiscal_year(date) -> Column:
    """Calendar year of the date three months earlier."""
    return F.year(F.add_months(col_of(date), -(FISCAL_START_MONTH - 1)))


def fiscal_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, FISCAL_START_MONTH, 1), dt.date(year + 1, FISCAL_START_MONTH, 1)


def fiscal_year_of(day: dt.date) -> int:
    return day.year if day.month >= FISCAL_START_MONTH else day.year - 1
