"""Calendar helpers: strict parsing, calendar parts, weeks and day shifts.

All helpers return ``Column`` expressions, so they stay inside whole-stage
code generation. Parsing is strict: a text that is not a real date in the
given layout becomes null instead of a guessed value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text layouts of the record feeds (Spark datetime patterns).
DATE_SLASH = "yyyy/MM/dd"
DATE_COMPACT = "yyyyMMdd"
TIME_MINUTES = "HH:mm"
TIME_SECONDS = "HH:mm:ss"
STAMP_COMPACT = "yyyyMMdd_HH:mm"
STAMP_SLASH = "yyyy/MM/dd_HH:mm"

# Shapes of the layouts; \z anchors at the very end, so a trailing line break fails.
_LAYOUT_REGEX = {
    DATE_SLASH: r"^\d{4}/\d{2}/\d{2}\z",
    DATE_COMPACT: r"^\d{8}\z",
    TIME_MINUTES: r"^([01]\d|2[0-3]):[0-5]\d\z",
    TIME_SECONDS: r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z",
    STAMP_COMPACT: r"^\d{8}_([01]\d|2[0-3]):[0-5]\d\z",
    STAMP_SLASH: r"^\d{4}/\d{2}/\d{2}_([01]\d|2[0-3]):[0-5]\d\z",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def layout_matches(text: str | Column, layout: str) -> Column:
    """True when ``text`` has exactly the shape of ``layout`` (digits, separators)."""
    return _col(text).rlike(_LAYOUT_REGEX[layout])


def parse_date(text: str | Column, layout: str = DATE_SLASH) -> Column:
    """Strictly parse a date; impossible dates such as 2018/02/30 give null.

    The text's shape is checked first, then the month and the day against the
    month's length, and only a real date is built, so the result does not
    depend on the session's datetime parser settings.
    """
    t = _col(text)
    if layout == DATE_SLASH:
        y, m, d = F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)
    elif layout == DATE_COMPACT:
        y, m, d = F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)
    else:
        return F.when(layout_matches(t, layout), F.try_to_date(t, layout))
    year, month, day = y.try_cast("int"), m.try_cast("int"), d.try_cast("int")
    month_ok = layout_matches(t, layout) & (year >= 1) & month.between(1, 12)
    first = F.when(month_ok, F.make_date(year, month, F.lit(1)))
    day_ok = day.between(1, F.dayofmonth(F.last_day(first)))
    return F.when(month_ok & day_ok, F.make_date(year, month, day))


def parse_stamp(text: str | Column, layout: str = STAMP_SLASH) -> Column:
    """Strictly parse a one-field timestamp into TIMESTAMP_NTZ."""
    t = _col(text)
    day = F.try_to_date(F.substring(t, 1, 8 if layout == STAMP_COMPACT else 10),
                        DATE_COMPACT if layout == STAMP_COMPACT else DATE_SLASH)
    clock = F.substring_index(t, "_", -1)
    return F.when(layout_matches(t, layout), at_time(day, clock))


def at_time(date: str | Column, time_text: str | Column) -> Column:
    """Zoneless timestamp from a DATE and an ``HH:mm`` or ``HH:mm:ss`` text."""
    d = _col(date)
    t = _col(time_text)
    seconds = F.when(F.length(t) >= 8, F.substring(t, 7, 2).try_cast("int")).otherwise(F.lit(0))
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.substring(t, 1, 2).try_cast("int"), F.substring(t, 4, 2).try_cast("int"), seconds,
    )


def parse_times(df: DataFrame, cols: str | list[str], layout: str) -> DataFrame:
    """Parse text columns in place: date layouts give DATE, one-field timestamp
    layouts give TIMESTAMP_NTZ and time layouts keep the text when it is a real
    clock time. Anything that does not match the layout becomes null.
    """
    names = [cols] if isinstance(cols, str) else list(cols)
    return df.withColumns({c: _parsed(c, layout) for c in names})


def _parsed(col: str, layout: str) -> Column:
    if layout in (DATE_SLASH, DATE_COMPACT):
        return parse_date(col, layout)
    if layout in (STAMP_SLASH, STAMP_COMPACT):
        return parse_stamp(col, layout)
    if layout in (TIME_MINUTES, TIME_SECONDS):
        return F.when(layout_matches(col, layout), F.col(col))
    raise ValueError(f"unknown layout {layout!r}")


def format_date(date: str | Column, layout: str = DATE_SLASH) -> Column:
    """Write a DATE or timestamp back in one of the feed layouts."""
    return F.date_format(_col(date), layout)


def hour_of(time_text: str | Column) -> Column:
    """Hour of an ``HH:mm`` text, as an integer."""
    return F.substring(_col(time_text), 1, 2).try_cast("int")


def calendar_parts(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Add year, month, date and hour columns derived from ``ts``."""
    c = F.col(ts)
    return df.withColumns({
        f"{prefix}year": F.year(c),
        f"{prefix}month": F.month(c),
        f"{prefix}date": F.to_date(c),
        f"{prefix}hour": F.hour(c),
    })


def week_start(date: str | Column, week_start: str = "monday") -> Column:
    """First day of the week holding ``date``; weeks start on Monday or Sunday."""
    d = _col(date)
    if week_start == "monday":
        return F.trunc(d, "week")
    if week_start == "sunday":
        return F.date_sub(d, F.dayofweek(d) - 1)
    raise ValueError("week_start must be 'monday' or 'sunday'")


def week_bucket(df: DataFrame, date: str, week_start_day: str = "monday",
                name: str = "week") -> DataFrame:
    """Tag each row with the start date of its week."""
    return df.withColumn(name, week_start(date, week_start_day))


def shift_dates(df: DataFrame, date: str, days: int, name: str | None = None) -> DataFrame:
    """Move a DATE column by whole calendar days (negative moves back)."""
    return df.withColumn(name or date, F.date_add(F.col(date), days))


def month_index(date: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1


def day_index(date: str | Column) -> Column:
    """Days since 1970-01-01: consecutive calendar days differ by exactly one."""
    return F.unix_date(_col(date).cast("date"))


def year_range(col: str | Column, first_year: int, last_year: int | None = None,
               timestamp: bool = False) -> Column:
    """``first_year <= year(col) <= last_year`` written as a range on the bare column.

    A range on the column itself reaches the parquet scan as a pushed filter,
    where ``year(col) = y`` would not.
    """
    last_year = first_year if last_year is None else last_year
    return period(col, _dt.date(first_year, 1, 1), _dt.date(last_year, 12, 31), timestamp)


def month_range(col: str | Column, year: int, first_month: int, last_month: int | None = None,
                timestamp: bool = False) -> Column:
    """All of the calendar months ``first_month..last_month`` of ``year``."""
    last_month = first_month if last_month is None else last_month
    end = _dt.date(year + (last_month == 12), last_month % 12 + 1, 1) - _dt.timedelta(days=1)
    return period(col, _dt.date(year, first_month, 1), end, timestamp)


def period(col: str | Column, start: _dt.date | str, end: _dt.date | str,
           timestamp: bool = False) -> Column:
    """Inclusive calendar period ``[start, end]`` as a pushable half-open range."""
    c = _col(col)
    start = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    after = end + _dt.timedelta(days=1)
    if timestamp:
        # Zoneless literals built from text: no time zone takes part in the bounds.
        lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{after.isoformat()} 00:00:00").cast("timestamp_ntz")
    else:
        lo, hi = F.lit(start), F.lit(after)
    return (c >= lo) & (c < hi)
