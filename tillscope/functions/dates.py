"""Sale date and time parsing.

Sale dates arrive as text in the format of whichever system sent them.  The
shop's convention is day first, ``d/M/yyyy``: after optional leading blanks
the text must *begin* with one or two digits of day, one or two digits of
month and a four-digit year, separated by slashes, and those must form a real
calendar date.  Anything after the year (a time, trailing blanks) is ignored.
Everything else - ISO dates, two-digit years, placeholders - is no date.

All parsing uses built-in expressions (regular expressions and ``try_``
constructors), so it stays inside whole-stage code generation and never
raises on bad input, whatever the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading blanks, then a/b/yyyy with one or two digits for a and b.
DATE_PATTERN = r"^[ \t]*(\d{1,2})/(\d{1,2})/(\d{4})"

# The a/b/yyyy text itself, captured whole.
DATE_TEXT_PATTERN = r"^[ \t]*(\d{1,2}/\d{1,2}/\d{4})"

# Time of day, H:MM, HH:MM or HH:MM:SS with hour 0-23 and minute and second
# 0-59, capturing hour, minute and (for HH:MM:SS) second; the look-ahead admits a one-digit hour
# only without seconds.
TIME_CAPTURE = (
    r"^[ \t]*(?=\d{1,2}:\d{2}[ \t]*$|\d{2}:\d{2}:\d{2}[ \t]*$)"
    r"([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?[ \t]*$"
)

# Day-first and month-first readings of the captured a/b/yyyy text.  Spark's
# parser is strict, so text that is no real date (30/2/2019) gives null.
DAY_FIRST_FORMAT = "d/M/yyyy"
MONTH_FIRST_FORMAT = "M/d/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(text) -> Column:
    """The leading ``a/b/yyyy`` of sale date text, or empty text."""
    return F.regexp_extract(_col(text), DATE_TEXT_PATTERN, 1)


def day_first_date(text) -> Column:
    """Parse day-first sale date text (``5/1/2019`` is 5 January 2019)."""
    return F.try_to_date(date_text(text), DAY_FIRST_FORMAT)


def month_first_date(text) -> Column:
    """Parse month-first sale date text (``1/27/2019`` is 27 January 2019)."""
    return F.try_to_date(date_text(text), MONTH_FIRST_FORMAT)


def date_fields(text) -> tuple[Column, Column, Column]:
    """The three numbers (a, b, year) of ``a/b/yyyy`` text, or nulls."""
    t = _col(text)
    return tuple(F.regexp_extract(t, DATE_PATTERN, i).try_cast("int") for i in (1, 2, 3))


def weekday_name(date) -> Column:
    """English three-letter weekday, ``Mon`` to ``Sun``; null for null."""
    return F.date_format(_col(date), "E")


def year_month(date) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def time_parts(text) -> tuple[Column, Column, Column]:
    """Hour, minute and second of time-of-day text; all null when unreadable.

    The text must be ``H:MM``, ``HH:MM`` or ``HH:MM:SS`` (blanks around are
    allowed) with hour 0-23 and minute and second 0-59.  One pattern checks
    the shape and the ranges and captures the three numbers, so each part
    is a single pattern match and the parts can be combined without
    repeating a validity test inside every one of them.
    """
    t = _col(text)
    group = lambda i: F.nullif(F.regexp_extract(t, TIME_CAPTURE, i), F.lit(""))
    minute = group(2).try_cast("int")
    second = F.when(minute.isNotNull(), F.coalesce(group(3).try_cast("int"), F.lit(0)))
    return group(1).try_cast("int"), minute, second


def hour_of_day(text) -> Column:
    """Hour (0-23) of time-of-day text, or null when unreadable."""
    return time_parts(text)[0]


def sale_timestamp(date, time_text, midnight_default: bool) -> Column:
    """The sale instant in UTC from a parsed date and time-of-day text.

    Built as seconds since the epoch, so no session time zone is involved.
    With ``midnight_default`` a missing or unreadable time counts as 00:00;
    otherwise such rows get null.
    """
    h, m, s = time_parts(time_text)
    seconds_into_day = h * 3600 + m * 60 + s
    if midnight_default:
        seconds_into_day = F.coalesce(seconds_into_day, F.lit(0))
    epoch_seconds = F.unix_date(_col(date)).cast("bigint") * 86400 + seconds_into_day
    return F.timestamp_seconds(epoch_seconds)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date for year, month and day, or null when it is not a real date."""
    return F.try_to_date(F.concat_ws("-", year, month, day), "y-M-d")
