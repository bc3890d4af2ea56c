"""Parse and format the lake's dates and times. Timestamps have no time zone and represent UTC.

`date_format` and `date_trunc` are deliberately avoided: they convert through the session time zone,
which shifts wall-clock times that fall in a daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.casts import is_full_match

_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_PUBLISH_TIME = rf"(?!0000)\d{{4}}-\d\d-\d\dT{_TIME_OF_DAY}(?:\.\d{{1,6}})?Z"

# Length of the ISO date prefix that identifies each period.
_PERIOD_LENGTHS = {"month": 7, "day": 10}


def parse_trending_date(text: Column) -> Column:
    """Parse a yy.dd.MM trending date ('24.05.01' is 5 January 2024), or return null if invalid."""
    year, day, month = (F.substring(text, start, 2) for start in (1, 4, 7))
    iso_date = F.concat(F.lit("20"), year, F.lit("-"), month, F.lit("-"), day)
    return F.when(is_full_match(text, r"\d\d\.\d\d\.\d\d"), iso_date.try_cast("date"))


def format_trending_date(timestamp: Column) -> Column:
    """Format a date or timestamp as yy.dd.MM."""
    return F.format_string(
        "%02d.%02d.%02d", F.year(timestamp) % 100, F.day(timestamp), F.month(timestamp)
    )


def parse_publish_time(text: Column) -> Column:
    """Read '2024-01-05T06:07:08Z', with up to six digits of fraction. Null in any other form."""
    return F.when(is_full_match(text, _PUBLISH_TIME), text.try_cast("timestamp_ntz"))


def format_run_stamp(timestamp: Column) -> Column:
    """Format a timestamp as yyMMddHHmmss."""
    extractors = (F.month, F.day, F.hour, F.minute, F.second)
    return F.format_string(
        "%02d" * 6,
        F.year(timestamp) % 100,
        *(extract(timestamp) for extract in extractors),
    )


def parse_run_stamp(text: Column) -> Column:
    """Parse yyMMddHHmmss as a timestamp in the years 2000 to 2099, or return null if invalid."""
    iso_time = F.regexp_replace(text, r"(\d\d)" * 6, "20$1-$2-$3 $4:$5:$6")
    return F.when(is_full_match(text, r"\d{12}"), iso_time.try_cast("timestamp_ntz"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    extractors = (F.year, F.month, F.day, F.hour)
    return F.make_timestamp_ntz(
        *(extract(timestamp) for extract in extractors), F.lit(0), F.lit(0)
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def format_period(timestamp: Column, period: str) -> Column:
    """Format a date or timestamp as a 'month' (yyyy-MM) or 'day' (yyyy-MM-dd) partition value."""
    if period not in _PERIOD_LENGTHS:
        raise ValueError(
            f"Unknown period {period!r}; choose from {', '.join(_PERIOD_LENGTHS)}"
        )
    return F.substring(
        timestamp.cast("date").cast("string"), 1, _PERIOD_LENGTHS[period]
    )
