"""Date and time helpers for the shop's time zone.

Dates and formatted strings are derived from epoch values and a fixed UTC offset, so results are
independent of the session time zone. Out-of-range timestamps return null instead of failing a stream.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.columns import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
SHOP_UTC_OFFSET = 8 * HOUR

# The two date formats used in the metric tables.
COMPACT_DATE = "yyyyMMdd"
DASHED_DATE = "yyyy-MM-dd"

_DATE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def millis_to_seconds(millis: Column | str) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return F.floor(as_column(millis) / 1000)


def shop_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a date in the shop's time zone."""
    epoch_days = F.floor((as_column(seconds) + float(SHOP_UTC_OFFSET)) / DAY)
    return F.date_from_unix_date(epoch_days.try_cast("int"))


def shop_hour(seconds: Column | str) -> Column:
    """Convert epoch seconds to the hour of day (0 to 23) in the shop's time zone."""
    return F.pmod(
        F.floor((as_column(seconds) + float(SHOP_UTC_OFFSET)) / HOUR), 24
    ).cast("int")


def day_start(day: Column | str) -> Column:
    """Return the start of day in the shop's time zone for a date column, in epoch seconds."""
    return F.unix_date(day).cast("bigint") * DAY - SHOP_UTC_OFFSET


def midnight_epoch(day: date) -> int:
    """Return the start of day in the shop's time zone for a Python date, in epoch seconds."""
    return int(
        datetime.combine(
            day, time(), timezone(timedelta(seconds=SHOP_UTC_OFFSET))
        ).timestamp()
    )


def format_date_time(seconds: Column | str) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss` in the shop's time zone."""
    epoch = F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL {SHOP_UTC_OFFSET} SECONDS"
    )
    return F.try_add(epoch, F.try_multiply(F.expr("INTERVAL 1 SECOND"), seconds)).cast(
        "string"
    )


def format_date(seconds: Column | str, pattern: str = DASHED_DATE) -> Column:
    """Format epoch seconds as a shop-local date, using `DASHED_DATE` or `COMPACT_DATE`."""
    separator = {DASHED_DATE: "-", COMPACT_DATE: ""}[pattern]
    return F.replace(shop_day(seconds).cast("string"), F.lit("-"), F.lit(separator))


def parse_date_time(text: Column | str) -> Column:
    """Strictly parse a shop-local `yyyy-MM-dd HH:mm:ss` string to epoch seconds, or null if invalid."""
    text = as_column(text)
    hours, minutes, seconds = (
        text.substr(pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    day = text.substr(1, 10).try_cast("date")
    return F.when(
        text.rlike(_DATE_TIME_PATTERN),
        day_start(day) + hours * HOUR + minutes * MINUTE + seconds,
    )


def parse_date(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd` string to the shop-local start of day in epoch seconds, or null if invalid."""
    return parse_date_time(F.concat(text, F.lit(" 00:00:00")))
