"""Epoch-aligned tumbling windows over event time, labelled in the shop's time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.clock import COMPACT_DATE, format_date, format_date_time
from tidemart.operators.keyed import sum_by

WINDOW_SECONDS = 10
WINDOW_COLUMNS = ("stt", "edt", "cur_date")
# SQL expression that extracts the start date of a labelled window.
WINDOW_DAY = "try_cast(substring_index(stt, ' ', 1) AS date) AS dt"


def window_start(
    epoch_seconds: Column | str, window_seconds: int = WINDOW_SECONDS
) -> Column:
    """Round epoch seconds down to the start of their window, aliased as `window_start`."""
    return F.try_subtract(epoch_seconds, F.pmod(epoch_seconds, window_seconds)).alias(
        "window_start"
    )


def label_windows(
    df: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    date_pattern: str = COMPACT_DATE,
) -> DataFrame:
    """Replace `window_start` with the formatted window start (`stt`), end (`edt`) and date (`cur_date`).

    The date comes from event time rather than processing time, so a replay writes the same rows.
    """
    return df.select(
        format_date_time("window_start").alias("stt"),
        format_date_time(F.try_add("window_start", F.lit(window_seconds))).alias("edt"),
        format_date("window_start", date_pattern).alias("cur_date"),
        "*",
    ).drop("window_start")


def sum_by_window(
    df: DataFrame, keys: Sequence[str] = (), date_pattern: str = COMPACT_DATE
) -> DataFrame:
    """Group by `window_start` and `keys`, sum the remaining columns, and label the windows."""
    return label_windows(sum_by(df, ["window_start", *keys]), date_pattern=date_pattern)
