"""Watermarks that tolerate producer clock skew and do not silently drop late records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.operators.joins import having, lacking
from tidemart.streaming.job import MicroBatch, Job
from tidemart.streaming.state import advance_high_water_mark


def clamp_event_millis(event_millis: Column) -> Column:
    """Clamp an event time between the Unix epoch and the record's `arrived` time, preserving nulls."""
    return F.when(
        event_millis.isNotNull(),
        F.greatest(F.least(event_millis, F.unix_millis("arrived")), F.lit(0)),
    )


def with_watermark(
    records: DataFrame, event_millis: Column, delay_seconds: int
) -> DataFrame:
    """Drop records without a timestamp and add `event_time` with a watermark delay of `delay_seconds`.

    Future timestamps are clamped to the arrival time, so a fast producer clock cannot make other records late.
    """
    timestamped = records.filter(event_millis.isNotNull()).withColumn(
        "event_time", F.timestamp_millis(clamp_event_millis(event_millis))
    )
    return timestamped.withWatermark("event_time", f"{delay_seconds} seconds")


class LateRecordFilter:
    """Separates on-time records from late records whose window the watermark has passed.

    Spark drops late records from an aggregation without identifying them. This filter therefore aggregates only the
    windows, and treats a record as on time if its window was updated in the same batch.
    """

    def __init__(self, event_millis: Column, window_seconds: int, delay_seconds: int):
        self._millis = event_millis
        self._window_seconds = window_seconds
        self._delay_seconds = delay_seconds

    def open_windows(self, records: DataFrame) -> DataFrame:
        """Return a stateful stream of the windows updated in each batch, with their maximum event time in `newest`."""
        watermarked = with_watermark(records, self._millis, self._delay_seconds)
        windows = watermarked.groupBy(
            F.window("event_time", f"{self._window_seconds} seconds")
        )
        max_event_times = windows.agg(
            F.unix_millis(F.max("event_time")).alias("newest")
        )
        return max_event_times.select(self._number(F.col("newest")), "newest")

    def split(
        self, records: DataFrame, open_windows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch into on-time and late records."""
        windowed = records.select("*", self._number(clamp_event_millis(self._millis)))
        on_time, late = (
            join_fn(windowed, open_windows, ["window_no"]).drop("window_no")
            for join_fn in (having, lacking)
        )
        return on_time, late

    def advance(self, batch: MicroBatch, open_windows: DataFrame) -> int | None:
        """Persist and return the watermark after this batch, in milliseconds."""
        candidate_watermarks = open_windows.select(
            (F.col("newest") - self._delay_seconds * 1000).alias("millis")
        )
        return advance_high_water_mark(
            batch.state("watermark"), candidate_watermarks, "millis"
        )[1]

    def _number(self, event_millis: Column) -> Column:
        return F.floor(event_millis / (self._window_seconds * 1000)).alias("window_no")


def is_open(job: Job, job_name: str, window_end_seconds: Column) -> Column:
    """Return an `is_open` column that is true until the job's watermark reaches the window end, in epoch seconds."""
    (watermark,) = job.state(job_name, "watermark").first()
    return F.coalesce(
        window_end_seconds > F.lit(watermark).cast("bigint") / 1000, F.lit(True)
    ).alias("is_open")
