"""Helpers for referencing, aliasing and renaming columns."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(col_or_name: Column | str) -> Column:
    """Return a Column, given either a Column or a column name."""
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def columns_to_snake_case(df: DataFrame) -> DataFrame:
    """Rename columns to snake_case (`curDate` to `cur_date`), the naming convention of the analytics store."""
    return df.toDF(
        *[re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower() for name in df.columns]
    )


def columns_to_camel_case(df: DataFrame) -> DataFrame:
    """Rename columns to camelCase (`sink_table` to `sinkTable`) for consumers that expect it."""
    return df.toDF(
        *[re.sub(r"_(.)", lambda match: match[1].upper(), name) for name in df.columns]
    )
