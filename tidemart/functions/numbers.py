"""Parsing and arithmetic for numeric strings. Strings that do not match the expected format parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.columns import as_column

MONEY_TYPE = "decimal(18,2)"

_AMOUNT_PATTERN = r"\A-?\d+(\.\d{1,2})?\z"
_QUANTITY_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


def amount(text: Column | str) -> Column:
    """Parse a monetary amount with up to two decimal places, such as `12.50` or `-3`."""
    text = as_column(text)
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))


def quantity(text: Column | str) -> Column:
    """Parse an integer string as a bigint."""
    text = as_column(text)
    return F.when(text.rlike(_QUANTITY_PATTERN), text.try_cast("bigint"))


def amount_or_zero(text: Column | str) -> Column:
    """Like `amount`, but return 0 for null or invalid input."""
    return F.coalesce(amount(text), F.lit(0))


def gross_amount(price: Column | str, units: Column | str) -> Column:
    """Multiply price by units, both given as strings. Return 0 if either is invalid."""
    return F.coalesce((amount(price) * quantity(units)).try_cast(MONEY_TYPE), F.lit(0))


def total(values: Column | str) -> Column:
    """Sum a group, returning 0 if all values are null. Overflow returns null instead of failing a stream."""
    return F.when(F.count(values) > 0, F.try_sum(values)).otherwise(0)


def sum_money(amounts: Column | str) -> Column:
    """Sum a group as `MONEY_TYPE`, returning 0 if all values are null."""
    return total(amounts).try_cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def compare_decimals(left: Column, right: Column) -> Column:
    """Return -1, 0 or 1 if `left` is less than, equal to or greater than `right`; null unless both are plain decimals.

    The strings are compared digit by digit, so the result is exact even beyond the precision of any numeric type.
    """
    (left_sign, left_magnitude), (right_sign, right_magnitude) = _sign_and_magnitude(
        left
    ), _sign_and_magnitude(right)
    comparison = (
        F.when(left_sign != right_sign, F.signum(left_sign - right_sign).cast("int"))
        .when(left_magnitude > right_magnitude, left_sign)
        .when(left_magnitude < right_magnitude, -left_sign)
        .otherwise(0)
    )
    return F.when(
        left.rlike(_DECIMAL_PATTERN) & right.rlike(_DECIMAL_PATTERN), comparison
    )


def _sign_and_magnitude(text: Column) -> tuple[Column, Column]:
    """Return the sign of a decimal string and a sort key for its magnitude."""
    int_part = F.regexp_extract(text, r"\A-?0*(\d*)", 1)
    frac_part = F.regexp_extract(text, r"\.(\d*[1-9])", 1)
    sign = F.when(~text.rlike("[1-9]"), 0).when(text.startswith("-"), -1).otherwise(1)
    return sign, F.struct(
        F.length(int_part).alias("digits"),
        int_part.alias("whole"),
        frac_part.alias("fraction"),
    )
