"""Column expressions for normalizing values and parsing numbers from strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabscout.settings import TOLERANCE

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
IQR_MULTIPLIER = 1.5


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def finite(number: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null and normalizing -0.0 to 0.0."""
    number = (named(number) if isinstance(number, str) else number).cast("double")
    return F.when(F.abs(number) < math.inf, number + 0.0)


def zero_if_null(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. A cast alone would also accept '1d'."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or return null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_boolean_as_number(text: Column) -> Column:
    """Map 'true' to 1 and 'false' to 0 (case-insensitive), and anything else to null."""
    return F.when(text.rlike(r"(?i)\Atrue\z"), 1.0).when(
        text.rlike(r"(?i)\Afalse\z"), 0.0
    )


def snap_to_zero(number: Column) -> Column:
    return F.when(F.abs(number) <= TOLERANCE, 0.0).otherwise(number)


def within_iqr_bounds(value: Column, q1: Column | float, q3: Column | float) -> Column:
    """Check whether the value is within [q1 - 1.5 * IQR, q3 + 1.5 * IQR]. Return null for a null value."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return value.between(q1 - margin - TOLERANCE, q3 + margin + TOLERANCE)
