"""Column expressions for missing values, whitespace trimming and numeric parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.schema import UNKNOWN_TOKEN

# Every character with the Unicode White_Space property. Spark's plain trim removes only U+0020.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Stricter than Spark's casts, which also accept surrounding whitespace and forms such as "1d" or "0x1p3".
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def nan_to_null(number: Column | str) -> Column:
    """Normalize NaN to null. Spark would otherwise sort NaN above every number."""
    return F.nanvl(number, F.lit(None))


def finite_or_null(number: Column | str) -> Column:
    return F.when(F.abs(number) < math.inf, as_column(number))


def finite_or_zero(number: Column | str) -> Column:
    return F.coalesce(finite_or_null(number), F.lit(0.0))


def null_to_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN_TOKEN))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(text: Column | str, *, blank_as_missing: bool = False) -> Column:
    """Trim text and fill nulls with ``UNKNOWN_TOKEN``. With ``blank_as_missing``, blank strings are filled too."""
    stripped = strip(text)
    return null_to_unknown(
        F.nullif(stripped, F.lit("")) if blank_as_missing else stripped
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse the entire string as an integer of ``data_type``, returning null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse the entire string as a double, returning null if invalid or not finite."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
