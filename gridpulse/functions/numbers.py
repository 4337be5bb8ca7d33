"""Number parsing, rounding and text forms of measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions.ids import trim_space

# A plain decimal number, optionally signed and with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text_to_double(text: Column) -> Column:
    """Text holding a decimal number (spaces around allowed) as a double.

    The text ``NaN`` gives NaN; anything else that is not a decimal number
    gives null.
    """
    t = trim_space(text)
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))
        .when(t == "NaN", F.lit(float("nan")))
    )


def is_finite(value: Column) -> Column:
    """True when a double is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def round_half_away(value: Column, digits: int) -> Column:
    """Round a double on its shortest decimal text, halves away from zero.

    2.675 gives 2.68 and -0.05 gives -0.1; NaN and null pass through.
    """
    return F.round(value, digits)


def float_as_decimal_double(value: Column) -> Column:
    """A 32-bit float as the double of its shortest decimal text.

    Float 361.89 is 361.8900146484375 when widened; this gives 361.89.
    """
    return value.cast("string").cast("double")


def shortest_text(value: Column) -> Column:
    """Shortest decimal text of a number without a trailing ``.0``.

    94.0 gives ``94``, 361.87 gives ``361.87``; null stays null.
    """
    return F.regexp_replace(value.cast("string"), r"\.0$", "")
