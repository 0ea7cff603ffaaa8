"""Temperature unit conversion.  Only derived values are rounded (half-up, 2 places)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """``celsius * 1.8 + 32`` rounded half-up to 2 decimals; null stays null."""
    return F.round(celsius * F.lit(1.8) + F.lit(32.0), 2)


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """``(fahrenheit - 32) / 1.8`` rounded half-up to 2 decimals; null stays null."""
    return F.round((fahrenheit - F.lit(32.0)) / F.lit(1.8), 2)


def fill_missing_units(celsius: Column, fahrenheit: Column) -> tuple[Column, Column]:
    """Derive whichever unit is missing from the other.

    Two supplied values pass through untouched even when they disagree, and two
    missing values stay null.
    """
    return (
        F.coalesce(celsius, fahrenheit_to_celsius(fahrenheit)),
        F.coalesce(fahrenheit, celsius_to_fahrenheit(celsius)),
    )
