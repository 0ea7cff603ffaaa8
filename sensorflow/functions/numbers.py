"""Strict decimal parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent, nothing else.
FINITE_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_finite_number(text: Column) -> Column:
    """The text as a double when it is a finite decimal, else null.

    ``NaN``, ``Infinity``, ``1,5``, ``26.5asd``, ``-``, empty text and words are
    all null, and so is an exponent that overflows a double.
    """
    value = F.when(text.rlike(FINITE_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
