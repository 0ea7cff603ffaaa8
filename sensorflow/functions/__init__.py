"""Column functions: each takes and returns a ``Column`` and runs inside whole-stage codegen."""

from sensorflow.functions.names import normalize_name
from sensorflow.functions.numbers import FINITE_DECIMAL, parse_finite_number
from sensorflow.functions.times import (
    DEFAULT_TIME_PATTERN,
    DEFAULT_TIME_SHAPE,
    batch_id,
    parse_utc_timestamp,
    time_label,
    utc_date_text,
)
from sensorflow.functions.units import (
    celsius_to_fahrenheit,
    fahrenheit_to_celsius,
    fill_missing_units,
)

__all__ = [
    "normalize_name",
    "FINITE_DECIMAL",
    "parse_finite_number",
    "DEFAULT_TIME_PATTERN",
    "DEFAULT_TIME_SHAPE",
    "batch_id",
    "parse_utc_timestamp",
    "time_label",
    "utc_date_text",
    "celsius_to_fahrenheit",
    "fahrenheit_to_celsius",
    "fill_missing_units",
]
