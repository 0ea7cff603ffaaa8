"""Readers for landed feeds (tables or watched directories) and for stored tables."""

from sensorflow.sources.tables import (
    landed_population_lines,
    landed_reading_files,
    read_table,
    skip_inflight_files,
    union_feeds,
)
from sensorflow.sources.warehouse import read_fact_table

__all__ = [
    "landed_population_lines",
    "landed_reading_files",
    "read_table",
    "skip_inflight_files",
    "union_feeds",
    "read_fact_table",
]
