"""Ingest plans: landed XML files to facts and rejects; landed JSON lines to population rows.

Both plans are stateless chains of narrow transformations plus one broadcast
lookup, so the same plan serves a batch backfill and each micro-batch of a
stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import fill_missing_units, normalize_name, time_label, utc_date_text
from sensorflow.operators.enrich import country_lookup
from sensorflow.operators.framing import split_records
from sensorflow.operators.json import clean_population, decode_population
from sensorflow.operators.xml import extract_xml, route_valid_records
from sensorflow.sources.tables import skip_inflight_files

FACT_OUTPUT = [
    "date", "country", "city", "celsius", "fahrenheit", "measured_at_ts", "source_file", "position",
]
REJECT_OUTPUT = ["raw", "error", "source_file", "position", "rejected_at", "label"]
POPULATION_OUTPUT = ["city", "country", "population_M", "updated_at_ts", "source_file", "line_no"]
POPULATION_REJECT_OUTPUT = ["raw", "error", "source_file", "line_no", "rejected_at", "label"]


@dataclass(frozen=True)
class Ingested:
    """Outputs of one ingest: routed records, clean rows and rejects."""

    routed: DataFrame
    rows: DataFrame
    rejects: DataFrame


def route_files(files: DataFrame) -> DataFrame:
    """Frame, decode and validate every record of the given landed files.

    ``files`` has ``source_file, modified_at, content`` (other columns pass
    through).  In-flight copies are framed too; callers filter them first when
    they should be skipped.
    """
    return route_valid_records(extract_xml(split_records(files)))


def clean_readings(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid routed records to fact rows: normalised city, country, both units and date."""
    named = valid.withColumn("raw_city", F.col("city")).withColumn("city", normalize_name(F.col("city")))
    celsius, fahrenheit = fill_missing_units(F.col("celsius"), F.col("fahrenheit"))
    with_country = country_lookup(named, lookup)
    return with_country.select(
        utc_date_text(F.col("measured_at_ts")).alias("date"),
        "country",
        "city",
        celsius.alias("celsius"),
        fahrenheit.alias("fahrenheit"),
        "measured_at_ts",
        "source_file",
        "position",
        "modified_at",
    )


def reject_rows(routed: DataFrame, rejected_at=None) -> DataFrame:
    """Rejected records as dead-letter rows labelled with their rejection time."""
    at = F.current_timestamp() if rejected_at is None else rejected_at
    return routed.filter(F.col("error").isNotNull()).select(
        F.col("record").alias("raw"), "error", "source_file", "position",
        at.alias("rejected_at"), time_label(at).alias("label"),
    )


def temperature_ingest(files: DataFrame, lookup: DataFrame, rejected_at=None, keep: bool = False) -> Ingested:
    """Landed XML files to clean fact rows and rejects.

    In-flight files are skipped.  Each valid record gives one fact row (repeated
    records and resent files keep their own rows); each invalid one gives one
    reject with its error code.  ``rows`` keeps ``modified_at`` for arrival order.
    With ``keep`` the decoded records are persisted, for callers that use several of the outputs;
    such a caller unpersists ``routed``.
    """
    routed = route_files(skip_inflight_files(files))
    if keep:
        routed = routed.persist()
    rows = clean_readings(routed.filter(F.col("error").isNull()), lookup)
    return Ingested(routed=routed, rows=rows, rejects=reject_rows(routed, rejected_at))


def population_ingest(lines: DataFrame, rejected_at=None, keep: bool = False) -> Ingested:
    """Landed population lines to typed rows with normalised city and country, plus rejects.

    ``lines`` has ``source_file, line_no, modified_at, line``; ``keep`` as in ``temperature_ingest``.
    """
    decoded = decode_population(lines)
    if keep:
        decoded = decoded.persist()
    rows = clean_population(decoded).select(*POPULATION_OUTPUT, "modified_at")
    at = F.current_timestamp() if rejected_at is None else rejected_at
    rejects = decoded.filter(F.col("error").isNotNull()).select(
        F.col("line").alias("raw"), "error", "source_file", "line_no",
        at.alias("rejected_at"), time_label(at).alias("label"),
    )
    return Ingested(routed=decoded, rows=rows, rejects=rejects)
