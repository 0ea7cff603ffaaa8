"""Enrichment joins: the country lookup and the per-micro-batch population join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import batch_id

# The city lookup is a dimension of at most a few thousand cities; it is
# broadcast only after its row count has been checked against this bound.
LOOKUP_BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when ``dim`` has at most ``max_rows`` rows, else ``dim`` unchanged.

    The count is one small job over the dimension.  Beyond the bound the join is
    left to the planner (a shuffled join, re-planned by AQE at run time).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def unique_lookup(lookup: DataFrame, key: str = "city", value: str = "country") -> DataFrame:
    """One row per key, so the lookup can never multiply readings (the smallest value wins)."""
    return lookup.groupBy(key).agg(F.min(value).alias(value))


def country_lookup(
    readings: DataFrame,
    lookup: DataFrame,
    max_broadcast_rows: int = LOOKUP_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``country`` by exact match of the normalised ``city``; null on a miss.

    Case and spaces matter, so a city with a stray space misses.  The lookup
    never adds or removes reading rows.
    """
    dim = bounded_broadcast(unique_lookup(lookup.select("city", "country")), max_broadcast_rows)
    return readings.join(dim, on="city", how="left")


def with_batch_id(df: DataFrame, landed_col: str = "modified_at", interval_seconds: int = 20,
                  out: str = "batch_id") -> DataFrame:
    """Add the micro-batch number of each row's landing time."""
    return df.withColumn(out, batch_id(F.col(landed_col), interval_seconds))


def population_join(facts: DataFrame, population: DataFrame, interval_seconds: int = 20) -> DataFrame:
    """Left-join facts with the population rows of the same city, second and micro-batch.

    ``facts`` needs ``city, measured_at_ts, modified_at``; ``population`` needs
    ``city, updated_at_ts, population_M, source_file, line_no, modified_at``.
    Both sides get ``batch_id`` from their file's landing time, and rows of
    different batches never match.  Repeated population lines repeat the fact;
    a fact without a match keeps one row with null population columns.

    The key (city, time, batch) spreads a hot city over many partitions, so a
    plain shuffled equi-join is used; neither side is bounded in size.
    """
    left = with_batch_id(facts, interval_seconds=interval_seconds)
    right = with_batch_id(population, interval_seconds=interval_seconds).select(
        F.col("city").alias("_p_city"),
        F.col("updated_at_ts").alias("_p_ts"),
        F.col("batch_id").alias("_p_batch"),
        F.col("source_file").alias("population_file"),
        F.col("line_no").alias("population_line"),
        F.col("modified_at").alias("population_modified_at"),
        "population_M",
    )
    cond = (
        (left["city"] == right["_p_city"])
        & (left["measured_at_ts"] == right["_p_ts"])
        & (left["batch_id"] == right["_p_batch"])
    )
    return left.join(right, cond, "left").drop("_p_city", "_p_ts", "_p_batch")


ENRICHED_OUTPUT = [
    "country", "city", "celsius", "fahrenheit", "population_M", "measured_at_ts",
    "source_file", "position", "population_file", "population_line",
]

# Arrival order of an enriched row: the reading file, the record, then the
# population line that matched it.
ARRIVAL_ORDER = [
    "modified_at", "source_file", "position",
    "population_modified_at", "population_file", "population_line",
]


def project_enriched(joined: DataFrame, keep_order: bool = True) -> DataFrame:
    """Flatten each joined pair into the enriched reading (the fact's date is dropped).

    ``country`` always comes from the lookup, never from the population feed.
    With ``keep_order`` the arrival-order columns and ``batch_id`` stay on the
    rows for the stateful operators downstream.
    """
    extra = [c for c in ("modified_at", "population_modified_at", "batch_id") if keep_order]
    return joined.select(*ENRICHED_OUTPUT, *extra)


def derive_join_key(facts: DataFrame, population: DataFrame, interval_seconds: int = 20) -> DataFrame:
    """The (city, time, batch) key of both join sides, tagged by side.

    Readings give ``id = position, ts = measured_at_ts``; population rows give
    ``id = line_no, ts = updated_at_ts``.
    """
    reading = facts.select(
        F.lit("reading").alias("side"), "source_file", F.col("position").alias("id"), "city",
        F.col("measured_at_ts").alias("ts"), batch_id(F.col("modified_at"), interval_seconds).alias("batch_id"),
    )
    pop = population.select(
        F.lit("population").alias("side"), "source_file", F.col("line_no").alias("id"), "city",
        F.col("updated_at_ts").alias("ts"), batch_id(F.col("modified_at"), interval_seconds).alias("batch_id"),
    )
    return reading.unionByName(pop)
