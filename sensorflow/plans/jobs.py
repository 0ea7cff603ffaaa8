"""Batch jobs over a folder of landed and stored tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet
tables ``reading_files``, ``population_lines``, ``city_countries``,
``stored_temperatures`` and ``stored_history``, and returns a DataFrame.  The
jobs read whole tables; nothing is sampled or capped unless the job is itself
a bounded preview.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions import (
    celsius_to_fahrenheit,
    fahrenheit_to_celsius,
    fill_missing_units,
    normalize_name,
    parse_finite_number,
    parse_utc_timestamp,
    time_label,
    utc_date_text,
)
from sensorflow.operators import batching, enrich, framing, history, latest, xml
from sensorflow.operators.json import decode_population
from sensorflow.plans import ingest, warehouse
from sensorflow.schemas import ENRICHED_COLUMNS, HISTORY_COLUMNS, PAIR_KEY
from sensorflow.sources.tables import (
    XML_FEEDS,
    feeds_of,
    landed_population_lines,
    landed_reading_files,
    read_table,
    skip_inflight_files,
    union_feeds,
)
from sensorflow.streaming import buckets, storage

FACT_COLUMNS = ingest.FACT_OUTPUT
LATEST_COLUMNS = [*ENRICHED_COLUMNS, "source_file", "position"]
HISTORY_OUTPUT = [*HISTORY_COLUMNS, *PAIR_KEY]
READING_ARRIVAL = ["modified_at", "source_file", "position"]


# Shared inputs ---------------------------------------------------------------

def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_reading_files(spark, tables_dir)


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_countries")


def _routed_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every framed record of every landed file, in-flight copies included, validated."""
    return ingest.route_files(_files(spark, tables_dir))


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.temperature_ingest(_files(spark, tables_dir), _lookup(spark, tables_dir)).rows


def _population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.population_ingest(landed_population_lines(spark, tables_dir)).rows


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.population_join(_facts(spark, tables_dir), _population(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.project_enriched(_joined(spark, tables_dir))


def _once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` computed once and stored as Parquet.

    The history plans read their input in several branches (chunk summaries,
    hand-offs and the row scan); without a cut each branch would re-read and
    re-decode every feed file.  The rows are written once to a new folder under
    the shared folder the session names in ``spark.checkpoint.dir`` (which
    survives lost executors) and read back, so each branch scans only the
    columns it needs.
    """
    spark = rows.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    path = f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.option("maxRecordsPerFile", storage.SORTED_FILE_ROWS).parquet(path)
    return spark.read.parquet(path)


def _enriched_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched readings, decoded and joined once."""
    return _once(_enriched(spark, tables_dir), "enriched")


def _arrival_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.arrival_history(
        _enriched_once(spark, tables_dir), enrich.ARRIVAL_ORDER, batch_col="batch_id"
    )


# Column functions ------------------------------------------------------------

def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalised city of every valid record."""
    valid = _routed_all(spark, tables_dir).filter(F.col("error").isNull())
    return valid.select("source_file", "position", F.col("city").alias("raw_city"),
                        normalize_name(F.col("city")).alias("city"))


def celsius_to_fahrenheit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fahrenheit derived from every stored Celsius value."""
    stored = read_table(spark, tables_dir, "stored_temperatures")
    return stored.select("source_file", "celsius",
                         celsius_to_fahrenheit(F.col("celsius")).alias("fahrenheit_from_celsius"))


def fahrenheit_to_celsius_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Celsius derived from every stored Fahrenheit value."""
    stored = read_table(spark, tables_dir, "stored_temperatures")
    return stored.select("source_file", "fahrenheit",
                         fahrenheit_to_celsius(F.col("fahrenheit")).alias("celsius_from_fahrenheit"))


def fill_missing_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both units of every valid record, the missing one derived."""
    valid = _routed_all(spark, tables_dir).filter(F.col("error").isNull())
    celsius, fahrenheit = fill_missing_units(F.col("celsius"), F.col("fahrenheit"))
    return valid.select("source_file", "position", celsius.alias("celsius"), fahrenheit.alias("fahrenheit"))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading time texts parsed as UTC, null where they do not fit the pattern."""
    extracted = xml.extract_xml(framing.split_records(_files(spark, tables_dir)))
    return extracted.filter(F.col("time_text").isNotNull()).select(
        "source_file", "position", "time_text",
        parse_utc_timestamp(F.col("time_text")).alias("measured_at_ts"),
    )


def derive_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table's date text of every ingested reading."""
    return _facts(spark, tables_dir).select(
        "source_file", "position", "measured_at_ts", utc_date_text(F.col("measured_at_ts")).alias("date")
    )


def parse_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value text of every record, parsed when it is a finite decimal."""
    extracted = xml.extract_xml(framing.split_records(_files(spark, tables_dir)))
    values = extracted.select("source_file", "position", F.posexplode("vals").alias("index", "v"))
    number = parse_finite_number(F.col("v.text"))
    return values.select("source_file", "position", "index", F.col("v.unit").alias("unit"),
                         F.col("v.text").alias("text"), number.alias("number"),
                         number.isNotNull().alias("ok"))


def reject_time_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's landing time as a reject label ``yyyyMMddHHmmss_SSS``."""
    return _files(spark, tables_dir).select("source_file", "modified_at",
                                            time_label(F.col("modified_at")).alias("label"))


# Sources ---------------------------------------------------------------------

def union_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three XML feeds read separately and merged, duplicates kept."""
    files = _files(spark, tables_dir)
    return union_feeds(feeds_of(files, XML_FEEDS)).select("source_file", "feed", "modified_at", "content")


def skip_inflight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished XML files only."""
    return skip_inflight_files(_files(spark, tables_dir)).select("source_file", "feed", "modified_at")


def triggered_batches(spark: SparkSession, tables_dir: str, interval_seconds: int = 20) -> DataFrame:
    """Micro-batch of every finished XML file by landing time."""
    files = skip_inflight_files(_files(spark, tables_dir))
    return batching.triggered_batches(files, interval_seconds).select("source_file", "modified_at", "batch_id")


def rate_limited_source(spark: SparkSession, tables_dir: str, cap: int = 2) -> DataFrame:
    """Batch of every file in a stream admitting ``cap`` new files per feed per trigger."""
    return batching.admission_batches(_files(spark, tables_dir), cap).select(
        "source_file", "feed", "modified_at", "content", "batch_id"
    )


def parquet_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table bound to its six fact columns."""
    return warehouse.typed_scan(spark, f"{tables_dir.rstrip('/')}/stored_temperatures.parquet")


# Framing and decoding --------------------------------------------------------

def split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per framed record of every landed file."""
    return framing.split_records(_files(spark, tables_dir)).select("source_file", "position", "record")


def xml_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, time text and unit-tagged value texts of every framed record."""
    extracted = xml.extract_xml(framing.split_records(_files(spark, tables_dir)))
    return extracted.select("source_file", "position", "well_formed", "city", "time_text", "vals")


def unit_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Celsius and Fahrenheit of every valid record, last value per unit winning."""
    valid = _routed_all(spark, tables_dir).filter(F.col("error").isNull())
    return valid.select("source_file", "position", "celsius", "fahrenheit")


def route_valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every framed record with its first failing error code and, if valid, its fields."""
    return _routed_all(spark, tables_dir).select(
        "source_file", "position", "error", "city", "measured_at_ts", "celsius", "fahrenheit"
    )


def json_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every population line decoded into its fields and an error code."""
    decoded = decode_population(landed_population_lines(spark, tables_dir))
    return decoded.select("source_file", "line_no", "error", "city", "country", "population_M",
                          "time_text", "updated_at_ts")


def skip_prefix_lines(spark: SparkSession, tables_dir: str, prefix: str = framing.DEFAULT_SKIP_PREFIX) -> DataFrame:
    """Every line of every file that does not start with the declaration prefix."""
    return framing.skip_prefix_lines(_files(spark, tables_dir), prefix).select("source_file", "line_no", "line")


def drop_empty_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's non-blank record fragments."""
    return framing.record_fragments(_files(spark, tables_dir)).select("source_file", "fragments")


def concat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's kept lines joined with single spaces."""
    return framing.concat_lines(_files(spark, tables_dir)).select("source_file", "text")


def collect_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's kept lines as an ordered list."""
    return framing.collect_lines(_files(spark, tables_dir)).select("source_file", "lines")


def lines_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's list of kept lines turned into its list of records."""
    return framing.lines_to_records(framing.collect_lines(_files(spark, tables_dir))).select(
        "source_file", "records"
    )


def watermarked_collect(spark: SparkSession, tables_dir: str, delay_seconds: int = 5) -> DataFrame:
    """Lines grouped by landing time, as emitted behind a watermark ``delay_seconds`` late.

    The watermark is the greatest landing time read minus the delay.
    """
    files = skip_inflight_files(_files(spark, tables_dir))
    lines = framing.skip_prefix_lines(files)
    newest = files.agg(F.max("modified_at")).first()[0]
    if newest is None:
        return lines.limit(0).select(F.col("modified_at").alias("group_ts"), F.array("line").alias("lines"))
    watermark = F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return batching.closed_groups(lines, "modified_at", watermark, ["source_file", "line_no"])


# Ingest and enrichment -------------------------------------------------------

def temperature_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fact rows of every valid record of every finished XML file."""
    return _facts(spark, tables_dir).select(*FACT_COLUMNS)


def population_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed population rows with normalised names, one per valid line."""
    return _population(spark, tables_dir).select(*ingest.POPULATION_OUTPUT)


def country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country of every valid record by its normalised city."""
    valid = _routed_all(spark, tables_dir).filter(F.col("error").isNull())
    named = valid.select("source_file", "position", normalize_name(F.col("city")).alias("city"))
    return enrich.country_lookup(named, _lookup(spark, tables_dir)).select(
        "source_file", "position", "city", "country"
    )


def population_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts left-joined with population rows of the same city, second and micro-batch."""
    return _joined(spark, tables_dir).select(
        "source_file", "position", "city", "measured_at_ts", "batch_id",
        "population_file", "population_line", "population_M",
    )


def project_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings: fact fields plus the matched population."""
    return _enriched(spark, tables_dir).select(*enrich.ENRICHED_OUTPUT)


def derive_join_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join key of both join sides."""
    return enrich.derive_join_key(_facts(spark, tables_dir), _population(spark, tables_dir))


# Latest per city -------------------------------------------------------------

def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest enriched reading per city, ties to the earlier arrival.

    A city's latest enriched reading comes from its latest fact, so the facts are reduced to one
    per city while they are decoded, and only these are joined and put in order.
    """
    facts = _facts(spark, tables_dir)
    newest = latest.latest_by_key(facts, facts.columns, READING_ARRIVAL)
    joined = enrich.population_join(newest, _population(spark, tables_dir))
    return latest.latest_by_key(enrich.project_enriched(joined), LATEST_COLUMNS, enrich.ARRIVAL_ORDER)


def latest_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top fact per city by time descending, then arrival."""
    return latest.latest_row_number(_facts(spark, tables_dir), FACT_COLUMNS, READING_ARRIVAL)


def latest_age_expiry(spark: SparkSession, tables_dir: str, as_of=None, ttl_ms: int = 60_000) -> DataFrame:
    """Latest reading per city, dropping cities idle for ``ttl_ms`` at ``as_of``.

    ``as_of`` defaults to the landing time of the newest file.
    """
    newest = latest_by_key(spark, tables_dir)
    if as_of is None:
        as_of = skip_inflight_files(_files(spark, tables_dir)).agg(F.max("modified_at")).first()[0]
    return latest.keep_fresh(newest, as_of, ttl_ms)


def warehouse_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the fact table after ingest."""
    return _facts(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))


# Type-2 history --------------------------------------------------------------

def scd2_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched reading as an open version."""
    return history.open_version(_enriched(spark, tables_dir)).select(*HISTORY_OUTPUT)


def scd2_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-order history of every enriched reading."""
    return _arrival_history(spark, tables_dir).select(*HISTORY_OUTPUT)


def scd2_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of readings older than a reading that arrived before them."""
    return _arrival_history(spark, tables_dir).filter(F.col("late")).select(*HISTORY_OUTPUT)


def scd2_closed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed versions of the arrival-order history."""
    return _arrival_history(spark, tables_dir).filter(~F.col("active_flag")).select(*HISTORY_OUTPUT)


def scd2_event_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-order history of every enriched reading."""
    return history.event_history(_enriched_once(spark, tables_dir), enrich.ARRIVAL_ORDER).select(*HISTORY_OUTPUT)


def scd2_changes_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch, only the versions that changed in it."""
    return history.changes_only(_arrival_history(spark, tables_dir)).select("batch_id", *HISTORY_OUTPUT)


def scd2_changeset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch, versions closed in it plus every city's open version."""
    rows = _enriched_once(spark, tables_dir)
    versions = history.arrival_history(rows, enrich.ARRIVAL_ORDER, batch_col="batch_id")
    return history.changeset(versions, batches=rows).select("batch_id", *HISTORY_OUTPUT)


def scd2_upsert_sink(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The stored history after merging the new readings' changes into the cities that have any.

    ``table`` is kept in buckets of cities, of which only those with new readings are written anew;
    it starts as ``stored_history``.  Without one, a new table is made in the shared folder.
    """
    table = table or f"{storage.warehouse(spark)}/history-{uuid.uuid4().hex}"
    stored = read_table(spark, tables_dir, "stored_history")
    buckets.create(stored, table, "city")
    buckets.merge(table, _enriched_once(spark, tables_dir), stored.schema, "city", history.STORED_ID,
                  lambda rows, new: history.merge_history(rows, new, enrich.ARRIVAL_ORDER))
    return buckets.read(spark, table, stored.schema).select(*history.STORED_HISTORY_OUTPUT)


# Stored tables ---------------------------------------------------------------

def warehouse_check(spark: SparkSession, tables_dir: str, preview: int = 20) -> DataFrame:
    """Row count of the stored fact table read under its fixed schema, after a preview."""
    return warehouse.check(spark, f"{tables_dir.rstrip('/')}/stored_temperatures.parquet", preview)


def stored_date_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table with its date recomputed from the reading time, published as a new version."""
    return storage.published(warehouse.repair_dates(read_table(spark, tables_dir, "stored_temperatures")), "stored_temperatures")


def latest_from_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading per city over stored and newly ingested facts."""
    return warehouse.latest_over_stored(read_table(spark, tables_dir, "stored_temperatures"),
                                        _facts(spark, tables_dir))


def history_from_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-order history per city over stored and newly ingested facts."""
    return warehouse.history_over_stored(read_table(spark, tables_dir, "stored_temperatures"),
                                         _once(_facts(spark, tables_dir), "facts"))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` facts by time, file and position (a bounded, ordered preview)."""
    facts = _facts(spark, tables_dir).select(*FACT_COLUMNS)
    return facts.orderBy("measured_at_ts", "source_file", "position").limit(n)
