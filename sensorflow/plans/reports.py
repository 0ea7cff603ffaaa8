"""Daily summaries and audits over the landed feeds and the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions import batch_id, utc_date_text
from sensorflow.plans import ingest
from sensorflow.schemas import FACT_COLUMNS
from sensorflow.sources.tables import is_finished_xml, landed_population_lines, landed_reading_files, read_table, skip_inflight_files
from sensorflow.streaming import storage

POPULATION_ARRIVAL = ["modified_at", "source_file", "line_no"]
READING = ["country", "city", "measured_at_ts", "celsius", "fahrenheit"]


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.temperature_ingest(landed_reading_files(spark, tables_dir), read_table(spark, tables_dir, "city_countries")).rows


def city_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per country, city and day with minimum, mean and maximum in both units; replayed copies count once."""
    rows = read_table(spark, tables_dir, "stored_temperatures").distinct().withColumn("date", utc_date_text(F.col("measured_at_ts")))
    stats = [f(unit).alias(f"{name}_{unit}") for unit in ("celsius", "fahrenheit")
             for name, f in (("min", F.min), ("mean", lambda u: F.round(F.avg(u), 6)), ("max", F.max))]
    return rows.groupBy("country", "city", "date").agg(F.count("*").alias("readings"), *stats)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per feed, landing day and error, beside all records of that feed and day."""
    xml = ingest.route_files(skip_inflight_files(landed_reading_files(spark, tables_dir))).select("feed", "modified_at", "error")
    lines = ingest.population_ingest(landed_population_lines(spark, tables_dir)).routed.select(F.lit("city-country").alias("feed"), "modified_at", "error")
    counts = xml.union(lines).groupBy("feed", utc_date_text(F.col("modified_at")).alias("date"), "error").agg(F.count("*").alias("rejected"))
    return counts.withColumn("records", F.sum("rejected").over(Window.partitionBy("feed", "date"))).where("error is not null")


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each landed XML file: its records, whether a copy was finished, and what it repeats."""
    files = landed_reading_files(spark, tables_dir)
    counts = ingest.route_files(skip_inflight_files(files)).groupBy("source_file").agg(F.count("*").alias("records"), F.count_if(F.col("error").isNull()).alias("valid"))
    marked = files.select("source_file", "feed", "modified_at", is_finished_xml(F.col("source_file")).alias("_whole"), F.sha2("content", 256).alias("_content"))
    whole = marked.where("_whole")
    first = whole.groupBy("_content").agg(F.min(F.struct("modified_at", "source_file"))["source_file"].alias("_first"))
    marked = marked.withColumn("_target", F.when(~F.col("_whole"), F.regexp_replace("source_file", r"(\._COPYING_|\.tmp)\z", "")))
    rows = (marked.join(counts, "source_file", "left").join(first, "_content", "left")
            .join(whole.select(F.col("source_file").alias("_target"), F.lit(True).alias("_landed")), "_target", "left"))
    number = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    return rows.select("source_file", "feed", "modified_at", number(F.col("records")).alias("records"), number(F.col("valid")).alias("valid"),
                       number(F.col("records") - F.col("valid")).alias("rejected"), F.when(~F.col("_whole"), F.coalesce("_landed", F.lit(False))).alias("finished"),
                       F.when(F.col("_whole") & (F.col("_first") != F.col("source_file")), F.col("_first")).alias("repeat_of"))


def country_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per country and day, its cities weighted by the population last stated for that day or before."""
    readings = _facts(spark, tables_dir).where("country is not null and celsius is not null")
    means = readings.groupBy("country", "city", "date").agg(F.avg("celsius").alias("mean"))
    people = ingest.population_ingest(landed_population_lines(spark, tables_dir)).rows
    stated = people.groupBy("city", utc_date_text(F.col("updated_at_ts")).alias("date")).agg(
        F.max_by("population_M", F.struct("updated_at_ts", *POPULATION_ARRIVAL)).alias("stated"))
    last = F.last("stated", ignorenulls=True).over(Window.partitionBy("city").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = means.join(stated, ["city", "date"], "full").withColumn("weight", last).where("country is not null")
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    return days.groupBy("country", "date").agg(
        F.count("*").alias("cities"), F.count(weight).alias("weighted_cities"), F.sum(weight).alias("population_M"),
        F.round(F.sum(weight * F.col("mean")) / F.sum(weight), 6).alias("mean_celsius"))


def warehouse_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table made anew from stored and landed readings, each once, and published as a new version.

    A reading that came several times keeps its first arrival, stored ones before new ones.  The
    table is parted by day; small days are gathered in one file and large ones split.
    """
    stored = read_table(spark, tables_dir, "stored_temperatures").select(*READING, "batch_id", "source_file", "position", F.struct(
        F.lit(0).alias("new"), "batch_id", F.lit(None).cast("timestamp").alias("at"), "source_file", "position").alias("arrival"))
    new = _facts(spark, tables_dir).withColumn("batch_id", batch_id(F.col("modified_at"))).select(*READING, "batch_id", "source_file", "position", F.struct(
        F.lit(1).alias("new"), F.lit(0).cast("bigint").alias("batch_id"), F.col("modified_at").alias("at"), "source_file", "position").alias("arrival"))
    rows = stored.union(new).groupBy(*READING).agg(F.min_by(F.struct("batch_id", "source_file", "position"), "arrival").alias("first"), F.count("*").alias("copies"))
    rows = rows.select(utc_date_text(F.col("measured_at_ts")).alias("date"), *[c for c in FACT_COLUMNS if c != "date"], "first.*", "copies")
    return storage.published(rows.hint("rebalance", "date"), "fact_table", partition_by="date")
