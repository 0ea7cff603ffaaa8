"""Columns of the tables that the streaming jobs keep, and the folder under which they lie."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

FACT_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("celsius", T.DoubleType()),
    T.StructField("fahrenheit", T.DoubleType()),
    T.StructField("measured_at_ts", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("raw", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("rejected_at", T.TimestampType()),
    T.StructField("label", T.StringType()),
])
POPULATION_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("population_M", T.DoubleType()),
    T.StructField("updated_at_ts", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
ENRICHED_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("celsius", T.DoubleType()),
    T.StructField("fahrenheit", T.DoubleType()),
    T.StructField("population_M", T.DoubleType()),
    T.StructField("measured_at_ts", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("population_file", T.StringType()),
    T.StructField("population_line", T.IntegerType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("population_modified_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return root.rstrip("/")
