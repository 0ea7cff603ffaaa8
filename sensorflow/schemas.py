"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

FACT_COLUMNS = ["date", "country", "city", "celsius", "fahrenheit", "measured_at_ts"]

FACT_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("celsius", T.DoubleType()),
    T.StructField("fahrenheit", T.DoubleType()),
    T.StructField("measured_at_ts", T.TimestampType()),
])

ENRICHED_COLUMNS = ["country", "city", "celsius", "fahrenheit", "population_M", "measured_at_ts"]

HISTORY_COLUMNS = [
    "city", "measured_at_ts", "celsius", "fahrenheit", "population_M",
    "active_from", "active_to", "active_flag",
]

# Identity of an enriched row: the reading and the population line it matched.
PAIR_KEY = ["source_file", "position", "population_file", "population_line"]

# Declared schema of the population JSON lines.
POPULATION_JSON_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("population_M", T.DoubleType()),
    T.StructField("updated_at_ts", T.StringType()),
])

# Schema handed to from_xml for one <data> record.  Every leaf is read as text so
# that validation can tell an absent element from a malformed value.
XML_RECORD_SCHEMA = (
    "city array<string>, "
    "temperature array<struct<value: array<struct<_VALUE: string, _unit: string>>>>, "
    "measured_at_ts array<string>, "
    "_corrupt_record string"
)

LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])
