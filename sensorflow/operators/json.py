"""Decoding and validation of population JSON lines.

Each line is parsed once into a ``variant`` in the JVM, which keeps the JSON
type of every field: a quoted number stays a string and so fails the number
check, and ``\\u`` escapes are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import normalize_name, parse_utc_timestamp
from sensorflow.functions.times import DEFAULT_TIME_PATTERN, DEFAULT_TIME_SHAPE

# Error codes, in priority order.
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _field_type(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant"))


def decode_population(
    lines: DataFrame,
    line_col: str = "line",
    time_pattern: str = DEFAULT_TIME_PATTERN,
    time_shape: str | None = DEFAULT_TIME_SHAPE,
) -> DataFrame:
    """Add ``error, city, country, population_M, time_text, updated_at_ts`` to each line.

    ``error`` is the first failure: ``malformed_json`` (empty, truncated or not an
    object), ``missing_field`` (city, country or updated_at_ts not a string, or
    population_M not a number; absent and null count as missing), then
    ``bad_timestamp``.  Field values are the JSON values as given, null when
    absent or of another type; all are null for malformed lines.  ``updated_at_ts``
    is filled only for valid lines.  Other keys are ignored.
    """
    keep = [c for c in lines.columns]
    # As the first of two elements, a line can't bring more than one value or any text behind it.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit(',"end"]')))
    alone = F.try_variant_get("_pair", "$[1]", "string") == "end"
    only = F.when(alone & F.try_variant_get("_pair", "$[2]", "variant").isNull(), F.try_variant_get("_pair", "$[0]", "variant"))
    # Generators keep each step evaluated once per row, also if a caller filters by the error.
    parsed = lines.select(*keep, F.explode(F.array(framed)).alias("_pair")).select(*keep, F.explode(F.array(only)).alias("_doc"))
    doc = F.col("_doc")
    is_object = F.schema_of_variant(doc).startswith("OBJECT")

    def text_field(name: str) -> Column:
        return F.when(
            is_object & (_field_type(doc, name) == "STRING"),
            F.try_variant_get(doc, f"$.{name}", "string"),
        )

    population = F.when(
        is_object & _field_type(doc, "population_M").rlike(_NUMBER_TYPES),
        F.try_variant_get(doc, "$.population_M", "double"),
    )
    fields = parsed.select(*keep, F.explode(F.array(F.struct(
        F.coalesce(is_object, F.lit(False)).alias("_is_object"),
        text_field("city").alias("city"),
        text_field("country").alias("country"),
        population.alias("population_M"),
        text_field("updated_at_ts").alias("time_text"),
    ))).alias("_fields")).select(*keep, "_fields.*")
    ts = parse_utc_timestamp(F.col("time_text"), time_pattern, time_shape)
    error = (
        F.when(~F.col("_is_object"), F.lit(MALFORMED_JSON))
        .when(
            F.col("city").isNull()
            | F.col("country").isNull()
            | F.col("population_M").isNull()
            | F.col("time_text").isNull(),
            F.lit(MISSING_FIELD),
        )
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
    )
    return fields.withColumn("error", error).select(
        *keep,
        "error",
        "city",
        "country",
        "population_M",
        "time_text",
        F.when(F.col("error").isNull(), ts).alias("updated_at_ts"),
    )


def clean_population(decoded: DataFrame) -> DataFrame:
    """Valid lines only, with city and country normalised (lower, then first upper; untrimmed)."""
    return decoded.filter(F.col("error").isNull()).withColumns(
        {"city": normalize_name(F.col("city")), "country": normalize_name(F.col("country"))}
    )
