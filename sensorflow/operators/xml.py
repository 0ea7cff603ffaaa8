"""Decoding and validation of framed ``<data>`` records.

Parsing runs in the JVM with ``from_xml``; every leaf is read as text so that
validation can tell an absent element from a bad value.  ``from_xml`` accepts
text after the root element, so a record must also start with a ``data`` tag,
end with ``</data>`` and close ``data`` exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import parse_finite_number, parse_utc_timestamp
from sensorflow.functions.times import DEFAULT_TIME_PATTERN, DEFAULT_TIME_SHAPE
from sensorflow.schemas import XML_RECORD_SCHEMA

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# Error codes, in priority order: the first that applies wins.
MALFORMED_XML = "malformed_xml"
MISSING_CITY = "missing_city"
BAD_TIMESTAMP = "bad_timestamp"
BAD_NUMBER = "bad_number"


# Tags that from_xml would take for known ones, as it ignores case.
_KNOWN = "data|city|temperature|value|measured_at_ts"
_OTHER_CASE = rf"(</?)(?!(?:{_KNOWN})[\s/>])(?i:{_KNOWN})(?=[\s/>])"


def _exact_names(record: Column) -> Column:
    """The record with known tags in another case renamed, so that they aren't read as known ones."""
    return F.when(record.rlike(_OTHER_CASE), F.regexp_replace(record, _OTHER_CASE, "$1other")).otherwise(record)


def _single_data_element(record: Column) -> Column:
    """One element named data and no text around it; comments may hold anything."""
    bare = F.when(F.contains(record, F.lit("<!--")), F.regexp_replace(record, r"(?s)<!--.*?-->", "")).otherwise(record)
    whole = bare.rlike(r"^\s*<data[\s>]") & bare.rlike(r"</data\s*>\s*\z") & (F.size(F.split(bare, r"</data\s*>", -1)) == 2)
    return whole | bare.rlike(r"^\s*<data(\s[^<>]*)?/>\s*\z")


def extract_xml(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``well_formed, city, time_text, vals`` to each framed record.

    ``well_formed``: the record, ignoring surrounding white space, is exactly one
    well-formed element named ``data``.  ``city`` and ``time_text`` are the texts
    of the first direct ``city`` and ``measured_at_ts`` children (untrimmed, ''
    when empty, null when absent).  ``vals`` lists every ``value`` of every direct
    ``temperature`` child in document order as ``struct(unit, text)``.  All three
    are null for records that are not well formed.
    """
    rec = F.col(record_col)
    # A generator keeps from_xml and the patterns evaluated once per row: filters and
    # projections on its fields are not inlined back into repeated parses.
    parsed = records.select("*", F.explode(F.array(F.struct(
        F.from_xml(_exact_names(rec), XML_RECORD_SCHEMA, XML_OPTIONS).alias("doc"),
        _single_data_element(rec).alias("single"),
    ))).alias("_xml"))
    x = F.col("_xml.doc")
    well_formed = x.isNotNull() & x["_corrupt_record"].isNull() & F.col("_xml.single")
    values = F.flatten(
        F.transform(
            F.coalesce(x["temperature"], F.array()),
            lambda t: F.transform(
                F.coalesce(t["value"], F.array()),
                lambda v: F.struct(
                    v["_unit"].alias("unit"), F.coalesce(v["_VALUE"], F.lit("")).alias("text")
                ),
            ),
        )
    )

    def first_text(field: str) -> Column:
        return F.when(F.size(x[field]) > 0, F.coalesce(x[field][0], F.lit("")))

    return parsed.select(
        *[c for c in records.columns],
        well_formed.alias("well_formed"),
        F.when(well_formed, first_text("city")).alias("city"),
        F.when(well_formed, first_text("measured_at_ts")).alias("time_text"),
        F.when(well_formed, values).alias("vals"),
    )


def last_value_of(vals: Column, unit: str) -> Column:
    """Number of the last value whose unit is exactly ``unit`` (case-sensitive), else null."""
    texts = F.filter(vals, lambda v: v["unit"] == F.lit(unit))
    return parse_finite_number(F.try_element_at(texts, F.lit(-1))["text"])


def route_valid_records(
    extracted: DataFrame,
    time_pattern: str = DEFAULT_TIME_PATTERN,
    time_shape: str | None = DEFAULT_TIME_SHAPE,
) -> DataFrame:
    """Add ``error`` (the first failing check) and the typed fields of valid records.

    Checks in order: ``malformed_xml``; ``missing_city`` (no city element, an
    empty city is valid); ``bad_timestamp``; ``bad_number`` (any value text, of
    any unit, that is not a finite decimal).  ``measured_at_ts``, ``celsius`` and
    ``fahrenheit`` are filled for valid records only; ``city`` stays the raw text.
    """
    ts = F.col("_ts")
    bad_number = F.exists(F.col("vals"), lambda v: parse_finite_number(v["text"]).isNull())
    error = (
        F.when(~F.col("well_formed"), F.lit(MALFORMED_XML))
        .when(F.col("city").isNull(), F.lit(MISSING_CITY))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(bad_number, F.lit(BAD_NUMBER))
    )
    # Generators, so that callers that filter by the error don't have it and the time worked out again for each field.
    with_time = extracted.select("*", F.explode(F.array(parse_utc_timestamp(F.col("time_text"), time_pattern, time_shape))).alias("_ts"))
    with_error = with_time.select("*", F.explode(F.array(error)).alias("error"))
    valid = F.col("error").isNull()
    return with_error.select(
        *[c for c in extracted.columns if c not in ("city",)],
        "error",
        F.when(valid, F.col("city")).alias("city"),
        F.when(valid, ts).alias("measured_at_ts"),
        F.when(valid, last_value_of(F.col("vals"), "celsius")).alias("celsius"),
        F.when(valid, last_value_of(F.col("vals"), "fahrenheit")).alias("fahrenheit"),
    )


def unit_pivot(vals: Column) -> tuple[Column, Column]:
    """Celsius and Fahrenheit of a record: the last value per exact unit name wins."""
    return last_value_of(vals, "celsius"), last_value_of(vals, "fahrenheit")
