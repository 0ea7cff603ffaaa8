"""Typed scan of the stored fact table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sensorflow.schemas import FACT_SCHEMA


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or holds it with another type."""


def bind_schema(df: DataFrame, schema=FACT_SCHEMA) -> DataFrame:
    """Select exactly the fields of ``schema`` in order, failing on a missing or mistyped one.

    A declared read schema would turn a missing column into nulls; checking the
    file schema instead makes the read fail loudly.  Extra columns are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_fact_table(spark: SparkSession, path: str, cache: bool = True) -> DataFrame:
    """Read the fact table at ``path`` bound to the six fact columns.

    With ``cache`` the scan is persisted (memory, spilling to disk) so repeated
    actions such as a preview and a count read the files once.
    """
    df = bind_schema(spark.read.parquet(path))
    return df.persist(StorageLevel.MEMORY_AND_DISK) if cache else df
