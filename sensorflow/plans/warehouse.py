"""Jobs over the stored fact table: typed scans, checks, repairs and rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions import utc_date_text
from sensorflow.operators.history import event_history
from sensorflow.operators.latest import latest_by_key
from sensorflow.schemas import FACT_COLUMNS
from sensorflow.sources.warehouse import read_fact_table

CANDIDATE_ARRIVAL = ["_origin", "_stored_batch", "modified_at", "source_file", "position"]


def typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """The fact table at ``path`` under its fixed schema, cached for repeated actions."""
    return read_fact_table(spark, path, cache=True)


def check(spark: SparkSession, path: str, preview: int = 20) -> DataFrame:
    """Open the fact table under its schema, print a ``preview``-row sample, return its row count."""
    facts = read_fact_table(spark, path, cache=False)
    if preview:
        facts.show(preview, truncate=False)
    return facts.agg(F.count(F.lit(1)).alias("row_count"))


def repair_dates(stored: DataFrame) -> DataFrame:
    """Recompute ``date`` as the UTC calendar day of ``measured_at_ts``; all else unchanged.

    An older writer used the week-based year, so late-December rows carried the
    following year.  Rows whose date was right are unchanged.
    """
    return stored.withColumn("date", utc_date_text(F.col("measured_at_ts"))).select(
        "date", "country", "city", "celsius", "fahrenheit", "measured_at_ts",
        "batch_id", "source_file", "position",
    )


def candidates(stored: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Stored and newly ingested facts with one arrival order: stored rows first.

    Stored rows arrive by ``batch_id, source_file, position``; new rows by
    ``modified_at, source_file, position``.
    """
    old = stored.select(
        *FACT_COLUMNS, "source_file", "position",
        F.lit(0).alias("_origin"), F.col("batch_id").alias("_stored_batch"),
        F.lit(None).cast("timestamp").alias("modified_at"),
    )
    new = new_facts.select(
        *FACT_COLUMNS, "source_file", "position",
        F.lit(1).alias("_origin"), F.lit(None).cast("bigint").alias("_stored_batch"), "modified_at",
    )
    return old.unionByName(new)


def latest_over_stored(stored: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Latest fact per city over stored and new rows; a tie goes to the earliest arrival."""
    return latest_by_key(candidates(stored, new_facts), [*FACT_COLUMNS, "source_file", "position"],
                         CANDIDATE_ARRIVAL)


def history_over_stored(stored: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Event-order type-2 history per city over stored and new rows."""
    hist = event_history(candidates(stored, new_facts), CANDIDATE_ARRIVAL)
    return hist.select("city", "measured_at_ts", "celsius", "fahrenheit", "active_from", "active_to",
                       "active_flag", "source_file", "position")
