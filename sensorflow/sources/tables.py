"""Landed feeds held as tables: one row per landed XML file, one row per JSON line.

A landing area can be kept as a table (path, landing time, content) instead of
as loose files; these readers give such a table the column names the
operators use.  Directory-watching readers live in ``sensorflow.streaming``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

XML_FEEDS = ("stream1", "stream2", "stream3")

# Text that one task decodes.
TASK_TEXT_BYTES = 16 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_files(files: DataFrame, path_col: str = "source_file", content_col: str = "content") -> DataFrame:
    """Hash-spread whole files over as many tasks as their text needs, at least one per core.

    Each row is a whole file and decoding it is the costly step, in time and in memory.  A scan has
    a split for so many compressed bytes, and never more than one for each row group, so the
    text of a task could grow with the table.  A scan that already has enough splits is returned unchanged.
    """
    text = files.agg(F.sum(F.octet_length(content_col))).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-text // TASK_TEXT_BYTES))
    if files.rdd.getNumPartitions() >= tasks:
        return files
    return files.repartition(tasks, path_col)


def landed_reading_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed XML files: ``source_file, feed, modified_at, content``."""
    return spread_files(read_table(spark, tables_dir, "reading_files").select(
        F.col("path").alias("source_file"), "feed", "modified_at", "content"
    ))


def landed_population_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed population lines: ``source_file, line_no, modified_at, line``."""
    return read_table(spark, tables_dir, "population_lines").select(
        F.col("path").alias("source_file"), "line_no", "modified_at", "line"
    )


def is_finished_xml(path: Column) -> Column:
    """True for a finished XML file; in-flight copies (``._COPYING_``, ``.tmp``) are false."""
    return path.endswith(".xml")


def skip_inflight_files(files: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Keep files whose path ends in ``.xml`` (case-sensitive).

    Copies still being written land as ``….xml._COPYING_`` or ``….xml.tmp``;
    they are left out even when the finished copy lands later.
    """
    return files.filter(is_finished_xml(F.col(path_col)))


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """N-way union of feeds by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def feeds_of(files: DataFrame, names: tuple[str, ...] = XML_FEEDS) -> list[DataFrame]:
    """Split one landed-files table into one DataFrame per feed."""
    return [files.filter(F.col("feed") == name) for name in names]
