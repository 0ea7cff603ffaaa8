"""Streaming readers of watched landing folders.

Files are read whole (``wholetext``) so that each file is framed on its own and
its records never mix with another file's.  ``source_file`` is the file's path
below the watched root, with a leading ``/``; ``modified_at`` is the file
system's modification time (milliseconds on Hadoop file systems).  Files may land
compressed: ``name.gz`` is read as the file ``name``.  Spark's
file listing skips names starting with ``_`` or ``.`` and names ending in
``._COPYING_``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorflow.operators.framing import file_lines
from sensorflow.sources.tables import XML_FEEDS, read_table
from sensorflow.streaming.storage import PART_PREFIX

# Keep every file of a backfill: by default files a week older than the newest
# one seen are ignored.
MAX_FILE_AGE = "36500d"


def relative_path(file_path: Column, root: str) -> Column:
    """A file's path below ``root`` with a leading ``/``, URI escapes decoded."""
    root_path = root.rstrip("/")
    no_scheme = F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    decoded = F.url_decode(F.regexp_replace(no_scheme, r"\+", "%2B"))
    return F.when(decoded.startswith(root_path + "/"), F.substring(decoded, len(root_path) + 1, 1 << 30)) \
        .otherwise(decoded)


def _file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def watched_files(spark: SparkSession, root: str, folder: str,
                  max_files_per_trigger: int | None = None, feed_depth: int = 1) -> DataFrame:
    """Stream of whole files landing anywhere below ``root/folder``.

    Columns: ``source_file, feed, modified_at, content``, where ``feed`` is the
    path segment after the first ``feed_depth`` segments (``/landing/<feed>/…``).  Files present at start are read too, and
    the checkpoint records which files were delivered, so each is delivered
    once across restarts.
    """
    stream = _file_stream(spark, f"{root.rstrip('/')}/{folder.strip('/')}", max_files_per_trigger)
    source_file = F.regexp_replace(relative_path(F.col("_metadata.file_path"), root), r"\.gz$", "")
    return stream.select(
        source_file.alias("source_file"),
        F.split(source_file, "/")[feed_depth + 1].alias("feed"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def feed_streams(spark: SparkSession, root: str, landing: str = "landing",
                 feeds: tuple[str, ...] = XML_FEEDS, max_files_per_feed: int | None = 2) -> DataFrame:
    """The XML feeds, each its own source admitting ``max_files_per_feed`` per trigger, unioned."""
    streams = [
        watched_files(spark, root, f"{landing}/{feed}", max_files_per_feed) for feed in feeds
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def population_lines_stream(spark: SparkSession, root: str, folder: str = "landing/city-country",
                            max_files_per_trigger: int | None = 10) -> DataFrame:
    """Stream of population JSON lines: ``source_file, line_no, modified_at, line``.

    Each landed file is split at line feeds; ``line_no`` is the 0-based line
    number within its file.
    """
    files = watched_files(spark, root, folder, max_files_per_trigger)
    return files.select(
        "source_file", "modified_at", F.posexplode(file_lines(F.col("content"))).alias("line_no", "line")
    ).select("source_file", "line_no", "modified_at", "line")


def _record_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    table = f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"  # a pattern may name one file as well as a folder
    return spark.readStream.schema(read_table(spark, tables_dir, name).schema).option("maxFileAge", MAX_FILE_AGE).parquet(table)


def landing_record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream of every landed file from the table ``reading_files``, the record of the landing area.

    Columns as in ``watched_files``.  The record has exact landing times and also the files that
    were still being copied, which a folder listing rounds or hides.
    """
    return _record_stream(spark, tables_dir, "reading_files").select(F.col("path").alias("source_file"), "feed", "modified_at", "content")


def population_record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream of every landed population line from the table ``population_lines``; columns as in ``population_lines_stream``."""
    return _record_stream(spark, tables_dir, "population_lines").select(F.col("path").alias("source_file"), "line_no", "modified_at", "line")


def part_stream(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Stream of the rows that are added to a table of parts, which need not have any yet."""
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(f"{table.rstrip('/')}/{PART_PREFIX}*")
