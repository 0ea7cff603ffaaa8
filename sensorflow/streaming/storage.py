"""Exactly-once publication of tables on a Hadoop-compatible file system.

Parquet tables have no transactions, so every write goes to a staging folder
first and is made visible by one directory rename:

* ``publish_part``: a table is a set of parts, one per micro-batch (or other
  key).  A part that already exists is never written again, so a replayed
  micro-batch adds nothing.
* ``publish_version``: a table is a sequence of complete versions; readers
  always open the newest one, so they see one whole version or the previous.
* ``merge_parts``: many small parts are copied into few large files, which readers
  then open in their place.

Folders whose names start with ``_`` are ignored by Spark's readers, so staging
folders never leak into reads.  All file system calls go through Hadoop's
``FileSystem`` API, so the same code serves local disks, HDFS and object stores
with atomic renames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

PART_PREFIX = "part_key="
MERGED_PREFIX = "merged_upto="
VERSION_PREFIX = "version="
VERSION_WIDTH = 20

# Rows in a file of a table that is sorted when it is read.  Joined rows repeat so much that a split of
# compressed bytes can hold many millions of them.  A split takes few files, however small they are.
SORTED_FILE_ROWS = 50_000


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` that start with ``prefix``."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def _commit(spark: SparkSession, df: DataFrame, table: str, name: str, partition_by: str | None = None, skip_empty: bool = False,
            file_rows: int = 0) -> bool:
    target = f"{table.rstrip('/')}/{name}"
    if exists(spark, target):
        return False
    staging = f"{table.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).parquet(staging, partitionBy=partition_by)
    fs, src = _jvm_path(spark, staging)
    # The written files tell whether there are rows; asking ``df`` would compute it once more.
    if skip_empty and spark.read.schema(df.schema).parquet(staging).isEmpty():
        fs.delete(src, True)
        return False
    _, dst = _jvm_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if exists(spark, target):
            return False
        raise OSError(f"could not publish {staging} as {target}")
    return True


def part_name(key: int | str) -> str:
    """Folder name of a part; integer keys are zero-padded so names sort by number."""
    if isinstance(key, int):
        sign = "-" if key < 0 else ""
        return f"{PART_PREFIX}{sign}{abs(key):0{VERSION_WIDTH}d}"
    return f"{PART_PREFIX}{key}"


def part_keys(spark: SparkSession, table: str) -> list[str]:
    """Keys of the published parts of ``table``, in name order."""
    return [n[len(PART_PREFIX):] for n in list_children(spark, table, PART_PREFIX)]


def publish_part(spark: SparkSession, df: DataFrame, table: str, key: int | str,
                 skip_empty: bool = True, partition_by: str | None = None, file_rows: int = 0) -> bool:
    """Add ``df`` to ``table`` as the part ``key``, once.  Returns whether it was written.

    An existing part is kept as it is (a replay), and an empty ``df`` writes
    nothing when ``skip_empty``.  With ``file_rows`` no file has more rows.
    """
    return _commit(spark, df, table, part_name(key), partition_by, skip_empty, file_rows)


def part_published(spark: SparkSession, table: str, key: int | str) -> bool:
    return exists(spark, f"{table.rstrip('/')}/{part_name(key)}")


def claim(spark: SparkSession, checkpoint: str, *tables: str) -> None:
    """Bind tables to the checkpoint of the query that adds parts to them.

    Parts are named by micro-batch, and a new checkpoint numbers its batches from 0 again: over a
    table of another one its rows would pass for replays and be dropped.  That raises an error.
    """
    owners = list_children(spark, checkpoint, "owner=")
    if not owners:
        owners = [f"owner={uuid.uuid4().hex}"]
        fs, path = _jvm_path(spark, f"{checkpoint.rstrip('/')}/{owners[0]}")
        fs.mkdirs(path)
    for table in tables:
        marks = list_children(spark, table, "_owner=")
        if not marks and not part_keys(spark, table):
            fs, path = _jvm_path(spark, f"{table.rstrip('/')}/_{owners[0]}")
            fs.mkdirs(path)
        elif marks != [f"_{owners[0]}"]:
            raise ValueError(f"{table} has parts from another checkpoint than {checkpoint}; give the query a new table or its old checkpoint")


def _merged_upto(spark: SparkSession, table: str) -> str:
    """Key of the last part that was merged, or an empty text, which comes before all keys."""
    return max((n[len(MERGED_PREFIX):] for n in list_children(spark, table, MERGED_PREFIX)), default="")


def merge_parts(spark: SparkSession, table: str, schema: StructType, least: int = 64) -> bool:
    """Copy the parts that came since the last merge into few large files, once there are ``least``.  Returns whether it did.

    For parts that are named by growing numbers, as micro-batches are.  Each row is copied once,
    however often this is called.  The parts themselves stay: they tell replays from new
    micro-batches, and streams that follow the table read them.
    """
    keys = [k for k in part_keys(spark, table) if k > _merged_upto(spark, table)]
    if len(keys) < least:
        return False
    rows = _read_parts_only(spark, table, keys, StructType([f for f in schema.fields if f.name != "part_key"]).add("part_key", LongType()))
    return _commit(spark, rows.hint("rebalance"), table, f"{MERGED_PREFIX}{keys[-1]}")


def _read_parts_only(spark: SparkSession, table: str, keys: list[str], schema: StructType) -> DataFrame:
    if not keys:
        return spark.createDataFrame([], schema)
    paths = [f"{table.rstrip('/')}/{PART_PREFIX}{k}" for k in keys]
    return spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.fieldNames())


def read_parts(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All published parts of ``table`` as one DataFrame (empty with ``schema`` if none).

    ``schema`` may have the number of the part, ``part_key``.
    """
    upto = _merged_upto(spark, table)
    later = _read_parts_only(spark, table, [k for k in part_keys(spark, table) if k > upto], schema)
    if not upto:
        return later
    merged = spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{MERGED_PREFIX}*")
    return merged.select(*schema.fieldNames()).unionByName(later)


def read_newest_part(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The part of ``table`` with the greatest key (empty with ``schema`` if there is none)."""
    keys = part_keys(spark, table)
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{PART_PREFIX}{keys[-1]}") if keys else spark.createDataFrame([], schema)


def version_name(version: int) -> str:
    return f"{VERSION_PREFIX}{int(version):0{VERSION_WIDTH}d}"


def publish_version(spark: SparkSession, df: DataFrame, table: str, version: int, partition_by: str | None = None) -> bool:
    """Write ``df`` as version ``version`` of ``table`` and make it current, once."""
    return _commit(spark, df, table, version_name(version), partition_by)


def current_version(spark: SparkSession, table: str) -> int | None:
    names = list_children(spark, table, VERSION_PREFIX)
    return int(names[-1][len(VERSION_PREFIX):]) if names else None


def read_current(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest complete version of ``table`` (empty with ``schema`` if none)."""
    version = current_version(spark, table)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{version_name(version)}")


def read_versions(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of all versions of ``table``; ``schema`` may have the number of the ``version``."""
    if not list_children(spark, table, VERSION_PREFIX):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(f"{table.rstrip('/')}/{VERSION_PREFIX}*")


def warehouse(spark: SparkSession) -> str:
    """Folder for tables in the shared folder that ``spark.checkpoint.dir`` names."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return f"{root.rstrip('/')}/warehouse"


def published(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written as the next version of the table ``name`` in the warehouse folder and read back."""
    spark = df.sparkSession
    table, version = f"{warehouse(spark)}/{name}", 0
    while not publish_version(spark, df, table, version := max(version, current_version(spark, table) or 0) + 1, partition_by):
        pass  # another run has taken this number
    return spark.read.schema(df.schema).parquet(f"{table}/{version_name(version)}").select(*df.columns)
