"""Files are dealt over tasks by the amount of their text, however few splits their scan has."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorflow.sources import tables


def test_tasks_follow_the_text(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_TEXT_BYTES", 10_000)
    cores = spark.sparkContext.defaultParallelism
    for count in (0, 50, 400):
        files = spark.range(0, count, 1, cores).select(F.format_string("/%d.xml", "id").alias("source_file"), F.repeat(F.lit("é"), 500).alias("content"))
        spread = tables.spread_files(files)
        assert spread.rdd.getNumPartitions() == max(cores, count // 10)
        assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, files.collect()))
