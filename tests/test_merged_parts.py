"""Merging small parts changes which files are read, and nothing else."""

from __future__ import annotations

from pyspark.sql.types import LongType, StructType

from sensorflow.streaming import storage

SCHEMA = StructType().add("city", "string").add("n", "long")
KEYED = StructType([*SCHEMA.fields]).add("part_key", LongType())


def test_merged_parts(spark, scratch_dir):
    table, want = f"{scratch_dir}/facts", []

    def add(*keys):
        for key in keys:
            rows = [(None if key % 3 else "Oslo", key), ("Rome", key), ("Rome", key)]
            assert storage.publish_part(spark, spark.createDataFrame(rows, SCHEMA), table, key)
            want.extend((*r, key) for r in rows)

    def check():
        rows = storage.read_parts(spark, table, KEYED)
        assert sorted(map(str, map(tuple, rows.collect()))) == sorted(map(str, want))
        assert sorted(map(str, map(tuple, storage.read_parts(spark, table, SCHEMA).collect()))) == sorted(str(r[:2]) for r in want)
        return rows.inputFiles()

    assert not storage.merge_parts(spark, table, SCHEMA, least=1)  # no table yet
    add(0, 1, 2, 9)
    assert not storage.merge_parts(spark, table, SCHEMA, least=5)
    before = check()
    assert storage.merge_parts(spark, table, SCHEMA, least=4)
    assert len(check()) < len(before) and not any("part_key=" in f for f in check())

    # Later parts are read beside the merged ones, and a second merge takes only those.
    add(10, 11)
    assert sum("part_key=" in f for f in check()) > 0
    assert not storage.merge_parts(spark, table, SCHEMA, least=3)
    assert storage.merge_parts(spark, table, KEYED, least=2)
    assert not any("part_key=" in f for f in check())
    assert spark.read.parquet(f"{table}/merged_upto={11:020d}").count() == 6

    # A replay of a merged part adds nothing.
    assert not storage.publish_part(spark, spark.createDataFrame([("Rome", 1)], SCHEMA), table, 1)
    check()
