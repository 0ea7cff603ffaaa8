"""Costly rows are computed once, and tasks don't grow with the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import enrich, framing
from sensorflow.operators.json import decode_population
from sensorflow.plans import ingest, jobs
from sensorflow.streaming import storage


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


def test_files_of_joined_readings_hold_few_rows(spark, tables, monkeypatch):
    monkeypatch.setattr(storage, "SORTED_FILE_ROWS", 100)
    rows = jobs._enriched_once(spark, tables)
    assert rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 100


def test_stored_history_reads_landed_files_once(spark, tables):
    assert not any("reading_files" in name for name in jobs.history_from_warehouse(spark, tables).inputFiles())


def test_latest_joins_one_fact_for_each_city(spark, tables, monkeypatch):
    joined, plain = [], enrich.population_join
    monkeypatch.setattr(enrich, "population_join", lambda facts, people: joined.append(facts) or plain(facts, people))
    assert jobs.latest_by_key(spark, tables).count() > 0
    assert joined[0].groupBy("city").count().where("count > 1").isEmpty()


def test_a_part_is_computed_once(spark, scratch_dir):
    made = spark.sparkContext.accumulator(0)

    def row(n):
        made.add(1)
        return (n,)

    rows = spark.createDataFrame(spark.sparkContext.range(40, numSlices=4).map(row), "n long")
    assert storage.publish_part(spark, rows, f"{scratch_dir}/table", 1)
    assert made.value == 40
    assert not storage.publish_part(spark, rows.where("n < 0"), f"{scratch_dir}/table", 2)
    assert storage.part_keys(spark, f"{scratch_dir}/table") == [f"{1:020d}"]


def test_lines_of_grouped_files(spark):
    texts = {"b": "<?xml?>\n x\n\n", "a": "1\n2", "c": "", "d": "<?xml?>", "e": "\n"}
    files = spark.createDataFrame(list(texts.items()), "source_file string, content string")
    want = [r.line for r in framing.skip_prefix_lines(files).orderBy("source_file", "line_no").collect()]
    assert want == ["1", "2", " x", "", "", ""]
    got = files.agg(F.collect_list(F.struct("source_file", "content")).alias("files")).select(framing.grouped_lines(F.col("files"))).first()[0]
    assert got == want


def test_a_filter_by_error_does_not_decode_again(spark, tables, capsys):
    ingest.route_files(jobs._files(spark, tables)).where("error is null").explain()
    assert capsys.readouterr().out.count(r"</data\s*>\s*\z") == 1
    lines = spark.createDataFrame([("{}",)], "line string").repartition(1)
    decode_population(lines).where("error is null").explain()
    assert capsys.readouterr().out.count("$.population_M") == 2  # its type and its value
