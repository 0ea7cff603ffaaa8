"""Whole-table checks of the ingest jobs against the plain-Python model."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from sensorflow.plans import jobs
from tests import model


def _files(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/reading_files.parquet")
    return list(zip(df["path"], df["modified_at"], df["content"]))


def _lookup(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/city_countries.parquet")
    return dict(zip(df["city"], df["country"]))


def _utc(ts):
    return None if ts is None else pd.Timestamp(ts).tz_convert("UTC") if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts).tz_localize("UTC")


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_routing_matches_model(spark, tables):
    got = {
        (r.source_file, r.position): (r.error, r.city, r.celsius, r.fahrenheit,
                                      None if r.measured_at_ts is None else _utc(r.measured_at_ts))
        for r in jobs.route_valid_records(spark, tables).collect()
    }
    want = {}
    for path, _, content in _files(tables):
        for pos, piece in enumerate(model.frame(content)):
            r = model.route(piece)
            want[(path, pos)] = (r["error"], r["city"], r["celsius"], r["fahrenheit"],
                                 None if r["measured_at_ts"] is None else pd.Timestamp(r["measured_at_ts"]))
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs[:5], diffs[:5]
    errors = Counter(v[0] for v in got.values())
    assert errors["malformed_xml"] > 0 and errors["bad_number"] > 0 and errors["bad_timestamp"] > 0


def test_facts_match_model(spark, tables):
    got = Counter(
        (r.source_file, r.position, r.date, r.country, r.city, r.celsius, r.fahrenheit, _utc(r.measured_at_ts))
        for r in jobs.temperature_ingest(spark, tables).collect()
    )
    want = Counter(
        (f["source_file"], f["position"], f["date"], f["country"], f["city"], f["celsius"], f["fahrenheit"],
         pd.Timestamp(f["measured_at_ts"]))
        for f in model.facts(_files(tables), _lookup(tables))
    )
    assert got == want


def test_population_matches_model(spark, tables):
    lines = pd.read_parquet(f"{tables}/population_lines.parquet")
    want = {}
    for path, no, line in zip(lines["path"], lines["line_no"], lines["line"]):
        err, city, country, pop, text, ts = model.decode_line(line)
        want[(path, int(no))] = (err, city, country, pop, text, None if ts is None else pd.Timestamp(ts))
    got = {
        (r.source_file, r.line_no): (r.error, r.city, r.country, r.population_M, r.time_text,
                                     None if r.updated_at_ts is None else _utc(r.updated_at_ts))
        for r in jobs.json_extract(spark, tables).collect()
    }
    diffs = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not diffs[:5], diffs[:5]
    assert len(got) == len(want)
