"""Reports over whole tables compared with plain versions made from the rows of the ingest jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from sensorflow.plans import jobs, reports
from sensorflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def landed(spark, tables):
    return {r.path: r for r in read_table(spark, tables, "reading_files").collect()}


@pytest.fixture(scope="module")
def people(spark, tables):
    at = {(r.path, r.line_no): r.modified_at for r in read_table(spark, tables, "population_lines").collect()}
    rows = jobs.population_ingest(spark, tables).collect()
    return sorted(rows, key=lambda r: (at[r.source_file, r.line_no], r.source_file, r.line_no))


def test_city_daily_stats(spark, tables):
    days = defaultdict(list)
    for r in set(read_table(spark, tables, "stored_temperatures").collect()):
        days[r.country, r.city, r.measured_at_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d") if r.measured_at_ts.tzinfo else r.measured_at_ts.strftime("%Y-%m-%d")].append(r)
    got = reports.city_daily_stats(spark, tables).collect()
    assert len(got) == len(days)
    for r in got:
        rows = days[r.country, r.city, r.date]
        assert r.readings == len(rows)
        for unit in ("celsius", "fahrenheit"):
            values = [x[unit] for x in rows if x[unit] is not None]
            assert (r[f"min_{unit}"], r[f"max_{unit}"]) == ((min(values), max(values)) if values else (None, None))
            assert (r[f"mean_{unit}"] is None) == (not values) and (not values or abs(r[f"mean_{unit}"] - sum(values) / len(values)) < 1e-6)


def test_reject_summary_and_landing_audit(spark, tables, landed):
    routed = [r for r in jobs.route_valid_records(spark, tables).collect() if r.source_file.endswith(".xml")]
    count, bad = Counter(r.source_file for r in routed), Counter(r.source_file for r in routed if r.error)
    first = {}
    for r in sorted(landed.values(), key=lambda r: (r.modified_at, r.path)):
        if r.path.endswith(".xml"):
            first.setdefault(r.content, r.path)
    audit = reports.landing_audit(spark, tables).collect()
    assert len(audit) == read_table(spark, tables, "reading_files").count()
    for r in audit:
        file, whole = landed[r.source_file], r.source_file.endswith(".xml")
        assert (r.records, r.rejected, r.valid) == (count[r.source_file], bad[r.source_file], count[r.source_file] - bad[r.source_file])
        assert r.finished == (None if whole else r.source_file.removesuffix("._COPYING_").removesuffix(".tmp") in landed)
        assert r.repeat_of == (first[file.content] if whole and first[file.content] != r.source_file else None)
    summary = reports.reject_summary(spark, tables).collect()
    want = Counter((landed[r.source_file].feed, landed[r.source_file].modified_at.strftime("%Y-%m-%d"), r.error) for r in routed if r.error)
    assert {(r.feed, r.date, r.error): r.rejected for r in summary if r.feed != "city-country"} == want
    lines = read_table(spark, tables, "population_lines").count() - jobs.population_ingest(spark, tables).count()
    assert sum(r.rejected for r in summary if r.feed == "city-country") == lines
    assert all(r.rejected <= r.records for r in summary)


def test_country_daily_temperature(spark, tables, people):
    cities = defaultdict(list)
    for r in jobs.temperature_ingest(spark, tables).collect():
        if r.country is not None and r.celsius is not None:
            cities[r.country, r.date, r.city].append(r.celsius)
    want = defaultdict(list)
    for (country, date, city), values in cities.items():
        stated = [(r.updated_at_ts, i) for i, r in enumerate(people) if r.city == city and r.updated_at_ts.strftime("%Y-%m-%d") <= date]
        weight = people[max(stated)[1]].population_M if stated else 0
        want[country, date].append((max(weight, 0), sum(values) / len(values)))
    got = reports.country_daily_temperature(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        rows = want[r.country, r.date]
        total = sum(w for w, _ in rows)
        assert (r.cities, r.weighted_cities) == (len(rows), sum(w > 0 for w, _ in rows))
        assert (r.population_M is None and r.mean_celsius is None) if not total else (
            abs(r.population_M - total) < 1e-6 and abs(r.mean_celsius - sum(w * m for w, m in rows) / total) < 2e-6)


def test_warehouse_rebuild(spark, tables, landed):
    old = sorted((((0, r.batch_id, r.source_file, r.position), r) for r in read_table(spark, tables, "stored_temperatures").collect()), key=lambda x: x[0])
    new = sorted((((1, landed[r.source_file].modified_at, r.source_file, r.position), r) for r in jobs.temperature_ingest(spark, tables).collect()), key=lambda x: x[0])
    first, copies = {}, Counter()
    for order, r in [*old, *new]:
        key = (r.country, r.city, r.measured_at_ts, r.celsius, r.fahrenheit)
        first.setdefault(key, order[2:])
        copies[key] += 1
    got = reports.warehouse_rebuild(spark, tables).collect()
    assert {(r.country, r.city, r.measured_at_ts, r.celsius, r.fahrenheit): (r.source_file, r.position) for r in got} == first
    assert len(got) == len(first) and sum(r.copies for r in got) == len(old) + len(new)
    assert all(r.date == r.measured_at_ts.strftime("%Y-%m-%d") for r in got)
