"""Latest readings, histories and keys of cities compared with plain versions made from the stored and ingested rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from sensorflow.plans import jobs
from sensorflow.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def landed_at(spark, tables):
    return {r.path: r.modified_at for name in ("reading_files", "population_lines") for r in read_table(spark, tables, name).select("path", "modified_at").distinct().collect()}


@pytest.fixture(scope="module")
def facts(spark, tables, landed_at):
    """Ingested readings in the order in which they landed."""
    return sorted(jobs.temperature_ingest(spark, tables).collect(), key=lambda r: (landed_at[r.source_file], r.source_file, r.position))


@pytest.fixture(scope="module")
def enriched(spark, tables):
    return jobs.project_enriched(spark, tables).collect()


def newest(rows):
    """Per city the reading with the greatest time, the first among equals."""
    best = {}
    for r in rows:
        if r.city not in best or r.measured_at_ts > best[r.city].measured_at_ts:
            best[r.city] = r
    return best


def test_latest_facts(spark, tables, facts):
    want = Counter(tuple(r) for r in newest(facts).values())
    assert Counter(map(tuple, jobs.latest_row_number(spark, tables).select(*facts[0].__fields__).collect())) == want
    assert jobs.warehouse_count(spark, tables).first()[0] == len(facts)


def test_preview(spark, tables, facts):
    want = sorted(facts, key=lambda r: (r.measured_at_ts, r.source_file, r.position))[:20]
    assert [tuple(r) for r in jobs.preview_rows(spark, tables).select(*facts[0].__fields__).collect()] == [tuple(r) for r in want]


def test_stored_and_new_facts(spark, tables, facts):
    stored = sorted(read_table(spark, tables, "stored_temperatures").collect(), key=lambda r: (r.batch_id, r.source_file, r.position))
    best = newest([*stored, *facts])
    got = {r.city: r for r in jobs.latest_from_warehouse(spark, tables).collect()}
    assert {c: (r.measured_at_ts, r.source_file, r.position) for c, r in got.items()} == {c: (r.measured_at_ts, r.source_file, r.position) for c, r in best.items()}

    cities = defaultdict(list)
    for r in [*stored, *facts]:
        cities[r.city].append(r)
    want = Counter()
    for city, rows in cities.items():
        rows.sort(key=lambda r: r.measured_at_ts)  # arrival decides among equal times
        for r, following in zip(rows, [*[x.measured_at_ts for x in rows[1:]], None], strict=True):
            want[city, r.measured_at_ts, following, following is None, r.source_file, r.position] += 1
    rows = jobs.history_from_warehouse(spark, tables).collect()
    assert Counter((r.city, r.active_from, r.active_to, r.active_flag, r.source_file, r.position) for r in rows) == want


def test_join_keys(spark, tables, facts, landed_at):
    def key(side, r, number, time):
        return side, r.source_file, number, r.city, time, (landed_at[r.source_file] - EPOCH) // dt.timedelta(seconds=20)

    want = Counter(key("reading", r, r.position, r.measured_at_ts) for r in facts)
    want += Counter(key("population", r, r.line_no, r.updated_at_ts) for r in jobs.population_ingest(spark, tables).collect())
    got = jobs.derive_join_key(spark, tables).select("side", "source_file", "id", "city", "ts", "batch_id").collect()
    assert Counter(map(tuple, got)) == want


def test_versions(spark, tables, enriched):
    rows = jobs.scd2_open_close(spark, tables).collect()
    assert all((r.active_from, r.active_to, r.active_flag) == (r.measured_at_ts, None, True) for r in rows)
    assert Counter((r.city, r.measured_at_ts, r.source_file, r.position, r.population_file, r.population_line) for r in rows) == Counter(
        (r.city, r.measured_at_ts, r.source_file, r.position, r.population_file, r.population_line) for r in enriched)
    closed = jobs.scd2_closed_versions(spark, tables).collect()
    assert len(closed) == len(enriched) - len({r.city for r in enriched})
    assert all(r.active_to >= r.active_from and not r.active_flag for r in closed)


def test_age_expiry(spark, tables, enriched):
    times = {}
    for r in enriched:
        times[r.city] = max(times.get(r.city, r.measured_at_ts), r.measured_at_ts)
    as_of = sorted(times.values())[len(times) // 2] + dt.timedelta(hours=1)
    before = None
    for ttl in (3_600_000, 3_600_001, 10 * 86_400_000):
        got = {r.city for r in jobs.latest_age_expiry(spark, tables, as_of, ttl).collect()}
        assert got == {c for c, t in times.items() if as_of - t < dt.timedelta(milliseconds=ttl)}
        assert before is None or before <= got
        before = got
