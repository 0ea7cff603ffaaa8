"""Reports on cities compared with plain versions made from the rows of the ingest jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from sensorflow.plans import jobs, stations
from sensorflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def files(spark, tables):
    return {r.path: r for r in read_table(spark, tables, "reading_files").select("path", "feed", "modified_at").collect()}


@pytest.fixture(scope="module")
def landed(spark, tables):
    return jobs.temperature_ingest(spark, tables).collect()


@pytest.fixture(scope="module")
def stored(spark, tables):
    return read_table(spark, tables, "stored_temperatures").collect()


def share(values, percent):
    """The least value that at least so many percent don't exceed."""
    values = sorted(values)
    return next(v for i, v in enumerate(values) if (i + 1) * 100 >= percent * len(values))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_city_silence(spark, tables, files, landed, stored):
    times = defaultdict(set)
    for r in [*landed, *stored]:
        times[r.city].add(r.measured_at_ts)
    newest = max(f.modified_at for f in files.values() if f.path.endswith(".xml"))
    got = stations.city_silence(spark, tables).collect()
    assert len(got) == len(times)
    for r in got:
        at = sorted(times[r.city])
        gaps = [((b - a).total_seconds(), a) for a, b in zip(at, at[1:])]
        longest = max((g for g, _ in gaps), default=None)
        silent = (newest - at[-1]).total_seconds()
        assert (r.times, r.last_measured, r.silent_for) == (len(at), at[-1], silent)
        assert r.median_gap == (share([g for g, _ in gaps], 50) if gaps else None)
        assert (r.longest_gap, r.gap_from) == (longest, min((a for g, a in gaps if g == longest), default=None))
        assert r.overdue == (silent > longest if gaps else None)


def test_feed_latency(spark, tables, files, landed):
    first = {}
    for r in landed:
        file = files[r.source_file]
        key = (file.feed, r.city, r.measured_at_ts, r.celsius, r.fahrenheit)
        first[key] = min(first.get(key, file.modified_at), file.modified_at)
    hours = defaultdict(lambda: defaultdict(list))
    for (feed, city, measured, *_), at in first.items():
        hours[feed, at.replace(minute=0, second=0, microsecond=0)][city].append((at - measured).total_seconds())
    got = stations.feed_latency(spark, tables).collect()
    assert len(got) == len(hours)
    for r in got:
        cities = hours[r.feed, r.hour]
        delays = [d for of_city in cities.values() for d in of_city]
        slowest = min((-share(of_city, 50), city) for city, of_city in cities.items())
        assert (r.readings, r.median_delay, r.p95_delay, r.max_delay) == (len(delays), share(delays, 50), share(delays, 95), max(delays))
        assert (-r.slowest_delay, r.slowest_city) == slowest


@pytest.mark.parametrize("names", [7, stations.NAMES])
def test_lookup_gaps(spark, tables, landed, stored, monkeypatch, names):
    """With few ``names`` in a block, the nearest one must be found among many blocks."""
    monkeypatch.setattr(stations, "NAMES", names)
    lookup = {r.city: r.country for r in read_table(spark, tables, "city_countries").collect()}
    times = defaultdict(list)
    for r in [*landed, *stored]:
        if r.city not in lookup:
            times[r.city].append(r.measured_at_ts)
    got = stations.lookup_gaps(spark, tables).collect()
    assert len(got) == len(times)
    for r in got:
        near = min((edits(r.city.lower().strip(" "), c.lower().strip(" ")), c) for c in lookup)
        assert (r.distance, r.suggestion, r.country) == (*near, lookup[near[1]])
        assert (r.readings, r.first_measured, r.last_measured) == (len(times[r.city]), min(times[r.city]), max(times[r.city]))


def test_lookup_gaps_without_a_lookup(spark, tables, scratch_dir):
    for name in ("reading_files", "stored_temperatures"):
        read_table(spark, tables, name).limit(20).write.parquet(f"{scratch_dir}/{name}.parquet")
    read_table(spark, tables, "city_countries").limit(0).write.parquet(f"{scratch_dir}/city_countries.parquet")
    got = stations.lookup_gaps(spark, scratch_dir).collect()
    assert got and all((r.suggestion, r.distance, r.country) == (None, None, None) for r in got)


def test_city_timeline(spark, tables, files, landed, stored):
    least = dt.datetime.min

    def order(r, *arrival):
        return (*arrival, r.source_file, r.position, *[(v is not None, v or 0) for v in (r.celsius, r.fahrenheit)])

    arrived = [(order(r, 0, r.batch_id, least), r) for r in stored] + [(order(r, 1, 0, files[r.source_file].modified_at), r) for r in landed]
    at = {(r.path, r.line_no): r.modified_at for r in read_table(spark, tables, "population_lines").collect()}
    events = defaultdict(dict)
    for _, r in sorted(arrived, key=lambda x: x[0], reverse=True):  # the first to arrive comes last and stays
        events[r.city].setdefault(r.measured_at_ts, {}).update(celsius=r.celsius, fahrenheit=r.fahrenheit)
    for r in sorted(jobs.population_ingest(spark, tables).collect(), key=lambda r: (at[r.source_file, r.line_no], r.source_file, r.line_no)):
        events[r.city].setdefault(r.updated_at_ts, {}).update(population_M=r.population_M)
    want = []
    for city, changes in events.items():
        spans, now = [], dict.fromkeys(("celsius", "fahrenheit", "population_M"))
        for time in sorted(changes):
            now = {**now, **changes[time]}
            if not spans or spans[-1][1] != now:
                spans.append((time, now))
        ends = [*[start for start, _ in spans[1:]], None]
        want += [(city, *state.values(), start, end, end is None) for (start, state), end in zip(spans, ends, strict=True)]
    assert Counter(map(tuple, stations.city_timeline(spark, tables).collect())) == Counter(want)
