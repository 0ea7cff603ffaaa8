"""Vector codes against a plain search over small whole numbers, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from sensorflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int, error string"


def test_nearest_entries_with_ties():
    rng = np.random.default_rng(2)
    for _ in range(50):
        entries = rng.integers(-3, 4, (rng.integers(1, 12), 2))
        points = rng.integers(-4, 5, (200, 2))
        distances = ((points[:, None] - entries[None]) ** 2).sum(2)
        best, error = vector_codes.Codebook(entries).nearest(points)
        assert (best == distances.argmin(1)).all() and (error == distances.min(1)).all()


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and entries by comparing every part with every entry."""
    points = np.floor(vectors * vector_codes.SCALE).astype(np.int64).reshape(len(vectors), parts, -1)
    books = [points[:entries, p].copy() for p in range(parts)]
    for step in range(rounds + 1):
        distances = [((points[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(parts)]
        if step < rounds:
            for p, d in enumerate(distances):
                for e in range(len(books[p])):
                    nearest = points[d.argmin(1) == e, p]
                    if len(nearest):
                        books[p][e] = nearest.sum(0) // len(nearest)
    return np.stack([d.argmin(1) for d in distances], 1), sum(d.min(1) for d in distances), books


def test_codes_and_group_errors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.4, (300, 8)).astype(np.float32)
    vectors[40:80] = vectors[:40]
    rows = [(i, [float(x) for x in v], None if i % 5 == 0 else i % 3, 7, "own") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, 0, ""), (901, [float("nan")] * 8, 1, 0, ""), (902, [1.0, None] * 4, 1, 0, ""), (903, [float("-inf")] * 8, 1, 0, ""),
           (-5, [0.5] * 4, 1, 0, ""), (-6, [], 2, 0, "")]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5)
    books = vector_codes.trained(docs, parts=4, entries=6, rounds=3)
    codes, errors, entries = plain(vectors.astype(np.float64), 4, 6, 3)
    assert all((book.entries == e).all() for book, e in zip(books, entries, strict=True))

    coded = vector_codes.with_group_error(vector_codes.with_codes(docs, books), "label")
    assert coded.columns == ["vec_id", "label", "code", "error", "group_error"]
    got = {r.vec_id: r for r in coded.collect()}
    assert set(got) == {*range(300), -5, -6}
    assert (got[-5].code, got[-5].error, got[-6].code) == (None, None, None)  # other lengths
    for i in range(300):
        same = [j for j in range(300) if rows[j][2] == rows[i][2]]
        assert got[i].code == "".join(f"{c:02x}" for c in codes[i]) and got[i].error == errors[i]
        assert got[i].group_error == errors[same].sum()


def test_without_usable_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, 1, "")], SCHEMA)
    assert vector_codes.trained(none) == []
    assert vector_codes.with_codes(none, []).count() == 0
    short = spark.createDataFrame([(1, [0.5], 1, 1, "")], SCHEMA)
    assert vector_codes.with_codes(short, vector_codes.trained(short)).first().code is None


def test_components_too_large_for_exact_distances(spark):
    large = spark.createDataFrame([(1, [1e30] * 8, 1, 1, "")], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        vector_codes.trained(large)
