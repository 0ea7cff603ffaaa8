"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sensorflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("group", [8, spelling.GROUP])
def test_variants(spark, monkeypatch, group):
    """With a small ``group``, most words share a half with too many others for one task."""
    monkeypatch.setattr(spelling, "GROUP", group)
    monkeypatch.setattr(spelling, "CELLS", 700)
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(260)] + ["aaaaa", "aaaaaa", "aaaaaaa", "y" * 3000, "y" * 3001]
    used = [w for w in words for _ in range(rng.choice([1, 3, 4, 7, 20, 50]))] + [None]
    found = spelling.variants(spark.createDataFrame([(w,) for w in used], "word string").repartition(4)).collect()

    counts = {w: n for w, n in Counter(used).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert len(found) == len(counts)
    for r in found:
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root(r.word), counts[r.word], len(near[r.word]), counts.get(form[r.word])), r.word


def test_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Été À-LAMODE déjà ABCDE_abcde naïveté5", "own"), (2, None, ""), (3, "", "")], "doc_id long, text string, word string")
    assert sorted((r.doc_id, r.word) for r in spelling.words_of(docs).collect()) == sorted((1, w) for w in ("lamode", "abcde", "abcde", "naïveté"))
    assert spelling.variants(spelling.words_of(docs.limit(0))).count() == 0
