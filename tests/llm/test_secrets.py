"""Secrets against plain patterns, and the character models on strings they have not seen."""

from __future__ import annotations

import base64
import random
import re

import pytest

from sensorflow.llm import secrets

# All credentials here are made up for the tests.
TEXTS = [
    None, "", "no secret here", "TOKEN = \"abcdefgh\" and token=short", "token=passwd: abcdefghij", "api_key:'0123456789abcdef0123456789abcdef'",
    "é AKIAABCDEFGHIJKL AKIASHORT " + "0f" * 16 + "g" + "a" * 31, "password: x" + "y" * 100_000, "token = abcdefgh " * 300, "secretsecret==longvalue.x",
]


@pytest.fixture(scope="module")
def samples(spark):
    rng = random.Random(4)
    words = ["user", "account", "Number", "get", "list", "2024", "id", "value", "Report", "final", "station", "measured", "Temperature", "at", "update"]
    ordinary = [rng.choice("_-/").join(rng.choices(words, k=5)) for _ in range(3200)]
    chance = [base64.b64encode(rng.randbytes(21)).decode() for _ in range(3200)]
    return [(v, False) for v in ordinary], [(v, True) for v in chance]


@pytest.fixture(scope="module")
def model(spark, samples):
    return secrets.trained(spark.createDataFrame([*samples[0][:3000], *samples[1][:3000]], "value string, secret boolean"))


def test_models_on_unseen_strings(spark, samples, model):
    unseen = spark.createDataFrame([*samples[0][3000:], *samples[1][3000:]], "value string, secret boolean")
    found = unseen.select("secret", (secrets.evidence(unseen["value"], model) >= secrets.EVIDENCE).alias("found")).collect()
    assert sum(r.secret == r.found for r in found) >= 0.98 * len(found)


def test_known_forms(spark, model):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, secrets string")
    got = {r.doc_id: r.secrets for r in secrets.with_secrets(docs.union(docs), model).collect()}
    assigned = re.compile(secrets.ASSIGNED, re.ASCII)
    for i, text in enumerate(TEXTS):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [(s.start, secrets.KINDS.index(s.kind), s.end) for s in got[i] if s.kind != "random"] == sorted(spans), i
        assert all(text[s.start:s.end] == s.value for s in got[i])


def test_random_strings_in_texts(spark, samples, model):
    chance, ordinary = samples[1][3100][0], samples[0][3100][0]
    row = secrets.with_secrets(spark.createDataFrame([(f"été {ordinary} {chance}",)], "text string"), model).first()
    assert [(s.kind, s.value) for s in row.secrets] == [("random", chance)]


def test_samples(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {(r.value, r.secret) for r in secrets.labelled_samples(docs).collect()}
    assert ("AKIAABCDEFGHIJKL", True) in found and ("abcdefgh", True) in found
    assert not any(v == "abcdefgh" for v, secret in found if not secret)
    assert len(secrets.trained(secrets.labelled_samples(docs.limit(0)))) == len(secrets.ALPHABET) ** 2
