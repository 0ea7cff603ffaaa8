"""Learnt models by held-out accuracy, tokens and chats by exact round trips, vectors by brute force."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm import chat, language, neighbours, quality, token_counts
from sensorflow.llm.training import held_out
from sensorflow.sources import read_table


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "documents")


def test_language(spark, docs):
    network = language.trained(docs.where(~held_out(F.col("doc_id"))), per_language=150)
    rows = language.languages(docs.where(held_out(F.col("doc_id"))), network).collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    odd = spark.createDataFrame([(None, None, 1), (1, "", 1), (2, "12 !?", 1), (2, "½ ² ③ Ⅷ", 1), (3, "é", 1), (4, "the of and " * 50_000, 1)], "doc_id long, text string, score int")
    got = language.languages(odd, network).collect()
    assert [r.lang_pred == "und" for r in got] == [True] * 4 + [False] * 2 and all(0 <= r.score <= 1 for r in got)
    assert language.trained(docs.limit(0)) is None and language.languages(odd, None).where("lang_pred != 'und'").count() == 0


def test_quality(spark, docs, data_root):
    labels = read_table(spark, str(data_root / "sf0.01"), "labels")
    model = quality.trained(docs, labels.where(~held_out(F.col("doc_id"))))
    rows = quality.with_quality(docs.join(labels.where(held_out(F.col("doc_id"))), "doc_id"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in rows]) > 0.9
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (2, "word " * 200_000, "x")], "doc_id long, text string, score string")
    got = quality.with_quality(odd, model).collect()
    assert got[0].score == got[1].score and all(0 <= r.score <= 1 for r in got)
    assert quality.trained(docs, labels.limit(0)) is None and {r.score for r in quality.with_quality(odd, None).collect()} == {0.5}


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def test_tokens(spark, vocabulary, data_root):
    rng = random.Random(1)
    texts = [None, "", "a <|endoftext|>  b", "x" * 5000, "it's 12 é日本 \n\n  end ", *(r.text for r in read_table(spark, str(data_root / "odd"), "documents").limit(150).collect())]
    texts += ["".join(chr(rng.choice([32, 32, 10, 0x85, 0xA0, 0x2028, 39, 115, 65, 0xE9, 0x301, 0x4E2D, 0x1F600, 49, 0xB2, 46])) for _ in range(200)) for _ in range(50)]
    library = Tokenizer.from_file(str(vocabulary))
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    got = token_counts.with_token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    assert sorted(map(tuple, got)) == want


def test_chunks_of_a_long_text_are_spliced(vocabulary):
    encode, length = token_counts.encoder(vocabulary.read_text())
    rng = random.Random(2)
    text = "".join(rng.choice(["the ", "of ", "naïve ", "12", "  ", "\n", "!!", "<|endoftext|>", "Wort", "z" * 80]) for _ in range(4000))
    for chunk, overlap in ((100, 4), (1000, 50), (5000, 1000)):
        assert token_counts.count_long(text, encode, length, chunk, overlap) == len(encode(text))
    assert token_counts.count_long("x" * 3000, encode, length, 100, 4) == len(encode("x" * 3000))  # no stable place at all


def test_chats_round_trip(spark):
    #: Made-up turns, some of which imitate the template's control strings or escapes.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>\n", "\\<|", "<|", "<\\\\|x", "", None, "plain\n\ntext", "%0A%25"]
    rows = [(i, t, role, text, "x") for i in range(6) for t, (role, text) in enumerate(
        [("system", "s")] * (i % 2) + [(r, random.Random(i * 10 + k).choice(texts)) for k in range(i) for r in ("user", "assistant")])]
    rows += [(7, 0, "assistant", "first", "x"), (7, None, None, None, "x"), (7, 0, "assistant", "first", "x"), (8, 1, "odd\nrole%", "a", "x"), (None, 1, "user", "b", "x")]
    got = {r.conv_id: r for r in chat.read_back(chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, valid string"))).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((-1 if r[1] is None else r[1]), r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        assert [tuple(t) for t in got[conv].turns] == [(r, t) for _, r, t in turns]
        assert got[conv].learned == "".join(t for _, r, t in turns if r == "assistant")
    assert all(got[i].valid for i in range(1, 6)) and not got[7].valid and not got[8].valid


def test_linked_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(250, 16))
    crowd = base[0] + 0.05 * rng.normal(size=(400, 16))  # more links than a list of neighbours holds
    near = base[1:60] + 0.1 * rng.normal(size=(59, 16))
    vectors = [*np.concatenate([base, crowd, near]).astype(np.float32).tolist(), *[base[5].astype(np.float32).tolist()] * 30]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3, [None] + [1.0] * 15]
    rows = [(i, v, i) for i, v in enumerate([*vectors, *odd])]
    got = {r.vec_id: r for r in neighbours.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int")).collect()}
    x = np.array(vectors, dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    assert np.mean([got[i].n_links == linked[i].sum() - 1 for i in range(len(x))]) > 0.98
    assert all(got[i].n_links <= linked[i].sum() - 1 for i in range(len(x)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(vectors), len(rows)))
    assert neighbours.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_recall_counts_small_groups_as_much_as_a_dense_one(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(51, 32))
    crowd = base[0] + 0.02 * rng.normal(size=(300, 32))
    vectors = np.concatenate([crowd, base[1:], base[1:] + 0.05 * rng.normal(size=(50, 32))])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    nodes = neighbours.unit_vectors(rows, "vec_id", "embedding").select(F.col("vec_id").alias("node"), F.lit(1).cast("long").alias("copies"), "unit")
    dense = spark.range(300).select(F.col("id").alias("node"), F.lit(299).cast("long").alias("others"))
    pairs = spark.range(300, 400).select(F.col("id").alias("node"), F.lit(1).cast("long").alias("others"))
    assert neighbours._recall(nodes, dense, 0.95) < 0.1
    assert neighbours._recall(nodes, pairs, 0.95) < 0.3
    assert neighbours._recall(nodes, dense.union(pairs), 0.95) == 1
    monkeypatch.setattr(neighbours, "_recall", lambda *_: 0.9)
    monkeypatch.setattr(neighbours, "WIDTHS", (1,))
    with pytest.raises(RuntimeError, match="widest search"):
        neighbours.linked_vectors(rows)


def test_links_behind_nearer_neighbours_still_join(spark):
    angles = np.arccos(0.96) * np.arange(3)  # each is linked with the next one only
    rows = [(1, i, 0, 0.99, np.array([np.cos(a), np.sin(a)]).tobytes()) for i, a in enumerate(angles)]
    near = neighbours._compared(spark.createDataFrame(rows, "center long, node long, part long, floor double, unit binary"), ["center"], 8, 0.95)
    assert {tuple(sorted((r.a, r.b))) for r in near.collect()} == {(0, 1), (1, 2)}
