"""Scoring the quality of documents from labels of whole documents.

A document is a bag of passages, and its label doesn't tell which passage earned it.  Each passage
is encoded, a gated attention layer weighs the passages, and the weighted sum is scored.  All three
parts learn together from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from sensorflow.llm.batches import texts_as_bytes
from sensorflow.llm.training import Adam, class_sample
from sensorflow.operators.enrich import bounded_broadcast

#: Bytes of a passage, and sizes of its code and of the attention layer.
PASSAGE, CODE, GATE = 512, 24, 16
#: Labelled documents of each class to learn from, at most so many passages of each, and training steps of 64 documents.
PER_CLASS, BAG, STEPS = 3000, 32, 1500
#: Kinds of bytes: white space, digits, small and capital letters, bytes outside ASCII, and marks by themselves or in groups.
KINDS = np.full(256, 15, dtype=np.int64)
for _kind, _bytes in enumerate((b" ", b"\n\r", b"\t\v\f", b"0123456789", bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(128, 256)),
                                b".", b",", b";:", b"!?", b"'\"`", b"()[]{}<>", b"|/\\_=+-~^", b"#$%&*@")):
    KINDS[list(_bytes)] = _kind
#: Slots that sequences of four bytes are dealt to; a text that repeats itself fills few.
SLOTS = 256
FEATURES = 16 * 16 + 3


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage of the texts, and each text's number of passages, at least one."""
    counts = np.array([max(1, -(-len(t) // PASSAGE)) for t in texts])
    n = int(counts.sum())
    line = np.zeros(n * PASSAGE, dtype=np.uint8)
    for text, at in zip(texts, (np.cumsum(counts) - counts).tolist(), strict=True):
        line[at * PASSAGE:at * PASSAGE + len(text)] = np.frombuffer(text, np.uint8)
    rows = line.reshape(n, PASSAGE)
    full = rows != 0
    base = np.arange(n)[:, None]
    kind = KINDS[rows]
    pairs = np.bincount((base * 257 + np.where(full[:, 1:], kind[:, :-1] * 16 + kind[:, 1:], 256)).ravel(), minlength=n * 257).reshape(n, 257)[:, :256]
    wide = rows.astype(np.uint32)
    four = (wide[:, :-3] | wide[:, 1:-2] << 8 | wide[:, 2:-1] << 16 | wide[:, 3:] << 24) * np.uint32(2654435761) >> np.uint32(24)
    slots = np.bincount((base * (SLOTS + 1) + np.where(full[:, 3:], four, SLOTS)).ravel(), minlength=n * (SLOTS + 1)).reshape(n, SLOTS + 1)[:, :SLOTS]
    size = np.maximum(full.sum(1), 1)
    rest = np.stack([(slots > 0).sum(1) / size, slots.max(1) / size, size / PASSAGE], axis=1)
    return np.concatenate([np.sqrt(pairs / size[:, None]), rest], axis=1).astype(np.float32), counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encodes passages, weighs them by gated attention and scores the weighted sum."""

    def __init__(self, seed: int = 42):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.code, self.look, self.gate = normal(FEATURES, CODE), normal(CODE, GATE), normal(CODE, GATE)
        self.weigh, self.out, self.bias = normal(GATE), normal(CODE), np.zeros(1, dtype=np.float32)

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        first = np.cumsum(counts) - counts
        doc = np.repeat(np.arange(len(counts)), counts)
        h = np.tanh(x @ self.code)
        look, gate = np.tanh(h @ self.look), sigmoid(h @ self.gate)
        weight = (look * gate) @ self.weigh
        weight = np.exp(weight - np.maximum.reduceat(weight, first)[doc])
        weight /= np.add.reduceat(weight, first)[doc]
        whole = np.add.reduceat(h * weight[:, None], first)
        return {"h": h, "look": look, "gate": gate, "weight": weight, "doc": doc, "whole": whole, "p": sigmoid(whole @ self.out + self.bias)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, seed: int = 42) -> None:
        """Learn from documents' passages and labels 0 or 1."""
        rng, adam = np.random.default_rng(seed), Adam([self.code, self.look, self.gate, self.weigh, self.out, self.bias], 0.005)
        classes = [np.flatnonzero(labels == c) for c in (0, 1) if (labels == c).any()]
        for _ in range(steps):
            pick = np.concatenate([rng.choice(c, 32) for c in classes])
            x, counts = np.concatenate([bags[i] for i in pick]), np.array([len(bags[i]) for i in pick])
            s = self.forward(x, counts)
            off = (s["p"] - labels[pick]) / len(pick)
            d_whole = (off[:, None] * self.out)[s["doc"]]
            d_weight = (d_whole * s["h"]).sum(1)
            d_weight = s["weight"] * (d_weight - np.bincount(s["doc"], s["weight"] * d_weight)[s["doc"]])
            both = d_weight[:, None] * self.weigh
            d_look, d_gate = both * s["gate"] * (1 - s["look"] ** 2), both * s["look"] * s["gate"] * (1 - s["gate"])
            d_h = d_whole * s["weight"][:, None] + d_look @ self.look.T + d_gate @ self.gate.T
            adam.step([x.T @ (d_h * (1 - s["h"] ** 2)), s["h"].T @ d_look, s["h"].T @ d_gate, (s["look"] * s["gate"]).T @ d_weight, s["whole"].T @ off, off.sum(keepdims=True)])


def trained(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_class: int = PER_CLASS) -> AttentionModel | None:
    """A model that has learnt from about ``per_class`` labelled documents of each class, or all of a smaller one.

    Of a very long document, ``BAG`` passages at equal distances are learnt from.  None if no document has a label.
    """
    sample = class_sample(labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where("_label in (0, 1)").distinct(), "_label", "_id", per_class)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in texts_as_bytes(batch.column(2)):
                cuts = range(0, max(1, len(text)), PASSAGE)
                cuts = [cuts[i] for i in np.unique(np.linspace(0, len(cuts) - 1, BAG).astype(int))]
                found.append(passage_features([b"".join(text[i:i + PASSAGE] for i in cuts)])[0].astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["id", "label", "bag"])

    rows = docs.join(bounded_broadcast(sample), F.col(id_col) == F.col("_id")).select(F.col("_id").cast("long"), "_label", F.col(text_col).cast("string"))
    found = sorted(rows.mapInArrow(run, "id long, label int, bag binary").collect())
    if not found:
        return None
    model = AttentionModel()
    model.fit([np.frombuffer(r[2], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found], np.array([r[1] for r in found]))
    return model


def with_quality(docs: DataFrame, model: AttentionModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for better texts.

    All passages of the whole text count.  Null and empty texts get the score of one empty passage,
    and every text 0.5 if there is no model.  Rows and other columns stay as they are, but for an
    own ``score``.
    """
    rows = docs.drop("score")
    at = rows.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            texts = texts_as_bytes(batch.column(at))
            scores, begin, size = [np.zeros(0)], 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text) + PASSAGE
                if net and (size >= 1 << 17 or i == len(texts)):
                    scores.append(net.forward(*passage_features(texts[begin:i]))["p"])
                    begin, size = i, 0
            score = np.concatenate(scores).astype(np.float64) if net else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields]).add("score", DoubleType()))
