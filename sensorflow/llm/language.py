"""Telling a text's language with a small convolutional network over its bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from sensorflow.llm.training import Adam, class_sample

#: Bytes of a window, filters of each width, and the widths in bytes.
WINDOW, FILTERS, WIDTHS = 256, 12, (2, 3, 4)
#: Labelled documents for each language that the network learns from, and training steps of 64 windows.
PER_LANGUAGE, STEPS = 1000, 1500
UNKNOWN = "und"
#: What a network answers for text that is no language, if it has learnt to.  Both are codes of ISO 639.
NO_LANGUAGE = "zxx"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals like ½, ² and Ⅷ aren't."""
    return any(map(str.isalpha, text))


def scrambled(text: str, rng: np.random.Generator) -> str:
    """The text with its letters in random order; spaces, marks and digits stay in place."""
    letters = [c for c in text if c.isalpha()]
    rng.shuffle(letters)
    return "".join(letters.pop() if c.isalpha() else c for c in text)


def windows(text: str) -> np.ndarray:
    """The lower-case text's bytes in rows of ``WINDOW``; the last one is filled up with zeros."""
    data = text.lower().encode()
    n = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(n * WINDOW, b"\0"), dtype=np.uint8).reshape(n, WINDOW)


class ByteNetwork:
    """Filters of several widths over bytes, the greatest response of each, and a softmax over languages."""

    def __init__(self, languages: list[str], seed: int = 42):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, seed: int = 42) -> None:
        """Learn from windows ``x`` (byte rows) and their languages' numbers ``y``."""
        rng, adam = np.random.default_rng(seed), Adam([*self.filters, self.out, self.bias])
        for _ in range(steps):
            pick = rng.integers(0, len(x), 64)
            rows, best, top = x[pick], [], []
            for f in self.filters:
                n = WINDOW - len(f) + 1
                response = sum(f[i][rows[:, i:i + n]] for i in range(len(f)))
                best.append(response.argmax(1))
                top.append(response.max(1))
            hidden = np.concatenate(top, axis=1)
            p = softmax(hidden @ self.out + self.bias)
            p[np.arange(64), y[pick]] -= 1
            p /= 64
            back = np.split(p @ self.out.T, len(WIDTHS), axis=1)
            gradients = []
            for f, at, g in zip(self.filters, best, back, strict=True):  # only the greatest response of a filter learns
                gradients.append(change := np.zeros_like(f))
                for i in range(len(f)):
                    np.add.at(change[i], (np.take_along_axis(rows, at + i, axis=1), np.arange(FILTERS)), g)
            adam.step([*gradients, hidden.T @ p, p.sum(0)])
        self.pairs = None

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of each language for each window.  Filters are looked up by pairs of bytes."""
        if getattr(self, "pairs", None) is None:
            pair = lambda a, b: (a[:, None] + b[None]).reshape(1 << 16, FILTERS)
            zero = np.zeros((256, FILTERS), dtype=np.float32)
            self.pairs = [[pair(f[i], f[i + 1] if i + 1 < len(f) else zero) for i in range(0, len(f), 2)] for f in self.filters]
        found = []
        for s in range(0, len(x), 128):
            rows = np.pad(x[s:s + 128], ((0, 0), (0, 1))).astype(np.int32)
            code = rows[:, :-1] * 256 + rows[:, 1:]
            top = []
            for f, tables in zip(self.filters, self.pairs, strict=True):
                n = WINDOW - len(f) + 1
                response = tables[0].take(code[:, :n], axis=0)
                for i, table in enumerate(tables[1:], 1):
                    response += table.take(code[:, 2 * i:2 * i + n], axis=0)
                top.append(response.max(1))
            found.append(softmax(np.concatenate(top, axis=1) @ self.out + self.bias))
        return np.concatenate(found)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def trained(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE,
            reject: bool = False, seed: int = 42) -> ByteNetwork | None:
    """A network that has learnt from a piece of each of at most about ``per_language`` documents a language.

    The piece lies anywhere in the text, by a hash of the id.  None if no row has a language and a text.
    With ``reject``, the network also learns to answer ``NO_LANGUAGE``, from as many scrambled pieces
    as a language has.
    """
    sample = class_sample(rows.where(F.col(text_col).rlike(r"\p{L}")), lang_col, id_col, per_language)
    place = F.pmod(F.xxhash64(F.lit(7), id_col), F.greatest(F.lit(1), F.length(text_col) - WINDOW)).cast("int") + 1
    found = sorted(sample.select(id_col, lang_col, F.substring(F.col(text_col), place, F.lit(4 * WINDOW))).collect(), key=lambda r: (r[0], r[2]))
    found = [r for r in found if has_letter(r[2])]
    if not found:
        return None
    pieces = [(r[1], r[2]) for r in found]
    if reject:
        rng = np.random.default_rng(seed)
        pieces += [(NO_LANGUAGE, scrambled(text, rng)) for _, text in pieces[::len({lang for lang, _ in pieces})]]
    network = ByteNetwork(sorted({lang for lang, _ in pieces}))
    parts = [windows(text) for _, text in pieces]
    lengths = [len(p) for p in parts]
    network.fit(np.concatenate(parts), np.repeat([network.languages.index(lang) for lang, _ in pieces], lengths))
    return network


def languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its score in two columns.

    Each window of the whole text is scored, and the language of the highest mean probability wins,
    the first by name among equals.  Texts that are null or have no letter are ``und`` with a score
    of 0, and so are all texts if there is no network.  A network that has learnt to reject answers
    ``NO_LANGUAGE`` for text that looks like letters in random order.  All columns and rows stay as they are, but
    for own columns of these two names.
    """
    rows = docs.drop(lang_col, score_col)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    at = rows.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            texts = batch.column(at).to_pylist()
            known = [i for i, t in enumerate(texts) if net and t and has_letter(t)]
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            held, size = [], 0
            for k, i in enumerate(known):  # several short texts at once, a long one in parts
                held.append((i, windows(texts[i])))
                size += len(held[-1][1])
                if size >= 1024 or k == len(known) - 1:
                    p = net.scores(np.concatenate([w for _, w in held]))
                    counts = np.array([len(w) for _, w in held])
                    mean = np.add.reduceat(p.astype(np.float64), np.cumsum(counts) - counts) / counts[:, None]
                    which = [j for j, _ in held]
                    names[which] = np.array(net.languages, dtype=object)[mean.argmax(1)]
                    scores[which] = np.clip(mean.max(1), 0, 1)
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, lang_col, score_col])

    schema = StructType([*rows.schema.fields]).add(lang_col, StringType()).add(score_col, DoubleType())
    return rows.mapInArrow(run, schema)
