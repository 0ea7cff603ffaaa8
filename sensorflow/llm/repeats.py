"""Removing long word sequences that have already occurred in an earlier document or place.

Two suffixes of the texts that share their first ``window`` words are a repeat.  No suffix tree is
built: as the length is fixed, equal hashes of these words tell it.  Suffixes are parted by a prefix
into groups that fit in memory, and each group is searched on its own:

* The prefix of a suffix ends with the smallest ``GRAM``-word sequence, by hash, among its first
  ``window`` words.  So it is 8 to 20 words long, equal suffixes have equal prefixes, and about seven
  neighbouring suffixes share the sequence that ends it and travel together.
* A sequence that is followed or preceded by so many different words that its group would be too
  large is extended: its suffixes are parted by all their ``window`` words.
* In a group, suffixes are sorted by their prefix and a 64-bit hash of their first ``window`` words.
  Equal ones are the repeats; all but the earliest mark their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import texts_as_bytes

GRAM = 8
#: Text that is hashed at once, in bytes, and words whose suffixes a task sends at once.
PIECE_BYTES, FLUSH_WORDS = 1 << 20, 1_000_000
#: Suffixes of about this many bytes of text go to one group.
GROUP_TEXT_BYTES = 16 << 20
#: Text below one run of suffixes, in bytes; the most sequences that are extended; and of how many rare ones one is counted for all.
RUN_TEXT_BYTES, MOST_CROWDED, COUNTED = 40, 1 << 20, 64

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)
BASES = [0x9E3779B97F4A7C17, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93]


class Powers:
    """Powers of an odd number modulo 2**64 and their inverses, for hashes of slices."""

    def __init__(self, base: int):
        self.base, self.back = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def slices(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of values[start:end] for each pair, equal for equal slices."""
        if len(values) >= len(self.up):
            n = 1 << (len(values) + 1).bit_length()
            self.up, self.down = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, b)))) for b in (self.base, self.back))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * self.up[: len(values)])))
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: list[bytes], powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and each text's number of words."""
    line = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = SPACE[line]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return powers.slices(BYTE_VALUES[line], starts, ends), np.diff(np.searchsorted(starts, offsets))


def pieces(texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], bool]]:
    """Texts in lists of about ``PIECE_BYTES``; a longer text comes alone, cut at white space.

    The flag says that the first text of the list goes on the last one of the list before.
    """
    held, size = [], 0
    for text in texts:
        if size and size + len(text) > PIECE_BYTES:
            yield held, False
            held, size = [], 0
        if len(text) <= PIECE_BYTES:
            held.append(text)
            size += len(text) + 1
            continue
        at = 0
        while at < len(text):
            cut = re.compile(rb"[\t-\r ]").search(text, at + PIECE_BYTES)
            end = cut.end() if cut else len(text)
            yield [text[at:end]], at > 0
            at = end
    if held:
        yield held, False


class Suffixes:
    """Finds the prefixes of suffixes and hashes of their first ``window`` words."""

    def __init__(self, window: int):
        self.window, self.gram = window, min(GRAM, window)
        self.bytes, self.words, self.whole = map(Powers, BASES)

    def of(self, ids: np.ndarray, texts: list[bytes]) -> Iterator[dict[str, np.ndarray]]:
        """One entry for each run of suffixes below one prefix: gram, doc, start, n; ``check``: one for each suffix."""
        held, counts = [], []
        for part, goes_on in pieces(texts):
            hashes, n = word_hashes(part, self.bytes)
            if counts and not goes_on and sum(map(len, held)) >= FLUSH_WORDS // 16:
                yield self.runs(ids[: len(counts)], np.concatenate(held), np.array(counts))
                ids, held, counts = ids[len(counts):], [], []
            held.append(hashes)
            if goes_on:
                counts[-1] += int(n[0])
            else:
                counts += n.tolist()
        if counts:
            yield self.runs(ids, np.concatenate(held), np.array(counts))

    def runs(self, ids: np.ndarray, words: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        ends = np.cumsum(counts)
        n = max(0, len(words) - self.window + 1)
        at = np.arange(len(words) + 1)
        low = self.words.slices(words, at[: len(words) - self.gram + 1], at[self.gram:]) if n else np.zeros(0, np.uint64)
        arg, span = at[: len(low)], 1
        least, wide = low, self.window - self.gram + 1
        while span < wide and n:  # the leftmost smallest gram of each window, by spans that double
            step = min(span, wide - span)
            right = least[step:] < least[:-step]
            least, arg = np.where(right, least[step:], least[:-step]), np.where(right, arg[step:], arg[:-step])
            span += step
        doc = np.repeat(np.arange(len(ids)), counts)[:n]
        start = np.flatnonzero(at[:n] + self.window <= ends[doc])
        new = np.diff(arg[start], prepend=-1) != 0
        first = np.flatnonzero(new)
        s = start[first]
        return {"gram": least[s], "doc": ids[doc[s]], "start": (s - (ends - counts)[doc[s]]).astype(np.uint32),
                "n": np.diff(np.append(first, len(start))).astype(np.uint32),
                "check": self.whole.slices(words, start, start + self.window)}


def merged(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def later_leaves(x: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which suffixes (by row of ``check``) have an earlier equal; their documents and starts."""
    order = np.argsort(x["gram"])
    same = np.diff(x["gram"][order]) == 0
    shared = np.zeros(len(order), dtype=bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    runs = np.flatnonzero(shared)  # a prefix with one run below it is a leaf
    n = x["n"][runs].astype(np.int64)
    run = np.repeat(runs, n)
    within = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    row = (np.cumsum(x["n"].astype(np.int64)) - x["n"])[run] + within
    gram, check, doc, start = x["gram"][run], x["check"][row], x["doc"][run], x["start"][run] + within
    order = np.lexsort((start, doc, check, gram))
    gram, check, doc, start, row = gram[order], check[order], doc[order], start[order], row[order]
    fork = np.ones(len(order), dtype=bool)
    fork[1:] = (gram[1:] != gram[:-1]) | (check[1:] != check[:-1])
    top = np.maximum.accumulate(np.where(fork, np.arange(len(order)), 0))
    late = (doc != doc[top]) | (start != start[top])  # a repeated row of a document is no earlier place
    return row[late], doc[late], start[late]


def marks(doc: np.ndarray, start: np.ndarray, groups: int) -> pa.RecordBatch:
    """The starts of repeats, packed by group of documents; such groups have negative numbers."""
    part = (mixed(doc.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, doc, start = part[order], doc[order].astype(np.int64), start[order].astype(np.uint32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    data = [doc[s:e].tobytes() + start[s:e].tobytes() for s, e in zip(first, [*first[1:], len(part)], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(-1 - part[first]), pa.array(data, pa.binary())], ["part", "data"])


def starts_by_document(packs: list[bytes]) -> pa.RecordBatch:
    """One row for each document with all starts that ``marks`` has packed for it."""
    sizes = [len(p) // 12 for p in packs]
    doc = np.concatenate([np.frombuffer(p, np.int64, n) for p, n in zip(packs, sizes, strict=True)])
    start = np.concatenate([np.frombuffer(p, np.uint32, n, 8 * n) for p, n in zip(packs, sizes, strict=True)])
    order = np.argsort(doc, kind="stable")
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
    ends = np.append(first, len(doc)).astype(np.int64) * 4
    data = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(start)])
    return pa.RecordBatch.from_arrays([pa.array(doc[first]), data.cast(pa.binary())], ["doc_id", "starts"])


FIELDS = {"gram": np.uint64, "doc": np.int64, "start": np.uint32, "n": np.uint32, "check": np.uint64}


def packed(x: dict[str, np.ndarray]) -> bytes:
    """The columns of some runs; ids as steps, and bytes of equal rank together, as they then compress well."""
    x = x | {"doc": np.diff(x["doc"], prepend=0)}
    planes = [x[k].astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes() for k, kind in FIELDS.items()]
    return np.array([len(x["gram"]), len(x["check"])], dtype=np.int64).tobytes() + b"".join(planes)


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    runs, checks = np.frombuffer(data, np.int64, 2).tolist()
    at, x = 16, {}
    for k, kind in FIELDS.items():
        n, width = checks if k == "check" else runs, np.dtype(kind).itemsize
        x[k] = np.ascontiguousarray(np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T).view(kind).reshape(-1)
        at += n * width
    return x | {"doc": np.cumsum(x["doc"])}


def sent(x: dict[str, np.ndarray], groups: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes by group; those with an earlier equal in the same task are marked here and stay."""
    late, doc, start = later_leaves(x)
    if len(doc):
        yield marks(doc, start, groups)
    keep = np.ones(len(x["check"]), dtype=bool)
    keep[late] = False
    run = np.repeat(np.arange(len(x["gram"])), x["n"])
    within = np.arange(len(run)) - (np.cumsum(x["n"].astype(np.int64)) - x["n"])[run]
    alone = np.zeros(len(run), dtype=bool)  # parted by all their words
    if len(crowded):
        place = np.minimum(np.searchsorted(crowded, x["gram"]), len(crowded) - 1)
        alone = (crowded[place] == x["gram"])[run]
    head = keep & (np.diff(run, prepend=-1).astype(bool) | ~np.concatenate(([False], keep[:-1])) | alone)
    first, check = np.flatnonzero(head), x["check"][keep]
    n = np.diff(np.append(np.cumsum(keep)[first] - 1, len(check)))
    gram = x["gram"][run[first]]
    part = np.where(alone[first], mixed(gram ^ x["check"][first]), gram) % np.uint64(groups)
    rows = np.repeat(part, n)
    runs_by, checks_by = np.argsort(part, kind="stable"), np.argsort(rows, kind="stable")
    y = {"gram": gram, "doc": x["doc"][run[first]], "start": x["start"][run[first]] + within[first], "n": n}
    y = {k: v[runs_by] for k, v in y.items()} | {"check": check[checks_by]}
    for p in np.unique(part).tolist():
        a, b = np.searchsorted(part[runs_by], [p, p + 1])
        c, d = np.searchsorted(rows[checks_by], [p, p + 1])
        data = packed({k: v[c:d] if k == "check" else v[a:b] for k, v in y.items()})
        yield pa.RecordBatch.from_arrays([pa.array([p], pa.int64()), pa.array([data], pa.binary())], ["part", "data"])


def suffix_chunks(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[dict[str, np.ndarray]]:
    """The suffixes of a task's documents, about ``FLUSH_WORDS`` at once."""
    finder, held, n = Suffixes(window), [], 0
    for batch in batches:
        for part in finder.of(batch.column(0).to_numpy(), texts_as_bytes(batch.column(1))):
            held.append(part)
            n += len(part["check"])
            if n >= FLUSH_WORDS:
                yield merged(held)
                held, n = [], 0
    if held:
        yield merged(held)


def crowded_sequences(rows: DataFrame, window: int, limit: int) -> np.ndarray:
    """Sorted hashes of the sequences that end the prefix of about ``limit`` runs of suffixes or more.

    However the runs of a sequence are spread over tasks, it is found: a chunk sends its count n
    always if n is at least ``COUNTED``, else with a chance of n to ``COUNTED``, as that number, so sums
    come out right on average.  They only decide how suffixes are dealt, never what is a repeat.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, x in enumerate(suffix_chunks(batches, window)):
            gram, n = np.unique(x["gram"], return_counts=True)
            chance = mixed(gram ^ mixed(np.array([TaskContext.get().partitionId() << 32 | i + 1], dtype=np.uint64)))
            sent = (chance >> np.uint64(32)) % np.uint64(COUNTED) < n.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(gram[sent].view(np.int64)), pa.array(np.maximum(n[sent], COUNTED))], ["gram", "n"])

    found = rows.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= limit)
    return np.sort(np.array([r.gram for r in found.select("gram").collect()], dtype=np.int64).view(np.uint64))


def dealt(packs: DataFrame) -> DataFrame:
    """Packs by group, with as many groups in each partition."""
    n = int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packs.repartitionById(n, F.pmod("part", F.lit(n)).cast("int")).sortWithinPartitions("part")


def repeat_starts(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, starts`` with the word numbers (uint32) at which a repeat of ``window`` words begins, for documents that have any."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // GROUP_TEXT_BYTES))
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    # A sequence is extended if it alone would fill a quarter of a group.  On tables of over 4 TB this
    # share grows with the table, so that the list of such sequences stays small.
    limit = max(GROUP_TEXT_BYTES // 4, total // MOST_CROWDED) // RUN_TEXT_BYTES
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_sequences(rows, window, limit))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in suffix_chunks(batches, window):
            yield from sent(x, groups, crowded.value)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, packs in by_part(batches):
            if part < 0:
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(packs), pa.int64()), pa.array(packs, pa.binary())], ["part", "data"])
            else:
                _, doc, start = later_leaves(merged([unpacked(p) for p in packs]))
                if len(doc):
                    yield marks(doc, start, groups)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packs in by_part(batches):
            yield starts_by_document(packs)

    packs = dealt(rows.mapInArrow(send, "part long, data binary"))
    packs = dealt(packs.mapInArrow(search, "part long, data binary"))
    return packs.mapInArrow(gather, "doc_id long, starts binary")


def by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """The packs of each group of a sorted partition."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for part, found in groupby(rows, key=itemgetter(0)):
        yield part, [data for _, data in found]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every document.

    A word goes if it lies in a sequence of ``window`` words that also starts earlier, in a
    document of a smaller id or earlier in the same one, judged on the texts as they came.
    ``kept`` has the other words, joined by single spaces.  Words are parted by ASCII white space.
    Null and empty texts have no words.  Rows that repeat a document are treated alike, and a
    row without an id stays whole and makes no other text a repeat.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, starts in zip(texts_as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                total.append(len(words))
                gone.append(0)
                if starts:
                    steps = np.zeros(len(words) + window + 1, dtype=np.int32)
                    at = np.unique(np.frombuffer(starts, np.uint32))
                    at = at[at < len(words)]
                    steps[at] += 1
                    steps[at + window] -= 1
                    stay = np.cumsum(steps)[: len(words)] == 0
                    gone[-1] = len(words) - int(stay.sum())
                    words = compress(words, stay.tolist())
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return (rows.join(repeat_starts(rows, window), "doc_id", "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
