"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.batches import group_starts, texts_as_bytes, whole_groups
from sensorflow.llm.components import connected_components
from sensorflow.llm.storage import stored

SEED = 42
BITS = 64
#: For each byte value, its bits from the lowest to the highest.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z become lower case, words are parted by ASCII white space, and shingles count as often as
    they occur.  A text of fewer words is one shingle; a text without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], SEED) for s, e in zip(
        starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist(), strict=True)], dtype=np.uint64)
    spread = hashes.view(np.uint8).reshape(-1, 8)  # bytes from the lowest to the highest
    counts = np.concatenate([np.bincount(spread[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` of every document; ``fp`` is the fingerprint as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in texts_as_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def ball_keys(bits: int = BITS, radius: int = 3) -> list[tuple[int, int, int]]:
    """Table of ``(mask number, mask, flip)`` whose keys ``fp & mask ^ flip`` meet for all pairs within ``radius`` bits.

    The bits are cut into ``radius`` blocks and each mask leaves one of them out.  Two fingerprints
    that differ differ in some block, and without it in at most ``radius - 1`` bits.  Each of both then
    emits all its variants within half of that distance, and their balls share a variant.  With a
    radius of 3 this takes 131 variants of one flipped bit or none, where balls over all 64 bits
    would need flips of two bits and 2,081 variants.
    """
    if not 1 <= radius <= 3:
        raise ValueError("the radius must be 1, 2 or 3")
    edges = [round(i * bits / radius) for i in range(radius + 1)]
    keys = []
    for k, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False)):
        mask = ((1 << bits) - 1) ^ ((1 << hi) - (1 << lo))
        keys += [(k, mask, 0)] + [(k, mask, 1 << i) for i in range(bits) if radius > 1 and mask >> i & 1]
    return keys


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _forest(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that join all fingerprints of a group which such links join, without cycles."""
    parent = list(range(len(fps)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found = []
    for i in range(1, len(fps)):
        for j in np.flatnonzero(np.bitwise_count(fps[:i] ^ fps[i]) <= radius).tolist():
            if (x := root(i)) != (y := root(j)):
                parent[x] = y
                found.append((i, j))
    return found


def close_fingerprints(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` between nodes (``node, fp``, each fingerprint once) within ``radius`` bits.

    Enough links are returned to join everything that is within reach, at most one less than the
    members of each group of colliding variants, and none between fingerprints farther apart.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["part", "variant"]):
            node, fp = table.column("node").to_numpy(), table.column("fp").to_numpy().view(np.uint64)
            starts = group_starts(table, ["part", "variant"])
            sizes = np.diff(np.append(starts, table.num_rows))
            pair = starts[sizes == 2]
            pair = pair[np.bitwise_count(fp[pair] ^ fp[pair + 1]) <= radius]
            a, b = [node[pair]], [node[pair + 1]]
            for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                links = np.array(_forest(fp[s:s + n], radius), dtype=np.int64).reshape(-1, 2)
                a.append(node[s + links[:, 0]])
                b.append(node[s + links[:, 1]])
            a, b = np.concatenate(a), np.concatenate(b)
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    variants = F.array(*[F.struct(F.lit(k).alias("part"), F.lit(_signed(m)).alias("mask"), F.lit(_signed(x)).alias("flip"))
                         for k, m, x in ball_keys(BITS, radius)])
    spread = nodes.select("node", "fp", F.explode(variants).alias("v")).select(
        F.col("v.part").cast("int").alias("part"), F.col("fp").bitwiseAND(F.col("v.mask")).bitwiseXOR(F.col("v.flip")).alias("variant"), "node", "fp")
    return (spread.repartition("part", "variant").sortWithinPartitions("part", "variant", "fp")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id within reach.  Equal fingerprints are collapsed before
    variants are made, so thousands of copies cost as much as one.  Null and empty texts have
    fingerprint 0 and are linked like any others.  A row without an id is returned with its
    fingerprint and the component of the other rows that have it (null if there are none).
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    parts = connected_components(close_fingerprints(nodes.where("node is not null"), max_bits))
    named = stored(nodes.join(parts, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")), "named")
    return rows.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of the smallest id.

    A row that repeats another's id and text goes.  Rows without an id belong to no group and stay,
    each text once.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    mark = F.coalesce(F.xxhash64(text_col), F.lit(0))
    rows = docs.withColumn("_mark", mark).withColumn("_key", F.coalesce(F.col(id_col).cast("long"), "_mark"))
    last = F.lag("_mark").over(Window.partitionBy("_key").orderBy("_mark"))
    rows = rows.withColumn("_last", last).where("_last is null or _last != _mark")
    return rows.join(copies, (F.col("_key") == F.col("_copy")) & F.col(id_col).isNotNull(), "left_anti").drop("_mark", "_key", "_last")
