"""Near-duplicate vectors found by improving a graph of neighbours.

Vectors that fall on the same sides of random planes are compared first and give each vector a list
of near ones.  Then the neighbours of every vector are compared with each other, as the neighbours
of neighbours are likely neighbours too, and lists keep the nearest, until they hardly change.  A
vector whose whole list lies above the threshold may have more links than the list holds, so its
list is enlarged to everything within reach of such links, compared in blocks.  A sample of vectors
compared with all others tells which share of their links was found; if too few, the search is widened.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import group_starts, whole_groups
from sensorflow.llm.components import connected_components
from sensorflow.llm.storage import stored

#: Neighbours in a list, sets of random planes, vectors compared in one block, and rounds at most.
NEIGHBOURS, PLANES, BLOCK, ROUNDS = 8, 6, 256, 4
#: Vectors that are compared with all others to measure recall, and the recall that is enough.
AUDIT, RECALL = 2000, 0.98
#: How many times as many neighbours, sets of planes and vectors in a block each search takes.
WIDTHS = (1, 2, 4, 8, 16)


def unit_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, unit``: each vector at length one as the bytes of its doubles; null for one without direction."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for v in batch.column(1):
                x = np.array(v.values.to_numpy(zero_copy_only=False), dtype=np.float64) if v.is_valid else np.zeros(0)
                top = np.abs(x).max() if len(x) else 0
                x = x / top if top and np.isfinite(x).all() else x[:0]
                found.append((x / np.linalg.norm(x) + 0.0).tobytes() if len(x) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["vec_id", "unit"])

    return rows.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")).mapInArrow(run, "vec_id long, unit binary")


def _planes(nodes: DataFrame, sets: int, bits: int) -> DataFrame:
    """``nodes`` with ``cells``: for each set of planes, on which side of each the vector lies."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            found = []
            for unit in batch.column(1).to_pylist():
                x = np.frombuffer(unit)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(len(x)).normal(size=(sets * bits, len(x)))
                sides = (planes[len(x)] @ x > 0).reshape(sets, bits)
                found.append((sides @ (1 << np.arange(bits)) * 100_000 + len(x)).tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["node", "unit", "cells"])

    return nodes.select("node", "unit").mapInArrow(run, "node long, unit binary, cells array<long>")


def _in_blocks(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``rows`` with ``part``, which splits each group of more than ``size`` rows by a hash of the node."""
    large = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("parts")).where("parts > 1")
    return rows.join(large, keys, "left").withColumn("part", F.pmod(F.xxhash64("node", *keys), F.coalesce("parts", F.lit(1)))).drop("parts")


def _compared(rows: DataFrame, keys: list[str], k: int, threshold: float) -> DataFrame:
    """``a, b, near``: for each vector of a group the ``k`` nearest others that are nearer than its ``floor``.

    Where that leaves out pairs at or above the threshold, further pairs join all that such pairs join.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, [*keys, "part"], 20_000):
            node, floor = table.column("node").to_numpy(), table.column("floor").to_numpy()
            units, starts, found = table.column("unit").to_pylist(), group_starts(table, [*keys, "part"]), []
            for s, e in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows], strict=True):
                length = len(units[s])
                rows_ = [i for i in range(s, e) if len(units[i]) == length]
                if len(rows_) < 2:
                    continue
                x = np.frombuffer(b"".join(units[i] for i in rows_)).reshape(len(rows_), -1)
                near, ids = x @ x.T, node[rows_]
                near[ids[:, None] == ids] = -2
                best = np.argpartition(-near, k - 1, axis=1)[:, :k] if len(rows_) > k else np.tile(np.arange(len(rows_)), (len(rows_), 1))
                value = np.take_along_axis(near, best, axis=1)
                i, j = np.nonzero(value > floor[rows_][:, None])
                found.append((ids[i], ids[best[i, j]], value[i, j]))
                if (linked := near >= threshold).sum() > (value[i, j] >= threshold).sum():
                    i, j = _tree(linked)
                    found.append((ids[i], ids[j], near[i, j]))
            if found:
                a, b, near = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near.round(12))], ["a", "b", "near"])

    return rows.repartition(*keys, "part").sortWithinPartitions(*keys, "part").select(*keys, "part", "node", "floor", "unit").mapInArrow(run, "a long, b long, near double")


def _tree(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join everything which the matrix links, each member reached once."""
    new, found = np.ones(len(linked), dtype=bool), []
    for start in range(len(linked)):
        if not new[start]:
            continue
        new[start], todo = False, [start]
        while todo:
            i = todo.pop()
            more = np.flatnonzero(linked[i] & new)
            new[more] = False
            found += [(i, j) for j in more.tolist()]
            todo += more.tolist()
    i, j = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return i, j


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each vector's pairs, and ``floor``, how near another one must be to get on the list."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["a"]):
            a, b, near = (table.column(c).to_numpy() for c in ("a", "b", "near"))
            order = np.lexsort((b, -near, a))
            a, b, near = a[order], b[order], near[order]
            new = np.ones(len(a), dtype=bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            a, b, near = a[new], b[new], near[new]
            first = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1])))
            n = np.diff(np.append(first, len(a)))
            keep = np.arange(len(a)) - np.repeat(first, n) < k
            floor = np.repeat(np.where(n >= k, near[np.minimum(first + k - 1, len(a) - 1)], -1.5), n)
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (a, b, near, floor)], ["a", "b", "near", "floor"])

    return pairs.repartition("a").sortWithinPartitions("a").mapInArrow(run, "a long, b long, near double, floor double")


def _links(nodes: DataFrame, threshold: float, width: int) -> DataFrame:
    """``a, b`` that join all vectors within reach of links at the threshold, as far as the search has found them."""
    n, k, sets, block = nodes.count(), NEIGHBOURS * width, PLANES * width, BLOCK * width
    bits = max(0, int(np.ceil(np.log2(max(1, n) / block * 2))))
    cells = stored(_planes(nodes, sets, bits), "cells").select("node", "unit", F.posexplode("cells").alias("planes", "cell"), F.lit(-1.5).alias("floor"))
    found = [stored(_compared(_in_blocks(cells, ["planes", "cell"], block), ["planes", "cell"], k, threshold), "near")]
    graph = stored(_nearest(found[0], k), "graph")
    for _ in range(ROUNDS):
        floors = graph.groupBy(F.col("a").alias("node")).agg(F.max("floor").alias("floor"))
        known = stored(nodes.select("node", "unit").join(floors, "node"), "known")
        both = graph.select(F.col("a").alias("center"), F.col("b").alias("node")).union(graph.select("b", "a")).union(graph.select("a", "a")).distinct()
        found.append(stored(_compared(_in_blocks(both, ["center"], block).join(known, "node"), ["center"], k, threshold), "near"))
        better = stored(_nearest(graph.select("a", "b", "near").union(found[-1]), k), "graph")
        changed = better.join(graph, ["a", "b"], "left_anti").agg(F.count("*"), F.count_if(F.col("near") >= threshold)).first()
        graph = better
        if changed[0] <= 0.01 * n * k or not changed[1]:  # few new neighbours, or none that are links
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.where(F.col("near") >= threshold).select("a", "b")


def _counted(nodes: DataFrame, parts: DataFrame, threshold: float) -> DataFrame:
    """``node, others``: links of each vector to others of its component, copies counted, by comparing blocks with blocks."""
    members = stored(nodes.join(parts, "node").select("node", "unit", "copies", "component"), "members")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / (4 * BLOCK)).alias("blocks"))
    rows = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = rows.select("component", F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("asks"), "node", "unit", "copies")
    right = rows.select("component", F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("asks"), "node", "unit", "copies")
    keys = ["component", "i", "j"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, 10_000):
            node, copies, asks = (table.column(c).to_numpy() for c in ("node", "copies", "asks"))
            units, starts = table.column("unit").to_pylist(), group_starts(table, keys)
            for s, e in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows], strict=True):
                x = np.frombuffer(b"".join(units[s:e])).reshape(e - s, -1)
                ask = asks[s:e].astype(bool)
                near = (x[ask] @ x[~ask].T >= threshold) & (node[s:e][ask][:, None] != node[s:e][~ask])
                yield pa.RecordBatch.from_arrays([pa.array(node[s:e][ask]), pa.array((near @ copies[s:e][~ask]).astype(np.int64))], ["node", "others"])

    found = left.union(right).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "node long, others long")
    return found.groupBy("node").agg(F.sum("others").alias("others"))


def _recall(nodes: DataFrame, counted: DataFrame, threshold: float) -> float:
    """The share of their links that the search has found for a bounded sample of vectors, by a hash of the node.

    It is the lower of two means over the sampled vectors that have links.  In one all vectors count
    alike; in the other a vector counts less the more links it has, so that each group has about
    the same weight and a large one doesn't hide what is missing in small ones.
    """
    sample = nodes.orderBy(F.xxhash64("node"), "node").select("node", "unit").limit(AUDIT).collect()
    asked = nodes.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in sample])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length: dict[int, list] = {}
        for node, unit in asked.value:
            by_length.setdefault(len(unit), []).append((node, unit))
        tables = {n: (np.array([r[0] for r in rows]), np.frombuffer(b"".join(r[1] for r in rows)).reshape(len(rows), -1)) for n, rows in by_length.items()}
        for batch in batches:
            node, copies, units = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            for n, (ids, x) in tables.items():
                rows = [i for i, u in enumerate(units) if len(u) == n]
                for s in range(0, len(rows), 1000):
                    part = rows[s:s + 1000]
                    near = (x @ np.frombuffer(b"".join(units[i] for i in part)).reshape(len(part), -1).T >= threshold) & (ids[:, None] != node[part])
                    links = near @ copies[part]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[links > 0]), pa.array(links[links > 0])], ["node", "links"])

    true = nodes.select("node", "copies", "unit").mapInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    share, weight = F.least(F.lit(1.0), F.coalesce("others", F.lit(0)) / F.col("links")), 1 / (F.col("links") + 1)
    means = true.join(counted, "node", "left").agg(F.avg(share), F.sum(share * weight) / F.sum(weight)).first()
    return 1.0 if means[0] is None else min(means)


def linked_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Two vectors are linked if their cosine, in double precision, is at least ``threshold``.
    ``component_id`` is the smallest id within reach and ``kept`` marks its row.  Every counted link
    is exact; the search may miss some, and is widened until it finds ``RECALL`` of a sample's.  If
    the widest search finds less, an error is raised.
    Equal vectors are compared once.  A vector that is null, empty, zero or holds null or non-finite
    numbers is linked with nothing, nor are vectors of different lengths, nor rows without an id.
    """
    units = stored(unit_vectors(rows, id_col, vector_col), "units")
    nodes = stored(units.where("unit is not null and vec_id is not null").groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    for width in WIDTHS:
        parts = stored(connected_components(_links(nodes, threshold, width)), "components")
        counted = stored(_counted(nodes, parts, threshold), "counts")
        recall = _recall(nodes, counted, threshold)
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"the widest search found only {recall:.3f} of the links of a sample of vectors")
    named = stored(nodes.join(parts, "node", "left").join(counted, "node", "left").select(
        "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "named")
    known = F.col("vec_id").isNotNull() & F.col("n_links").isNotNull()
    return units.join(named, "unit", "left").select(
        "vec_id", F.when(known, F.col("n_links")).otherwise(F.lit(0)).alias("n_links"),
        F.when(known, F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
