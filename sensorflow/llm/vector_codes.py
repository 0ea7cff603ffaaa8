"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so that codebooks and errors are exact and don't depend on how rows
are spread over tasks.  The nearest entry is found through lists of each entry's neighbours, sorted
by distance: a nearer entry's own list is followed next, and entries more than twice as far from the
current one as the part itself can't be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from sensorflow.operators.enrich import bounded_broadcast

#: Steps between two whole numbers of a component.
SCALE = 4096
#: Greatest component, in steps, whose squared distances fit 64 bits.
LIMIT = 1 << 27


class Codebook:
    """The entries of one part, each with all entries sorted by their distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the number of its nearest entry, the lowest among equals, and the squared distance."""
        n, size = len(points), len(self.entries)
        best, place = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((n, size), dtype=bool)
        seen[:, 0] = True
        open_ = np.arange(n)
        while len(open_):
            # The distances are squared, so twice as far is four times as much.
            open_ = open_[self.gaps[best[open_], place[open_]] <= 4 * distance[open_]]
            entry = self.order[best[open_], place[open_]]
            place[open_] += 1
            new = ~seen[open_, entry]
            rows, entry = open_[new], entry[new]
            seen[rows, entry] = True
            found = ((points[rows] - self.entries[entry]) ** 2).sum(1)
            nearer = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], place[rows] = entry[nearer], found[nearer], 0
            open_ = open_[place[open_] < size]
        return best, distance


def usable(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds only finite numbers."""
    return rows.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _whole(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers of steps, rounded down."""
    values = np.floor(vectors.astype(np.float64) * SCALE)
    if values.size and np.abs(values).max() >= LIMIT:
        raise ValueError(f"a component of {LIMIT // SCALE} or more is too large for exact distances")
    return values.astype(np.int64)


def _steps(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    return _whole(column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def trained(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6) -> list[Codebook]:
    """One codebook for each part of the vectors, in order; none if no vector can be cut into ``parts``.

    Codebooks begin with the parts of the smallest ids.  Every round takes all vectors: each entry moves
    to the rounded-down mean of the parts it is nearest to, and entries without parts stay.  The most
    frequent length counts, the smaller among equals; vectors of other lengths are left out.
    """
    rows = usable(rows, vector_col)
    size = F.size(vector_col)
    length = rows.where((size > 0) & (size % parts == 0)).groupBy(size.alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return []
    vectors = rows.where(size == length[0]).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = [Codebook(part) for part in np.split(_whole(np.array([r["vector"] for r in first])), parts, axis=1)]
    for _ in range(rounds):
        books = _moved(vectors.select("vector"), books)
    return books


def _moved(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Each entry at the mean of the parts it is nearest to.  Tasks return sums, never rows."""
    size, width = books[0].entries.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), size, width + 1), dtype=np.int64)  # the last place counts the parts
        for batch in batches:
            for total, book, part in zip(sums, books, np.split(_steps(batch.column(0)), len(books), axis=1), strict=True):
                np.add.at(total, book.nearest(part)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel()})

    sums = np.zeros((len(books), size, width + 1), dtype=np.int64)
    for place, total in vectors.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums.flat[place] = total
    counts = sums[:, :, -1:]
    return [Codebook(np.where(n > 0, total[:, :-1] // np.maximum(n, 1), book.entries)) for total, n, book in zip(sums, counts, books, strict=True)]


def with_codes(rows: DataFrame, books: list[Codebook], vector_col: str = "embedding", code_col: str = "code", error_col: str = "error") -> DataFrame:
    """The rows with a usable vector, with its code and error in place of the vector.

    A code has two hex digits for each part, the number of the nearest entry; the error is the sum of
    the squared distances, in steps.  Both are null for vectors of another length than the codebooks'.
    Repeated rows stay.  Other columns stay, except for own ones named like the two new ones.
    """
    kept = usable(rows, vector_col).drop(code_col, error_col)
    others = [f for f in kept.schema.fields if f.name != vector_col]
    schema = StructType([*others]).add(code_col, StringType()).add(error_col, LongType())
    length = sum(book.entries.shape[1] for book in books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.num_columns - 1)
            fits = (vectors.value_lengths().to_numpy(zero_copy_only=False) == length) & bool(books)
            codes, errors = np.full(batch.num_rows, None, dtype=object), np.zeros(batch.num_rows, dtype=np.int64)
            if fits.any():
                found = [book.nearest(part) for book, part in zip(books, np.split(_steps(vectors.filter(pa.array(fits))), len(books), axis=1), strict=True)]
                codes[fits] = [row.tobytes().hex() for row in np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)]
                errors[fits] = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(errors, mask=~fits)], names=schema.fieldNames())

    return kept.select(*[F.col(f"`{f.name}`") for f in others], vector_col).mapInArrow(run, schema)


def with_group_error(coded: DataFrame, group_col: str, error_col: str = "error", total_col: str = "group_error") -> DataFrame:
    """``coded`` with the summed error of all rows of the same group; rows without a group are one."""
    sums = coded.groupBy(F.col(group_col).alias("_group")).agg(F.sum(error_col).alias(total_col))
    return coded.drop(total_col).join(bounded_broadcast(sums), F.col(group_col).eqNullSafe(F.col("_group"))).drop("_group")


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all components of all entries, in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()
