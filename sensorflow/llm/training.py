"""Bounded samples of labelled rows, and the optimiser that the small models here share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: Column) -> Column:
    """True for the quarter of ids that no model may learn from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def class_sample(rows: DataFrame, label_col: str, id_col: str, per_class: int, seed: int = 42) -> DataFrame:
    """About ``per_class`` rows of each label, or all of a smaller class, by a seeded hash of the id.

    The labels are counted first; there is one small row for each on the driver.
    """
    rows = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    counts = rows.groupBy(label_col).count().collect()
    place = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 40))
    share = F.lit(None).cast("long")
    for value, n in counts:
        share = F.when(F.col(label_col) == value, int(min(1, per_class / n) * (1 << 40))).otherwise(share)
    return rows.where(place < share)


class Adam:
    """Gradient steps of adapted size for a list of arrays, which change in place."""

    def __init__(self, weights: list[np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.n = weights, rate, 0
        self.mean, self.square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.n += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.n)) / (np.sqrt(s / (1 - 0.999 ** self.n)) + 1e-8)
