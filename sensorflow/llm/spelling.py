"""Grouping spelling variants: frequent words that differ in one character.

Two words are one edit apart if the beginning and the end that they share reach the longer word's
length less one.  Such a pair also shares the longer word's first half or last half, so only words
with a common half are compared: as rows of character numbers, many pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import group_starts, whole_groups
from sensorflow.llm.expressions import lower_ascii
from sensorflow.llm.storage import discard, stored

#: Letters of the words, after A-Z are in lower case: a-z and the Latin letters from À to ÿ.
LETTERS = "a-zÀ-ÿ"
#: Words of one half that a task compares at most; larger groups are dealt over several tasks.
GROUP = 4096
#: Columns of a group: all words in it share one half, and are compared by one task.
GROUP_KEYS = ["longer", "half", "tile"]
#: Characters that are compared at once.
CELLS = 1 << 20


def words_of(docs: DataFrame, text_col: str = "text", least_length: int = 5) -> DataFrame:
    """``docs`` without texts, one row for each of their words of at least ``least_length`` letters, in ``word``."""
    words = F.filter(F.split(lower_ascii(F.col(text_col)), f"[^{LETTERS}]+"), lambda w: F.length(w) >= least_length)
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "word")], F.explode(words).alias("word"))


def _halves(word: Column) -> Column:
    """The groups in which a word meets all words one edit away, for both lengths that the longer one can have."""
    n = F.length(word)

    def one(longer: Column) -> list[Column]:
        half = F.floor(longer / 2).cast("int")
        return [F.struct(longer.alias("longer"), F.lit(side).alias("side"), F.xxhash64(longer, F.lit(side), part).alias("half"))
                for side, part in enumerate((F.substring(word, F.lit(1), half), F.substring(word, n - (longer - half) + 1, longer)))]

    return F.array(*one(n), *one(n + 1))


def _padded(words: list[str], width: int) -> np.ndarray:
    """The words' code points in rows of ``width``, filled up with zeros."""
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def _pairs(groups: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all words one edit apart, each pair once, from whole groups sorted by the longer length."""
    longer, side, block = (groups.column(c).to_numpy() for c in ("longer", "side", "block"))
    words = groups.column("word").to_pylist()
    length = np.array([len(w) for w in words])
    crossing = groups.column("crossing").to_numpy(zero_copy_only=False)
    starts = np.append(group_starts(groups, GROUP_KEYS), len(words))
    # Each row is compared with the later ones of its group; ``upto`` numbers these comparisons.
    end = np.repeat(starts[1:], np.diff(starts))
    upto = np.cumsum(end - np.arange(len(words)) - 1)
    for width in np.unique(longer):
        low, high = np.searchsorted(longer, [width, width + 1])
        last, step = upto[high - 1], max(1, CELLS // width)
        for number in range(upto[low - 1] if low else 0, last, step):
            numbers = np.arange(number, min(number + step, last))
            a = np.searchsorted(upto, numbers, side="right")
            b = end[a] - upto[a] + numbers
            wanted = (np.maximum(length[a], length[b]) == width) & (~crossing[a] | (block[a] != block[b]))
            a, b = a[wanted], b[wanted]
            if not len(a):
                continue
            some = words[a[0]:b.max() + 1]
            left, right = _padded(some, width), _padded([w[::-1] for w in some], width)
            x, y = a - a[0], b - a[0]
            beginning = (left[x] != left[y]).argmax(1)
            near = beginning + (right[x] != right[y]).argmax(1) >= width - 1
            # A pair that shares both halves counts where it shares the first one.
            near &= (beginning >= width // 2) == (side[a] == 0)
            yield a[near], b[near]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words that are one inserted, deleted or replaced character apart, both ways.

    ``words`` holds distinct words and their number ``n``.  Words of a very frequent half are dealt
    over blocks, and each task compares two of them, so no task gets a whole large group.
    """
    rows = words.select("word", "n", F.inline(_halves(F.col("word"))))
    crowded = rows.groupBy("longer", "half").count().where(F.col("count") > GROUP).select(
        "longer", "half", F.ceil(F.col("count") / (GROUP // 2)).cast("int").alias("blocks"))
    rows = rows.join(crowded, ["longer", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.select("*", other.alias("other")).select(
        "longer", "side", "half", "block", "word", "n", (F.col("block") != F.col("other")).alias("crossing"),
        (F.least("block", "other").cast("long") * F.col("blocks") + F.greatest("block", "other")).alias("tile"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, GROUP_KEYS):
            word, n = groups.column("word").combine_chunks(), groups.column("n").combine_chunks()
            for x, y in _pairs(groups):
                if len(x):
                    x, y = pa.array(np.concatenate([x, y])), pa.array(np.concatenate([y, x]))
                    yield pa.RecordBatch.from_arrays([word.take(x), word.take(y), n.take(y)], names=["word", "near", "near_n"])

    return rows.repartition(*GROUP_KEYS).sortWithinPartitions(*GROUP_KEYS).mapInArrow(run, "word string, near string, near_n long")


def variants(occurrences: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of enough letters and occurrences.

    ``occurrences`` has a row for each time that a word is used; null words don't count.  A word's
    ``form`` is the most frequent of the ``n_near`` words one edit away, the first in code point
    order among equals, if it occurs at least ``times`` as often; ``root`` is the form's form's
    form and so on, or the word itself.
    """
    words = occurrences.where(F.length(word_col) >= least_length).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    words = stored(words.where(F.col("n") >= least_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("best_n", -F.col("best.col1"))
    follows = F.col("best_n") >= times * F.col("n")
    found = stored(found.select("word", F.when(follows, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(follows, F.col("best_n")).alias("form_n")), "variants")
    # Forms grow at least twice as frequent with each step, and every pass doubles the steps taken.
    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        before, roots = roots, stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        discard(before)
    discard(words)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
