"""Finding benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.expressions import count_to, let, lower_ascii
from sensorflow.llm.storage import stored
from sensorflow.operators.enrich import bounded_broadcast

#: Digits, ASCII letters and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 5
#: Benchmark fingerprints are broadcast up to this number (of some 200 bytes each).
BROADCAST_ROWS = 200_000
#: Most slots of the table that tells which grams of a document to look up.
MOST_SLOTS = 1 << 20


def words_of(text: Column) -> Column:
    """The text's words with A-Z in lower case; none for null."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _keyed(words: Column, gram: int) -> Column:
    """For each position, a number whose high half is the gram's hash and whose low half is the position."""
    return F.transform(count_to(F.size(words) - (gram - 1)),
                       lambda i: F.shiftleft(F.hash(F.slice(words, i, gram)).cast("long"), 32).bitwiseOR(i.cast("long")))


def _winnowed(keys: Column, window: int, gram: int) -> Column:
    """Of the numbers of ``_keyed``, the least of each ``window - gram + 1`` neighbouring numbers, the leftmost among equal hashes.

    Equal windows choose the same gram, so two texts that share one share a fingerprint of it.
    """
    span = window - gram + 1
    return F.array_distinct(F.transform(count_to(F.size(keys) - (span - 1)), lambda j: F.array_min(F.slice(keys, j, span))))


def _slots(keys: list[int]) -> Column:
    """A bit for each of a power of two of slots, set where the gram hash of a number in ``keys`` falls.

    There are some 256 slots for each key, so few other hashes meet a set one.  Spark keeps the text of
    every plan, with all constants, on the driver: hence bits, and no more of them than needed.
    """
    size = min(MOST_SLOTS, max(64, 1 << (256 * len(keys)).bit_length()))
    words = [0] * (size // 64)
    for key in keys:
        words[key % size // 64] |= 1 << key % 64
    return F.split(F.lit(",".join(str(w - (w >> 63 << 64)) for w in words)), ",").cast("array<bigint>")


def _known(slots: Column) -> Callable[[Column], Column]:
    """A test that holds for the numbers of all gram hashes that ``slots`` was made from, and for few others."""
    def test(x: Column) -> Column:
        slot = F.shiftright(x, 32).bitwiseAND((F.size(slots) * 64 - 1).cast("long"))
        return F.getbit(F.get(slots, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1
    return test


def _around(words: Column, keyed: Column, window: int) -> Column:
    """Each fingerprint with its position and all words that a window around it can have."""
    def one(x: Column) -> Column:
        at = x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
        start = F.greatest(F.lit(1), at - window)
        return F.struct(F.shiftright(x, 32).cast("int").alias("key"), at.alias("at"), start.alias("from"),
                        F.slice(words, start, at - start + window).alias("near"))
    return F.transform(keyed, one)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = 13, item_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.05) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated, text_hash`` of every document.

    A window is ``window`` consecutive words of a benchmark item, or all words of a shorter one.
    A document's word is hit if it lies in any occurrence of a window, ``items`` are the ids of
    the items that have such windows, and a document is contaminated if at least ``least_share``
    of its words are hit.  Both sides keep the smallest hash of each window; equal hashes are
    joined and extended word by word, so every shared window is found and nothing else.  For
    items below ``window`` words, every sequence of a document is looked up.

    Null and empty texts have no words and no hits; an item without words is left out.  Repeated
    rows of a document give one row.  Documents without an id, or with one id and several texts,
    are told apart by ``text_hash``, the xxhash64 of the text.
    """
    gram = min(GRAM, window)
    items = benchmark.select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("words")).where("size(words) > 0").distinct()
    short = F.size("words") < window
    keyed = F.when(short, F.slice(F.concat(*[F.when(F.size("words") == n, _keyed(F.col("words"), min(n, gram))).otherwise(F.array().cast("array<bigint>"))
                                             for n in range(1, window)]), 1, 1)).otherwise(let(_keyed(F.col("words"), gram), lambda keys: _winnowed(keys, window, gram)))
    marks = items.select("item_id", F.least(F.size("words"), F.lit(window)).alias("length"), F.inline(_around(F.col("words"), keyed, window)))
    marks = marks.select("item_id", "length", "key", F.col("at").alias("item_at"), F.col("from").alias("item_from"), F.col("near").alias("item_near"),
                         F.least("length", F.lit(gram)).alias("gram"))
    marks = stored(marks, "benchmark")
    grams = [r[0] for r in marks.where(F.col("length") < window).select("gram").distinct().collect()]  # at most GRAM numbers

    few = marks.select("key").distinct().limit(BROADCAST_ROWS + 1).collect()
    slots = _slots([r[0] for r in few]) if len(few) <= BROADCAST_ROWS else None

    def fingerprints(words: Column) -> Column:
        return let(slots, lambda s: looked_up(words, _known(s))) if slots is not None else looked_up(words, lambda x: F.lit(True))

    def looked_up(words: Column, known: Callable[[Column], Column]) -> Column:
        # Texts without any gram of a benchmark fingerprint, which are most, needn't be winnowed.
        long = let(_keyed(words, gram), lambda keys: F.when(F.exists(keys, known), F.filter(_winnowed(keys, window, gram), known))
                   .otherwise(F.array().cast("array<bigint>")))
        found = F.concat(long, *[F.filter(_keyed(words, n), known) for n in grams])
        end = F.struct(F.lit(None).cast("int").alias("key"), F.size(words).alias("at"), F.lit(0).alias("from"), F.array().cast("array<string>").alias("near"))
        return F.array_append(_around(words, found, window), end)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       F.inline(let(words_of(F.col(text_col)), fingerprints)))
    before = F.filter(  # words before the gram at which a common window begins
        F.sequence(F.lit(0), F.col("length") - F.col("gram")),
        lambda d: (F.col("at") - d >= F.col("from")) & (F.col("item_at") - d >= F.col("item_from"))
        & (F.size(F.slice("item_near", F.greatest(F.lit(1), F.col("item_at") - d - F.col("item_from") + 1), F.col("length"))) == F.col("length"))
        & (F.slice("item_near", F.greatest(F.lit(1), F.col("item_at") - d - F.col("item_from") + 1), F.col("length"))
           == F.slice("near", F.greatest(F.lit(1), F.col("at") - d - F.col("from") + 1), F.col("length"))))
    hits = rows.join(bounded_broadcast(marks, BROADCAST_ROWS), "key", "left").where("key is null or length is not null")
    hits = hits.select("doc_id", "text_hash", F.when(F.col("key").isNull(), F.col("at")).alias("n_words"), "item_id", "length",
                       F.when(F.col("key").isNotNull(), F.transform(before, lambda d: F.col("at") - d)).alias("starts"))
    hits = hits.where("n_words is not null or size(starts) > 0")
    found = hits.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("item_id")).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.transform("starts", lambda s: F.struct(s.alias("start"), (s + F.col("length")).alias("end"))))))).alias("spans"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")), lambda a: a["n"])
    return (found.withColumn("n_hit", covered)
            .select("doc_id", "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (F.col("n_hit") * (1 / least_share) >= F.col("n_words"))).alias("contaminated"), "text_hash"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``contamination`` doesn't call contaminated, as they came."""
    bad = contamination(docs, benchmark, id_col, text_col, **options).where("contaminated").select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
    return docs.join(bad, F.col(id_col).eqNullSafe(F.col("_doc_id")) & (F.xxhash64(text_col) == F.col("_text_hash")), "left_anti")
