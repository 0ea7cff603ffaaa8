"""Finding passwords, access keys and other secrets in texts.

Named and well-known forms are found by pattern.  Other long runs of letters and digits are judged
by two character models, one of random strings and one of ordinary identifiers: a run that the first
makes far likelier than the second is a secret.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.expressions import let
from sensorflow.llm.training import class_sample

#: A value behind a telling name; the second group is the value.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Shortest assigned value that counts.
LEAST_VALUE = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Kinds of secrets; among those that begin at the same place, the first comes first.
KINDS = ("assign", "access", "hex", "random")
#: Characters that the models tell apart.  They judge runs of these, from 20 characters on.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
#: Shortest identifier that the model of ordinary ones learns from.
LEAST_IDENTIFIER = 8
#: Natural logarithm of how much likelier a run must be as a random string.
EVIDENCE = 10.0
#: About so many documents give the samples; fewer if there aren't as many.
SAMPLE = 5000
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """``start, kind, end, value`` of every match, in code points, the end exclusive."""
    def located(found: Column) -> Column:
        steps = F.zip_with(found["values"], F.slice(found["gaps"], F.lit(1), F.size(found["values"])),
                           lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

        def add(done: Column, step: Column) -> Column:
            start = done["end"] + F.length(step["gap"])
            end = start + F.length(step["value"])
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), step["value"])
            return F.struct(end.alias("end"), F.array_append(done["spans"], span).alias("spans"))

        return F.aggregate(steps, F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans")), add, lambda done: done["spans"])

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), let(found, located)).otherwise(F.array().cast(SPANS))


def _known(text: Column) -> Column:
    """Spans of the secrets that have a known form."""
    # A value that is too short still takes its place: what it holds isn't looked at again.
    assigned = F.filter(_spans(text, ASSIGNED, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= LEAST_VALUE)
    return F.concat(assigned, _spans(text, ACCESS_KEY, "access"), _spans(text, HEX, "hex"))


def _characters(run: Column) -> Column:
    """Each character's number in the alphabet."""
    return F.transform(F.filter(F.split(run, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SAMPLE) -> DataFrame:
    """``value, secret``: random strings and ordinary identifiers to learn from.

    About ``size`` documents, chosen by a hash of their ids, give the runs of letters and digits that
    are left after taking out secrets of known form, as ordinary ones, and the secrets themselves.
    Hashes of their texts in three spellings are further random strings.
    """
    some = class_sample(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(0).alias("all")), "all", "id", size)
    text, mark = F.col("text"), F.sha2("text", 256)
    rest = F.regexp_replace(F.regexp_replace(text, ASSIGNED, " "), f"{ACCESS_KEY}|{HEX}", " ")
    ordinary = F.regexp_extract_all(rest, F.lit(RUN.replace("20", str(LEAST_IDENTIFIER))), F.lit(0))
    secret = F.concat(F.array(mark, F.base64(F.unhex(mark)), F.upper(F.substring(F.base64(F.unhex(mark)), 1, 40))), F.transform(
        _known(text), lambda s: F.when(s["kind"] == 0, F.regexp_extract(s["value"], ASSIGNED, 2)).otherwise(s["value"])))
    both = F.concat(F.transform(ordinary, lambda v: F.struct(v.alias("value"), F.lit(False).alias("secret"))),
                    F.transform(secret, lambda v: F.struct(v.alias("value"), F.lit(True).alias("secret"))))
    return some.select(F.inline(both))


def trained(samples: DataFrame) -> list[float]:
    """For every two characters of the alphabet, how much likelier the second follows the first in a random string.

    The numbers are natural logarithms.  Each pair counts once more than it occurs in ``samples``, so
    that none is impossible.  The driver gets one number for each pair and kind, never a value.
    """
    def pairs(numbers: Column) -> Column:
        return F.zip_with(F.slice(numbers, F.lit(1), F.size(numbers) - 1), F.slice(numbers, F.lit(2), F.size(numbers) - 1), lambda a, b: a * len(ALPHABET) + b)

    numbers = let(F.filter(_characters(F.col("value")), lambda n: n >= 0), lambda n: F.when(F.size(n) > 1, pairs(n)))
    counts = Counter({(secret, pair): n for secret, pair, n in samples.select("secret", F.explode(numbers).alias("pair")).groupBy("secret", "pair").count().collect()})
    size = len(ALPHABET)
    first = Counter()
    for (secret, pair), n in counts.items():
        first[secret, pair // size] += n
    return [log((counts[True, p] + 1) / (first[True, p // size] + size)) - log((counts[False, p] + 1) / (first[False, p // size] + size)) for p in range(size * size)]


def evidence(run: Column, model: list[float]) -> Column:
    """How much likelier the run is as a random string than as an ordinary identifier, as a natural logarithm."""
    ratios = F.split(F.lit(",".join(f"{x:.2f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(_characters(run), F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum")), lambda done, n: F.struct(
        n.alias("last"), (done["sum"] + F.coalesce(F.get(ratios, done["last"] * len(ALPHABET) + n), F.lit(0.0))).alias("sum")), lambda done: done["sum"])


def with_secrets(docs: DataFrame, model: list[float], text_col: str = "text", secrets_col: str = "secrets") -> DataFrame:
    """``docs`` with all secrets of each text: ``kind, start, end, value``, by start and then by kind.

    Kinds are ``assign`` (a value behind a name like ``token``, with the name), ``access`` (access
    keys), ``hex`` (32 hexadecimal digits or more) and ``random`` (runs that the model tells from
    ordinary ones, where no other secret is).  Places are code points, the end is exclusive.  Null
    and empty texts have none.  Rows and columns stay as they are, except for an own column ``secrets_col``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def with_random(known: Column) -> Column:
        runs = F.filter(_spans(text, RUN, "random"), lambda r: ~F.exists(known, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
        return F.array_sort(F.concat(known, F.filter(runs, lambda r: evidence(r["value"], model) >= EVIDENCE)))

    kinds = F.array(*[F.lit(k) for k in KINDS])
    return docs.withColumn(secrets_col, F.transform(let(_known(text), with_random), lambda s: F.struct(
        kinds[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))))
