"""Document operators compared with plain versions over small rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorflow.llm import contamination, mixing, pseudonyms, repeats, simhash

SCHEMA = "doc_id long, text string, source string, score string, size string"


def rows_of(spark, texts, extra=()):
    """Documents with null ids and texts, a repeated row and columns whose names operators also use."""
    rows = [(i, t, random.Random(i).choice(["a", "b", "é", None]), "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Été", "<|x|>", "a-b"]
    line = [rng.choice(words) for _ in range(60)]
    found = [None, "", " \n ", "one", "x " * 500]
    for i in range(40):
        own = [rng.choice(words) for _ in range(rng.randrange(0, 120))]
        if i % 3 == 0:
            cut = rng.randrange(0, 40)
            own[10:10] = line[cut:cut + rng.randrange(12, 30)]
        found.append(rng.choice([" ", "\n", "\t "]).join(own))
    return [*found, found[9], found[9] + " more", "y" * 300_000]


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_TEXT_BYTES, 2000])
def test_repeats(spark, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_TEXT_BYTES", group_bytes)
    monkeypatch.setattr(repeats, "FLUSH_WORDS", 300)
    monkeypatch.setattr(repeats, "PIECE_BYTES", 500)
    docs = rows_of(spark, texts, [(7, texts[7], "a", "", ""), (None, texts[9], None, None, None)])
    got = {r.doc_id: r for r in repeats.without_repeats(docs, window=20).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)), i
    assert got[None].n_removed == 0
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_crowded_prefixes_are_parted_by_all_words():
    rng = np.random.default_rng(1)
    texts = [" ".join(["the", "same", "eight", "words", "in", "every", "single", "text", *map(str, rng.integers(0, 3, 14))]).encode() for _ in range(300)]
    x = repeats.merged(list(repeats.Suffixes(20).of(np.arange(300), texts)))
    outcomes = []
    for crowded in (np.zeros(0, np.uint64), np.unique(x["gram"])):
        packs = [b for b in repeats.sent(x, 5, crowded)]
        local = [d for b in packs for p, d in zip(b["part"].to_pylist(), b["data"].to_pylist(), strict=True) if p < 0]
        outcomes.append({r for d in local for r in zip(*(c.to_pylist() for c in repeats.starts_by_document([d]).columns), strict=True)})
        sent = [repeats.unpacked(d) for b in packs for p, d in zip(b["part"].to_pylist(), b["data"].to_pylist(), strict=True) if p >= 0]
        assert not len(repeats.later_leaves(repeats.merged(sent))[0])  # what is sent has no equal any more
        assert sum(len(s["check"]) for s in sent) == sum(s["n"].sum() for s in sent)
    assert outcomes[0] == outcomes[1]


def test_a_line_in_every_text_is_crowded_however_long_the_texts_are(spark):
    """It makes up less than a thousandth of each task's sequences."""
    line = ", ".join(f"'line{i}'" for i in range(20))
    varied = "concat_ws(' ', transform(sequence(1, 4000), i -> hex(hash(id, i, {}))))"
    docs = spark.range(0, 320, 1, 16).selectExpr("id doc_id", f"concat_ws(' ', {varied.format(1)}, {line}, {varied.format(2)}) text")
    found = repeats.crowded_sequences(docs, 20, 150)
    inner = next(repeats.Suffixes(20).of(np.arange(1), [" ".join(f"line{i}" for i in range(20)).encode()]))["gram"]
    assert inner[0] in found and len(found) < 20


def test_different_windows_below_a_frequent_prefix_are_no_repeats():
    line = " ".join(f"w{i}" for i in range(19))
    texts = [f"{line} {i}".encode() for i in range(300_000)]
    x = repeats.merged(list(repeats.Suffixes(20).of(np.arange(len(texts)), texts)))
    assert not len(repeats.later_leaves(x)[0])


def test_contamination(spark, texts):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    items = [(k, " ".join(find(lower(texts[5 + k]))[3:3 + k * 2])) for k in range(12)] + [(50, None), (51, "!!"), (52, texts[8]), (52, texts[8])]
    docs = rows_of(spark, texts, [(7, texts[7], "a", "", "")])
    got = {r.doc_id: r for r in contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    windows = {}
    for item, text in items:
        words = find(lower(text))
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(item)
    for i, text in enumerate(texts):
        words, hit, found = find(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if items_ := windows.get(tuple(words[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= items_
        assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)), i
    left = contamination.without_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in got if not got[i].contaminated}
    assert not any(r.n_hit for r in contamination.contamination(docs, spark.createDataFrame([], "item_id long, text string")).collect())


def test_simhash(spark, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    near = [(texts[10] or "") + " end" * k for k in range(6)]
    docs = rows_of(spark, [*texts, *near], [(7, texts[7], "a", "", ""), (None, texts[9], None, None, None)])
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    fps = {i: fingerprint(t) for i, t in enumerate([*texts, *near])}
    group = {i: i for i in fps}
    for _ in fps:
        for i in fps:
            group[i] = min(group[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 3)
    assert all(got[i].fingerprint == f"{fps[i]:016x}" and got[i].component_id == group[i] for i in fps)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_pair_within_the_radius_shares_a_variant():
    rng = random.Random(5)
    for radius in (1, 2, 3):
        keys = simhash.ball_keys(64, radius)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), rng.randrange(1, radius + 1)):
                b ^= 1 << bit
            assert {(k, a & m ^ f) for k, m, f in keys} & {(k, b & m ^ f) for k, m, f in keys}


def test_mixing(spark, texts):
    docs = rows_of(spark, texts * 4, [(7, texts[7], "a", "", "")]).withColumn("size", mixing.word_count(F.col("text")))
    got = mixing.mixed_by_weight(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed_by_weight(docs).collect()))
    size, taken, target = {}, {}, {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 2 * r.size
        size[r.source], taken[r.source], target[r.source] = size.get(r.source, 0) + r.size, taken.get(r.source, 0) + r.taken, r.target
    order = sorted(size, key=lambda s: (s is None, s))
    weight, want, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(size.values())
    while len(want) < len(order):  # clamp, and share out again
        rest = {s: (total - sum(want.values())) * weight[s] / sum(weight[x] for x in order if x not in want) for s in order if s not in want}
        full = {s: 2.0 * size[s] for s in rest if rest[s] > 2 * size[s]}
        want |= full or rest
    assert all(abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 1 for s in order)
    assert mixing.mixed_by_weight(docs.limit(0)).count() == 0

    mix = mixing.mixed_texts(docs)
    copies = Counter(mix.collect())
    assert mix.columns == docs.columns and copies == Counter(mixing.mixed_texts(docs.repartition(7)).collect())
    rows = Counter(docs.where("size > 0").collect())
    for s in order:
        largest = max(n * r.size for r, n in rows.items() if r.source == s)  # repeated rows come together
        assert abs(sum(n * r.size for r, n in copies.items() if r.source == s) - want[s]) <= largest / 2 + 1
    assert all(n <= 2 * rows[r] for r, n in copies.items())
    assert mixing.mixed_texts(docs.limit(0)).count() == 0


#: Made up for the tests; none belongs to a person.
PRIVATE = "Call +1 (743) 555-3824, mail jo.doe99@mail.example.com from 10.20.30.255 on 2024-02-29. Card 4111 1111 1111 1111, token = \"0123456789abcdef0123\"."


def test_pseudonyms(spark):
    same = ["", "version 1.2.3.4567", "999.1.1.1 and 2024-02-30 and 4111 1111 1111 1112", "1234567 words", None]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate([PRIVATE, f"é {PRIVATE}{PRIVATE}", *same])], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(docs, "key").collect()}
    new = got[0].text
    assert re.fullmatch(r'Call \+1 \(\d{3}\) \d{3}-\d{4}, mail [a-z]{2}\.[a-z]{3}\d\d@mail\.example\.com from (\d{1,3}\.){3}\d{1,3} on \d{4}-\d\d-\d\d\. '
                        r'Card 4\d{3} \d{4} \d{4} \d{4}, token = "\w{20}"\.', new)
    assert got[1].text == f"é {new}{new}" and (got[0].n_replaced, got[1].n_replaced) == (6, 12)
    assert not any(x in new for x in ("555-3824", "jo.doe99", "10.20.30.255", "2024-02-29", "1111 1111", "0123456789abcdef"))
    digits = [int(c) for c in re.search(r"Card ([\d ]+)", new)[1] if c != " "][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [got[i + 2].text for i in range(len(same))] == same and got[3].n_replaced == 0
    assert pseudonyms.pseudonymised(docs, "other").first().text != new


def test_pseudonyms_of_other_spellings(spark):
    #: Made up for the test; values of a group are one value in several spellings.
    groups = [["+1 (743) 555-3824", "743-555-3824", "743.555.3824", "743 555 3824", "+17435553824"], ["+49 170 1234 567", "+491701234567"],
              ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"], ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
              ["GB82 WEST 1234 5698 7654 32"], ["1985-04-12", "12.04.1985", "04/12/1985", "1985/04/12", "12-04-1985"], ["25/12/1985"], ["4.2.1985"]]
    values = [v for g in groups for v in g]
    secrets = ["token = 'a1b2c3d4e5f6a7b8'", "API_KEY=a1b2c3d4e5f6a7b8", '"password": "a1b2c3d4e5f6a7b8"']
    same = ["DE88 3704 0044 0532 0130 00", "31.02.1985", "13/13/1985", "token: internationalisation", "1.12.04.1985.1"]
    docs = spark.createDataFrame([(i, f"On {v}, BANK") for i, v in enumerate([*values, *secrets, *same, "1985-04-12T08:00"])], "doc_id long, text string")
    got = [r.text[3:-6] for r in pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").collect()]
    new = dict(zip(values, got, strict=False))
    shape = lambda t: re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t))
    for v in values:
        assert new[v] != v and (shape(new[v]) == shape(v) or v == "4.2.1985"), v
    for g in groups[:5]:
        assert len({re.sub("[^0-9A-Z]", "", new[v])[-10:] for v in g}) == 1, g
    y, m, d = new["1985-04-12"].split("-")
    assert [new[v] for v in groups[5][1:]] == [f"{d}.{m}.{y}", f"{m}/{d}/{y}", f"{y}/{m}/{d}", f"{d}-{m}-{y}"]
    for v in (*groups[3], *groups[4]):
        x = new[v].replace(" ", "")
        assert x[:2] == v[:2] and int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97 == 1
    assert not any("a1b2c3d4" in t for t in got[len(values):len(values) + 3])
    assert got[len(values) + 3:-1] == same and got[-1] == f"{y}-{m}-{d}T08:00"


def test_pseudonyms_are_permutations(spark):
    numbers = spark.range(189 * 7).select(pseudonyms.permuted_number(F.col("id"), (189, 7), "k").alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(189 * 7))
    texts = spark.range(1000).select(pseudonyms.permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("t"))
    assert len({r.t for r in texts.collect()}) == 1000
