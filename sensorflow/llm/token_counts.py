"""Counting the tokens of texts of any length."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies part a text before pairs of bytes are merged.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in chunks of this many characters that overlap by so many.
CHUNK, OVERLAP = 200_000, 1_000


def encoder(vocabulary: str) -> tuple[Callable[[str], list[int]], Callable[[int], int] | None]:
    """A function from text to token ids, and one from an id to its length in bytes.

    ``vocabulary`` is the content of a tokenizer's JSON file.  A plain byte-level vocabulary whose
    merges are numbered in order gives the same tokens by rank, which is several times faster.  For
    any other the library itself encodes, and there is no second function.
    """
    said = json.loads(vocabulary)
    model, parts = said["model"], said.get("pre_tokenizer") or {}
    ids = model.get("vocab") if isinstance(model.get("vocab"), dict) else {}
    special = {t["content"]: t["id"] for t in said.get("added_tokens", [])}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    first = ids.get(merges[0].replace(" ", "")) if merges else None
    plain = (model.get("type") == "BPE" and parts.get("type") == "ByteLevel" and parts.get("use_regex", True) and not parts.get("add_prefix_space")
             and not said.get("normalizer") and not model.get("ignore_merges") and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in said.get("added_tokens", []))
             and first is not None and all(ids.get(m.replace(" ", "")) == first + i for i, m in enumerate(merges)))
    if not plain:
        library = Tokenizer.from_str(vocabulary)
        library.no_truncation()
        library.no_padding()
        return lambda text: library.encode(text, add_special_tokens=False).ids, None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the rest begin at 256
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    ranks = {bytes(byte[c] for c in token): i for token, i in ids.items() if token not in special}
    ranked = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens=special)
    length = {i: len(token) for token, i in ranks.items()} | {i: len(t.encode()) for t, i in special.items()}
    return lambda text: ranked.encode(text, allowed_special="all"), length.__getitem__


def stable_starts(text: str, begin: int, end: int) -> Iterator[int]:
    """Places between two letters and a space in the middle: a token starts there whatever surrounds them."""
    at = text.find(" ", begin + 1)
    while 0 <= at < min(end, len(text) - 1):
        if text[at - 1].isalpha() and text[at + 1].isalpha():
            yield at
        at = text.find(" ", at + 1)


def count_long(text: str, encode: Callable[[str], list[int]], length: Callable[[int], int], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens, from chunks that overlap.

    Two neighbours are spliced at a place in their overlap at which both start a token and which
    is stable.  If there is none, the overlap is doubled, to the whole rest of the text if need be.
    """
    total, begin, skip = 0, 0, 0  # tokens of this chunk before byte ``skip`` belong to the last one
    while True:
        end, wide = begin + chunk, overlap
        while True:
            starts = np.cumsum([0, *map(length, encode(text[begin:end + wide]))])
            if end + wide >= len(text):
                return total + len(starts) - 1 - int(np.searchsorted(starts, skip))
            after = set(np.cumsum([0, *map(length, encode(text[end:end + 2 * wide]))]).tolist())
            mine = set(starts.tolist())
            # The last tokens of either chunk may be cut, so a place must lie before the overlap's last quarter.
            place = next((at for at in stable_starts(text, end, end + wide * 3 // 4)
                          if len(text[end:at].encode()) in after and len(text[begin:at].encode()) in mine), None)
            if place is not None:
                break
            wide *= 2
        total += int(np.searchsorted(starts, len(text[begin:place].encode()))) - int(np.searchsorted(starts, skip))
        begin, skip = end, len(text[end:place].encode())


def with_token_counts(docs: DataFrame, tokenizer: str | Path, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document, as the tokenizer's own library counts.

    ``tokenizer`` is the path of a JSON file that the caller can read; its content is sent to the
    tasks.  No tokens are added, and special tokens spelled out in a text count as one token.
    Null and empty texts have no tokens.  Every row gives one row, repeated ones as well.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, length = encoder(content.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = [len(encode(t)) if length is None or len(t) <= CHUNK else count_long(t, encode, length) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
