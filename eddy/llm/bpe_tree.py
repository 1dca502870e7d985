"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short; the parts are encoded, and
neighbours are joined up the tree.  A join encodes a window around the seam
anew and widens it on either side until it ends where white space follows
another character.  The split pattern never matches across such a place, so no
token outside the window can change.  Decoding joins the bytes of halves in
the same way.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.tables import table
from eddy.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of at most so many characters, or ids, are not halved further.
LEAF = 1024
SEAM = re.compile(r"\S(?=[ \t\r\n])")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for a rank file's content, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def _seam_before(text: str, start: int, at: int) -> int:
    """The last place from start to at that no match of the pattern crosses; start if there is none."""
    width = 64
    while True:
        low = max(start, at - width)
        found = [m.end() for m in SEAM.finditer(text, low, min(at + 1, len(text))) if m.end() <= at]
        if found or low == start:
            return found[-1] if found else start
        width *= 4


def join(text: str, start: int, middle: int, stop: int, left: list[int], right: list[int], bpe: tiktoken.Encoding) -> list[int]:
    """The ids of text[start:stop] from those of its two parts."""
    low = _seam_before(text, start, middle)
    if low == middle:
        return left + right
    after = SEAM.search(text, middle, stop)
    high = after.end() if after else stop
    encode = bpe.encode_ordinary
    outside = len(left) - len(encode(text[low:middle]))
    return left[:outside] + encode(text[low:high]) + right[len(encode(text[middle:high])) :]


def encode(text: str, bpe: tiktoken.Encoding, leaf: int = LEAF) -> list[int]:
    def reduced(start: int, stop: int) -> list[int]:
        if stop - start <= leaf:
            return bpe.encode_ordinary(text[start:stop])
        middle = (start + stop) // 2
        return join(text, start, middle, stop, reduced(start, middle), reduced(middle, stop), bpe)

    return reduced(0, len(text))


def decode(ids: list[int], bpe: tiktoken.Encoding, leaf: int = LEAF) -> bytes:
    if len(ids) <= leaf:
        return bpe.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(ids[:middle], bpe, leaf) + decode(ids[middle:], bpe, leaf)


def ranks_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks_path: str, with_ids: bool = True) -> DataFrame:
    """Encode the whole ``text`` of every row and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (only if asked for), and the SHA-256
    of the ids as little-endian 32-bit integers and of the decoded bytes.  A null
    text is empty and has no ids.  Repeated rows and ids stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())  # the size of a vocabulary

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in batches:
            sizes, lists, shas, decoded = [], [], [], []
            for text in batch.column("text"):
                ids = encode((text.as_py() or b"").decode("utf-8", "replace"), bpe)
                packed = np.array(ids, "<u4")
                sizes.append(len(ids))
                shas.append(hashlib.sha256(packed.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(decode(ids, bpe)).hexdigest())
                if with_ids:
                    lists.append(packed.view(np.int32))
            ids = [pa.array(lists, pa.list_(pa.int32()))] if with_ids else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *ids, pa.array(shas, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens long{', ids array<int>' * with_ids}, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema)


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    return encode_documents(table(spark, base_dir, "documents"), ranks_file(), with_ids=False)
