"""Token ids as Huffman-coded files.

Ids are counted over the whole corpus, which gives one canonical code whose
words have at most 16 bits.  A file is a Parquet table of blocks.  Each block
holds whole documents and decodes on its own: its checkpoints give the bit
offset of every 256th id, so all stretches between them are decoded side by
side with one table lookup for each id.  ``codes`` beside the blocks has the
length of each id's code word, which is all that the canonical code needs.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddy.llm.tables import staged, table
from eddy.llm.wordspans import span_hashes, text_blocks
from eddy.session import new_work_path, ship_package

MOST_BITS = 16
STRIDE = 256
BLOCK_IDS = 1 << 18
#: Chunks of text whose ids a Python worker remembers, from one task to the next; about 40 bytes each.
REMEMBERED = 1_500_000


@lru_cache(maxsize=1)
def tokenizer(content: bytes) -> Tokenizer:
    found = Tokenizer.from_buffer(content)
    found.encode_special_tokens = True
    return found


def _cuts() -> np.ndarray:
    """For the classes of two neighbouring bytes, whether a text may be cut between them."""
    space, other_space, letter, digit, sign, apostrophe, wide = range(7)
    cut = np.zeros((7, 7), bool)
    cut[2:, [space, other_space]] = True
    kinds = [letter, digit, sign, apostrophe]
    cut[np.ix_(kinds, kinds)] = ~np.eye(4, dtype=bool)
    cut[sign, apostrophe] = cut[apostrophe, sign] = False
    cut[apostrophe, letter] = False  # as in 's
    return cut


CLASS = np.full(256, 6, np.uint8)
CLASS[:128] = 4
CLASS[[9, 10, 11, 12, 13, 28, 29, 30, 31]] = 1
CLASS[32], CLASS[39] = 0, 5
CLASS[48:58] = 3
CLASS[65:91] = CLASS[97:123] = 2
CUTS = _cuts()
#: Longer chunks are not remembered.
CHUNK_BYTES = 64


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that no match of the byte-level split pattern crosses a cut.

    White space goes with what follows it, as its own match depends on that, but for
    one line feed between two characters of which neither is white space.
    """
    kind = CLASS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = CUTS.ravel()[kind[:-1] * np.uint8(7) + kind[1:]]
    # The last bytes of white space beyond ASCII, and of some other characters.
    wide = np.flatnonzero(cut[1:-1] & (kind[:-1] == 6)) + 1
    before, last = data[np.maximum(wide - 2, 0)], data[wide - 1]
    cut[wide[((before == 0xC2) & ((last == 0x85) | (last == 0xA0))) | (before == 0x80) | (before == 0x81) | (before == 0x9A)]] = False
    line = np.flatnonzero(data[1:-1] == 10) + 1
    cut[line[cut[line] & (kind[line + 1] > 1) & (kind[line + 1] < 6)] + 1] = True
    cut[bounds] = True
    return np.flatnonzero(cut[:-1])


class ChunkEncoder:
    """Encodes texts by chunks whose ids, one after another, are those of the text.

    Chunks recur, so their ids are kept, and found by a 64-bit hash of their bytes.
    A tokenizer with another split pattern, or one that changes texts first, gets whole texts.
    """

    def __init__(self, content: bytes):
        self.tokenizer, spec = tokenizer(content), json.loads(content)
        split = spec["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.in_chunks = plain and not spec["normalizer"] and all(x["special"] for x in spec["added_tokens"])
        # A space is written as U+0120 in a byte-level vocabulary.
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[k for x, k in vocabulary.items() if x[0] == "\u0120"]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not self.in_chunks:
            yield from (np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            return
        for _, data, bounds in text_blocks(pa.array([x.encode() for x in texts], pa.large_binary())):
            starts = chunk_starts(data, bounds)
            ends = np.append(starts[1:], len(data))
            hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            long = ends - starts > CHUNK_BYTES
            if long.any():
                # Each long chunk is one of its own, after the different short ones.
                which[long] = len(hashes) + np.arange(long.sum())
            place = np.searchsorted(self.known, hashes)
            new = np.append(self.known, np.uint64(0))[place] != hashes
            new |= place == len(self.known)
            new &= ~long[first]
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            place = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
            alone = self._encoded([raw[a:b].decode() for a, b in zip(starts[long].tolist(), ends[long].tolist())])
            sizes = np.array([len(x) for x in alone], np.int64)
            store = np.concatenate([self.ids, *alone]) if alone else self.ids
            known = (self.at[place], self.size[place]) if len(self.known) else (np.zeros(len(hashes), np.int64),) * 2
            at = np.concatenate([known[0], len(self.ids) + np.cumsum(sizes) - sizes])[which]
            size = np.concatenate([known[1], sizes])[which]
            till = np.cumsum(size)
            found = store[np.repeat(at - till + size, size) + np.arange(size.sum())]
            edges = np.append(0, till)[np.searchsorted(starts, bounds)].tolist()
            yield from (found[a:b] for a, b in zip(edges, edges[1:]))
            if len(self.known) > REMEMBERED:
                self._forget()

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        if not chunks:
            return
        found = self._encoded(chunks)
        size = np.array([len(x) for x in found], np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        place = np.searchsorted(self.known, hashes)
        self.known, self.at, self.size = np.insert(self.known, place, hashes), np.insert(self.at, place, at), np.insert(self.size, place, size)
        self.ids = np.concatenate([self.ids, *found])

    def _encoded(self, chunks: list[str]) -> list[np.ndarray]:
        out: list = [None] * len(chunks)
        # Chunks whose only space is the first character are encoded in rows: ids with a space show where each begins.
        single = [k for k, x in enumerate(chunks) if x[0] == " " and not x[-1].isspace() and " " not in x[1:]]
        for k in range(0, len(single), 1000):
            row = single[k : k + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join([chunks[x] for x in row])], add_special_tokens=False)[0].ids, "<u4")
            first = np.flatnonzero(self.opens[ids]).tolist()
            for x, a, b in zip(row, first, [*first[1:], len(ids)], strict=True):
                out[x] = ids[a:b]
        other = [k for k, x in enumerate(out) if x is None]
        for k, found in zip(other, self.tokenizer.encode_batch_fast([chunks[k] for k in other], add_special_tokens=False)):
            out[k] = np.array(found.ids, "<u4")
        return out


@lru_cache(maxsize=1)
def chunk_encoder(content: bytes) -> ChunkEncoder:
    return ChunkEncoder(content)


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code with at most ``most`` bits, by package-merge; 0 for ids that don't occur."""
    ids = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    if len(ids) > 1 << most:
        raise ValueError(f"{len(ids)} ids don't fit into code words of {most} bits")
    ids = ids[np.argsort(counts[ids], kind="stable")]
    weights = counts[ids].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(most):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(ids))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(ids) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())
        lengths[ids[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_code(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id's code word, and the table from the next 16 bits to id and length (``id << 8 | length``)."""
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    span = np.int64(1) << (MOST_BITS - lengths[used].astype(np.int64))
    first = np.concatenate([[0], np.cumsum(span)[:-1]]).astype(np.int64)
    words = np.zeros(len(lengths), np.uint64)
    words[used] = first >> (MOST_BITS - lengths[used].astype(np.int64))
    lookup = np.zeros(1 << MOST_BITS, np.int64)
    lookup[: span.sum()] = np.repeat(used << 8 | lengths[used], span)
    return words, lookup


def pack(ids: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of all ids, first bit first, and the bit offset of every 256th id."""
    size = lengths[ids].astype(np.int64)
    offset = np.cumsum(size) - size
    at = offset >> 5
    shifted = words[ids] << (64 - (offset & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(ids) else np.zeros(0, np.int64)
    out = np.zeros((int(size.sum()) >> 5) + 3, np.uint64)
    if len(ids):
        sums = np.add.reduceat(shifted, first)
        out[at[first]] += sums >> np.uint64(32)
        out[at[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), offset[::STRIDE]


def unpack(payload: bytes, checkpoints: np.ndarray, n: int, lookup: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; all stretches between checkpoints advance together."""
    data = np.frombuffer(payload, np.uint8).astype(np.int64)
    next_bits = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    at, out = checkpoints.astype(np.int64), np.zeros((STRIDE, len(checkpoints)), np.int64)
    last = n - STRIDE * (len(checkpoints) - 1)
    for k in range(STRIDE):
        if k == last:
            at = at[:-1]
        found = lookup[next_bits[at >> 3] >> (8 - (at & 7)) & 0xFFFF]
        out[k, : len(at)] = found >> 8
        at = at + (found & 255)
    return out.T.ravel()[:n]


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ids of the whole text with the end id, as little-endian integers of ``width`` bytes."""
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())  # the size of a vocabulary

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(content.value)
        kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [(x or b"").decode("utf-8", "replace") for x in part.column("text").to_pylist()]
                ids = [np.append(x, end_id).astype(kind).tobytes() for x in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary")


def _count(kind: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for x in batch.column("ids"):
                found = np.bincount(np.frombuffer(x.as_py(), kind))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([ids, total[ids]], ["id", "n"])

    return run


BLOCK_SCHEMA = "part int, block int, first long, n long, doc_ids array<{0}>, sizes array<long>, checkpoints array<long>, payload binary"


def _encoded(kind: str, lengths: np.ndarray, id_type: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _ = canonical_code(lengths)
        docs: list = []
        parts: list[np.ndarray] = []
        block = first = n = 0

        def closed() -> pa.RecordBatch:
            payload, checkpoints = pack(np.concatenate(parts), words, lengths)
            row = [[TaskContext.get().partitionId()], [block], [first], [n], [docs], [[len(x) for x in parts]], [checkpoints], [payload]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(id_type), *[pa.list_(pa.int64())] * 2, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, kinds)], [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                docs.append(doc_id)
                parts.append(np.frombuffer(ids.as_py(), kind))
                n += len(parts[-1])
                if n >= BLOCK_IDS:
                    yield closed()
                    docs, parts, block, first, n = [], [], block + 1, first + n, 0
        if docs:
            yield closed()

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode all texts and write their ids under ``path`` in ascending order of ``doc_id``.

    A null text is empty and has the end id only.  A null id comes first; rows
    with the same id follow each other in an order that their ids settle.
    """
    spark = docs.sparkSession
    ids = staged(tokenised(docs, tokenizer_path, end_id), "ids")
    kind = "<u2" if tokenizer(Path(tokenizer_path).read_bytes()).get_vocab_size() <= 1 << 16 else "<u4"
    # One row for each id of the vocabulary at most.
    counts = ids.select("ids").mapInArrow(_count(kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(max([1, *counts["id"].to_pylist()]) + 1, np.int64)
    total[counts["id"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(total)
    spark.createDataFrame([(k, int(x)) for k, x in enumerate(lengths.tolist()) if x], "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    tie = F.xxhash64("ids").alias("tie")
    ordered = ids.select("doc_id", tie, "ids").repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "ids")
    id_type = dict(ids.dtypes)["doc_id"]
    blocks = ordered.mapInArrow(_encoded(kind, lengths, ids.select("doc_id").limit(0).toArrow().schema.field(0).type), BLOCK_SCHEMA.format(id_type))
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    codes = spark.read.parquet(f"{path}/codes").toArrow()
    lengths = np.zeros(max([0, *codes["id"].to_pylist()]) + 1, np.uint8)
    lengths[codes["id"].to_numpy()] = codes["bits"].to_numpy()
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, lookup = canonical_code(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                ids = unpack(row["payload"].as_py(), row["checkpoints"].values.to_numpy(), row["n"].as_py(), lookup).astype("<u4")
                sizes = row["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                start = row["before"].as_py() + row["first"].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, start, sizes, pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each written part.
    totals = blocks.groupBy("part").agg(F.sum("n").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return blocks.join(before, "part").mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, each closed by id 2, and report what the files give back."""
    path = new_work_path(spark, "token-files")
    write_token_files(table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, path)
    return read_token_files(spark, path)
