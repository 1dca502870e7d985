"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it.  Fingerprints are mapped to the number of bits set in each two-bit
segment.  These counts differ by no more, summed over the segments, than the
fingerprints differ in bits, so a range join on the counts loses no pair: with
the segments dealt to ``max_bits // 2 + 1`` parts, at least one part of a pair
differs by at most one.  Each fingerprint is put into the grid cells of its
parts and into the cells one step up, and fingerprints that share a cell are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eddy.llm.components import components
from eddy.llm.tables import row_keyed, staged, table, whole_runs
from eddy.session import ship_package

#: Fingerprints of one cell that one comparison takes at most; larger cells are compared block by block.
CELL_BLOCK = 2048


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 values (seed 42) of a text's shingles, in blocks."""
    found = text.lower().split()
    if not found:
        return
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    ends = ends[-n:]
    for k in range(0, n, 1 << 16):
        cut = zip(starts[k : min(n, k + (1 << 16))].tolist(), ends[k : k + (1 << 16)].tolist())
        yield np.array([xxh64_intdigest(joined[a:b], 42) for a, b in cut], np.uint64)


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 if it has no word."""
    n, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text or b"", words):
        n += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(rows: DataFrame, text: str, words: int) -> DataFrame:
    """The rows with ``text`` replaced by a long column ``fp``."""
    ship_package(rows.sparkSession)
    kept = [c for c in rows.columns if c != text]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(x.as_py(), words) for x in batch.column(text)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), fps], [*kept, "fp"])

    out = rows.select(*kept, F.lit(0).cast("long").alias("fp")).schema
    return rows.withColumn(text, F.col(text).cast("binary")).mapInArrow(run, out)


def _cells(fp: Column, max_bits: int) -> Column:
    """The grid cells of a fingerprint: for each part its own and those one step up."""
    odd, parts = F.lit(0x5555555555555555), max_bits // 2 + 1
    high = F.shiftrightunsigned(fp, 1)
    counts = F.shiftleft(fp.bitwiseAND(high).bitwiseAND(odd), 1).bitwiseOR(fp.bitwiseXOR(high).bitwiseAND(odd))
    found = []
    for part in range(parts):
        first, last = 32 * part // parts, 32 * (part + 1) // parts
        own = F.shiftrightunsigned(counts, 2 * first).bitwiseAND(F.lit((1 << 2 * (last - first)) - 1))
        found.append(F.struct(F.lit(part).alias("part"), own.alias("cell")))
        for k in range(last - first):
            up = F.when(F.shiftrightunsigned(own, 2 * k).bitwiseAND(F.lit(3)) < 2, own + F.lit(1 << 2 * k))
            found.append(F.struct(F.lit(part).alias("part"), up.alias("cell")))
    return F.filter(F.array(*found), lambda x: x["cell"].isNotNull())


def spanning_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what pairs within ``max_bits`` join: one less than its members for each group."""
    left, found = np.arange(len(fps)), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= max_bits
            if near.any():
                hit = left[near].tolist()
                found += [(at, x) for x in hit]
                queue += hit
                left = left[~near]
    return found


def _compare(max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_runs(batches, ["part", "cell", "i", "j"]):
            fps = rows["fp"].to_numpy().astype(np.int64).view(np.uint64)
            size = np.diff(starts)
            one, two = [], []
            # Pairs and triples are by far the most common; all of them are compared at once.
            for k in (1, 2):
                at = np.concatenate([starts[:-1][size == n] + x for n in (2, 3) for x in range(n - k)])
                at = at[np.bitwise_count(fps[at] ^ fps[at + k]) <= max_bits]
                one.append(fps[at])
                two.append(fps[at + k])
            for a, n in zip(starts[:-1][size > 3].tolist(), size[size > 3].tolist()):
                if pairs := spanning_links(own := fps[a : a + n], max_bits):
                    at = np.array(pairs)
                    one.append(own[at[:, 0]])
                    two.append(own[at[:, 1]])
            yield pa.RecordBatch.from_arrays([np.concatenate(x).view(np.int64) for x in (one, two)], ["a", "b"])

    return run


def linked_fingerprints(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Components of distinct fingerprints (column ``fp``) that differ in few bits: ``fp``, ``root``.

    Fingerprints without a link have no row.  A cell with more than
    ``CELL_BLOCK`` fingerprints is dealt to blocks and every two blocks meet in
    a task of their own, so a task's rows stay bounded; what leaves a task is
    fewer links than it has rows, however dense the group.
    """
    cells = fps.select("fp", F.inline(_cells(F.col("fp"), max_bits)))
    crowded = cells.groupBy("part", "cell").count().where(F.col("count") > CELL_BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / CELL_BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), "blocks").cast("int")
    dealt = (
        cells.join(crowded, ["part", "cell"], "left")
        .select("part", "cell", "fp", blocks.alias("blocks"))
        .select("part", "cell", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("part", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    )
    keys = ["part", "cell", "i", "j"]
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(max_bits), "a long, b long")
    return components(links).select(F.col("node").alias("fp"), "root")


def simhash_groups(docs: DataFrame, words: int = 3, max_bits: int = 3, order: list[str] | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    ``docs`` has ``text`` and the columns ``order`` (``doc_id`` unless given);
    others are ignored.  Returns one row per document: ``order``, ``fp`` and
    ``first``, the smallest ``order`` of its group as a struct.  A null text, or
    one without words, has fingerprint 0 and is linked like any other.  Repeated
    rows are one fingerprint; a null id is the smallest only where a group has no other.
    """
    order = order or ["doc_id"]
    rows = staged(fingerprints(docs.select(*order, "text"), "text", words), "fingerprints")
    least = F.min(F.struct(F.col(order[0]).isNull().alias("none"), *order))
    each = staged(rows.groupBy("fp").agg(least.alias("first")), "distinct")
    roots = linked_fingerprints(each.select("fp"), max_bits)
    each = each.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    first = each.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(each.select("fp", "root").join(first, "root").select("fp", "first"), "fp")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id, or the first of equal ids."""
    docs, key = row_keyed(docs)
    order = ["doc_id", "file", "row"]
    groups = simhash_groups(docs.select(key.alias("key"), "doc_id", "text").select("key.*", "doc_id", "text"), words, max_bits, order)
    copies = groups.where((F.col("first.file") != F.col("file")) | (F.col("first.row") != F.col("row"))).select("file", "row")
    return docs.join(copies, (key["file"] == copies["file"]) & (key["row"] == copies["row"]), "left_anti")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group (three words, three bits)."""
    groups = simhash_groups(table(spark, base_dir, "documents"), words=3, max_bits=3)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )
