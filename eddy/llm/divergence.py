"""How the sources of a language differ in their use of words.

The counts of a group of documents form a segment tree over the ids of the
kept terms.  Trees are hash-consed: equal subtrees, such as stretches of terms
that a source never uses, are one node.  Two trees are compared by walking them
together, and a pair of nodes that meets again is priced once.  Terms are cut
into blocks, so a task holds the trees of some sources over one block.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.tables import staged, table
from eddy.session import ship_package

#: Terms are runs of letters and characters beyond ASCII, in lower case.
FOLD = np.full(256, 32, np.uint8)
for first, last in ((97, 122), (128, 255)):
    FOLD[first : last + 1] = np.arange(first, last + 1)
FOLD[65:91] = np.arange(97, 123)

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: About so many terms make a block; so many sources are compared with as many others in one task.
BLOCK_TERMS = 1 << 12
BUCKET_SOURCES = 32
#: Different terms that a task counts before it hands them on.
HELD_TERMS = 500_000


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fold = FOLD.tobytes()
    seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in seen.items():
            n = len(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x] * n, pa.string()) for x in (lang, source)]
                + [pa.array(list(uses), pa.binary()), pa.array(uses.values(), pa.int64()), pa.array(map(documents.__getitem__, uses), pa.int64())],
                ["lang", "source", "term", "n", "documents"],
            )

    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            uses, documents = seen.setdefault((lang, source), (Counter(), Counter()))
            words = (text.as_py() or b"").translate(fold).split()
            uses.update(words)
            documents.update(set(words))
        if sum(len(x) for x, _ in seen.values()) > HELD_TERMS:
            yield from handed_on()
            seen.clear()
    yield from handed_on()


def term_counts(docs: DataFrame) -> DataFrame:
    """Uses of each term and documents that hold it, by language and source."""
    ship_package(docs.sparkSession)
    rows = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counted = rows.mapInArrow(_counted, "lang string, source string, term binary, n long, documents long")
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Each count's smoothed share of all uses, in billionths, from 1 on."""
    return np.array([1 + SCALE * (c + 2) // (total + 2 * terms) if c >= 0 else 0 for c in counts.tolist()], np.int64)


class Trees:
    """Hash-consed segment trees: one row of leaf counts for each group, of a length that is a power of two.

    A node is a number of its level; ``children`` has the two nodes below each.
    """

    def __init__(self, leaves: np.ndarray):
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        nodes = nodes.reshape(leaves.shape)
        self.children: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            pairs, above = np.unique(nodes[:, ::2] * (1 << 31) + nodes[:, 1::2], return_inverse=True)
            self.children.append(np.stack([pairs >> 31, pairs & (1 << 31) - 1]))
            nodes = above.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def walk(self, one: int, others: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Walk the tree ``one`` together with each of ``others``; a met pair of nodes is followed once.

        Returns, from the roots down, where each pair's two lower pairs stand in
        the next list, and the pairs of leaves: other tree, own count, other count.
        """
        met = np.stack([np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]])
        steps = []
        for below in reversed(self.children):
            nodes = int(below.max()) + 1
            lower = [(met[0] * nodes + below[side][met[1]]) * nodes + below[side][met[2]] for side in (0, 1)]
            keys, at = np.unique(np.concatenate(lower), return_inverse=True)
            steps.append(at.reshape(2, -1))
            met = np.stack([keys // nodes // nodes, keys // nodes % nodes, keys % nodes])
        return steps, met


def distances(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // np.maximum(own + other, 1)


def highest_leaves(steps: list[np.ndarray], prices: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Places and prices of the highest leaves of one walked pair of trees, the first of equal ones first.

    Leaves below zero are left out.
    """
    levels = [prices]
    for below in reversed(steps):
        levels.append(levels[-1][below].max(axis=0))
    levels.reverse()
    open_pairs, found = [(-int(levels[0][0]), 0, 0, 0)], []
    while open_pairs and len(found) < most:
        price, place, depth, at = heapq.heappop(open_pairs)
        if price > 0:
            break
        if depth == len(steps):
            found.append((place, -price))
            continue
        for side in (0, 1):
            below = int(steps[depth][side, at])
            heapq.heappush(open_pairs, (-int(levels[depth + 1][below]), place + side * (1 << len(steps) - depth - 1), depth + 1, below))
    return found


COMPARED = "lang string, block long, part string, source string, item string, place long, value long"


def _compared(key: tuple, groups: pa.Table) -> pa.Table:
    """Price the trees of some sources over one block of terms, with each other and with their language."""
    lang, block, one_bucket, two_bucket = (x.as_py() for x in key)
    groups = groups.to_pylist()
    terms = max(int(g["terms"]) for g in groups)
    places = max(len(g["places"]) for g in groups if g["source"] is None)
    leaves = np.full((len(groups), 1 << max(0, places - 1).bit_length()), -1, np.int64)
    leaves[:, :places] = 0
    for row, g in zip(leaves, groups):
        row[np.array(g["places"], np.int64)] = g["counts"]
    trees = Trees(leaves)
    share = np.stack([shares(trees.counts, int(g["total"]), terms) if terms else 0 * trees.counts for g in groups])
    whole = next(k for k, g in enumerate(groups) if g["source"] is None)
    sources = [k for k, g in enumerate(groups) if k != whole]
    out = []
    for one in sources:
        name, bucket = groups[one]["source"], groups[one]["bucket"]
        others = np.array([k for k in sources if (groups[k]["bucket"], groups[k]["source"]) > (bucket, name)
                           and (one_bucket == two_bucket or groups[k]["bucket"] != bucket)], np.int64)
        if len(others):
            steps, (of, own, other) = trees.walk(one, others)
            values = distances(share[one][own], share[others[of], other])
            for below in reversed(steps):
                values = values[below].sum(axis=0)
            out += [("pair", name, groups[k]["source"], None, int(v)) for k, v in zip(others, values)]
        if one_bucket == two_bucket and places:
            steps, (_, own, other) = trees.walk(one, np.array([whole]))
            p, q = share[one][own], share[whole][other]
            values = np.where((trees.counts[own] > 0) & (p > q), distances(p, q), -1)
            out += [("term", name, None, place, value) for place, value in highest_leaves(steps, values, TOP_TERMS)]
    columns = list(zip(*out)) or [()] * 5
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    return pa.table([pa.array([lang] * len(out), pa.string()), pa.array([block] * len(out), pa.int64()), *(pa.array(x, t) for x, t in zip(columns, kinds))],
                    names=[c.split()[0] for c in COMPARED.split(", ")])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compare the sources of each language by the terms that enough of its documents hold.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has
    the distance to each other source, part ``term`` the ten terms that a source
    uses most above its language.  Equal values are ranked by item.  Null texts,
    languages and sources are empty ones; repeated rows count as documents of
    their own.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    counts = staged(term_counts(docs), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")).where(F.col("documents") >= least_documents)
    kept = staged(kept.select("lang", "term", "n"), "kept")
    # One row for each language, then for each language and source.
    languages = docs.select("lang").distinct().join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total")), "lang", "left").na.fill(0)
    languages = languages.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("long"))
    languages = staged(languages, "languages")
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    placed = kept.join(languages.select("lang", "blocks"), "lang").select("lang", "term", "n", block)
    placed = staged(placed.withColumn("place", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1), "placed")

    held = staged(counts.join(placed.drop("n"), ["lang", "term"]).select("lang", "source", "block", "place", "n"), "held")
    groups = docs.select("lang", "source").distinct().join(held.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0)
    n_sources = F.count("*").over(Window.partitionBy("lang"))
    groups = groups.withColumn("buckets", F.ceil(n_sources / BUCKET_SOURCES).cast("long")).withColumn("bucket", F.pmod(F.xxhash64("source"), "buckets"))
    groups = staged(groups, "groups")

    leaves = [F.transform("leaves", lambda x: x["place"]).alias("places"), F.transform("leaves", lambda x: x["n"]).alias("counts")]
    pairs = F.collect_list(F.struct("place", "n")).alias("leaves")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    of_sources = (
        groups.join(languages.select("lang", "terms", "blocks"), "lang").select("lang", "source", "total", "terms", "buckets", "bucket", every_block)
        .join(held.groupBy("lang", "source", "block").agg(pairs), ["lang", "source", "block"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)))
        .select("lang", "block", F.least("bucket", "other").alias("one"), F.greatest("bucket", "other").alias("two"), "source", "bucket", "total", "terms", "leaves")
    )
    of_language = languages.select("lang", "total", "terms", every_block).join(placed.groupBy("lang", "block").agg(pairs), ["lang", "block"], "left")
    tasks = groups.groupBy("lang").agg(F.max("buckets").alias("buckets")).withColumn("one", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)))
    tasks = tasks.withColumn("two", F.explode(F.sequence("one", F.col("buckets") - 1))).drop("buckets")
    of_language = of_language.join(tasks, "lang").withColumn("source", F.lit(None).cast("string")).withColumn("bucket", F.lit(None).cast("long"))
    empty = F.coalesce("leaves", F.array().cast("array<struct<place:int,n:bigint>>")).alias("leaves")
    trees = of_sources.unionByName(of_language).select("lang", "block", "one", "two", "source", "bucket", "total", "terms", empty)
    trees = trees.select("lang", "block", "one", "two", "source", "bucket", "total", "terms", *leaves)
    compared = staged(trees.groupBy("lang", "block", "one", "two").applyInArrow(_compared, COMPARED), "compared")

    sums = compared.where("part = 'pair'").groupBy("lang", "part", "source", "item").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", "part", "item", "source", "value"))
    terms = compared.where("part = 'term'").drop("item").join(placed.select("lang", "block", "place", F.col("term").alias("item")), ["lang", "block", "place"])
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    found = both.unionByName(terms.select(both.columns)).select("lang", "source", "part", "item", "value", rank)
    return found.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ."""
    return source_divergence(table(spark, base_dir, "documents"))
