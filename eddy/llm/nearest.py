"""Exact highest inner products by reading sorted lists from the top.

Every component of the candidates is a list sorted by value.  A query reads a
list from the end that its own component favours.  What has been read of a candidate
bounds its score: values that are still unread count as the value where reading
stands for the upper bound, and as the last one of the list for the lower bound.
Reading stops when few candidates have an upper bound that reaches the k-th best
lower bound; only their scores are then summed in full.  Lists are read in
strides, and matrix products move the bounds of all queries and candidates of a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.tables import row_keyed, staged, table, whole_runs
from eddy.session import ship_package

#: Vectors in a block of candidates, and queries that one step compares with a block.
BLOCK_ROWS = 16_384
QUERY_ROWS = 256
#: Queries that one task holds beside its block, about.
PART_ROWS = 65_536
#: How much of every list has been read after each stride.
STRIDES = (1 / 32, 1 / 8, 1 / 4, 1 / 2, 3 / 4, 1.0)


def bounds(q: np.ndarray, x: np.ndarray, lists: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest scores that ``x`` can have for ``q`` when ``depth`` values of each sorted list are read.

    Values that equal the last one read count as read.
    """
    plus, minus = np.maximum(q, 0), np.minimum(q, 0)
    top, bottom = lists[-depth], lists[depth - 1]
    low = plus @ np.where(x >= top, x, lists[0]).T + minus @ np.where(x <= bottom, x, lists[-1]).T
    return low, plus @ np.maximum(x, top).T + minus @ np.minimum(x, bottom).T


def top_scores(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, keys: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each query, its number, the places and scores of candidates that include its ``k`` best, and how far it read.

    ``queries`` and ``rows`` are integer matrices; a candidate whose key equals the query's ``own`` is left out.
    Ties at the last score are all returned.
    """
    lists, n = np.sort(rows, axis=0).astype(float), len(rows)
    q, x = queries.astype(float), rows.astype(float)
    active = np.arange(len(q))
    for share in STRIDES:
        depth = int(np.ceil(share * n))
        low, high = bounds(q[active], x, lists, depth)
        low[own[active][:, None] == keys[None, :]] = -np.inf
        floor = np.partition(low, n - k, axis=1)[:, n - k] if n > k else np.full(len(active), -np.inf)
        can = high >= np.where(np.isfinite(floor), floor - 1e-6 * (1 + np.abs(floor)), -np.inf)[:, None]
        done = (can.sum(axis=1) <= max(64, n // 16)) | (depth == n)
        for at in np.flatnonzero(done):
            i = int(active[at])
            places = np.flatnonzero(can[at] & (keys != own[i]))
            scores = rows[places] @ queries[i]
            if len(places) > k:
                last = np.partition(scores, len(scores) - k)[len(scores) - k]
                places, scores = places[scores >= last], scores[scores >= last]
            yield i, places, scores, depth
        active = active[~done]
        if not len(active):
            return


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), max(1, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_runs(batches, ["block", "part"]):
            for a, b in zip(starts[:-1], starts[1:]):
                group = rows.slice(a, b - a)
                asks = group["asks"].to_numpy(zero_copy_only=False)
                keys, ids, vectors = group["key"].to_numpy(), group["vec_id"].to_numpy(), _matrix(group["v"])
                asked, held = np.flatnonzero(asks), np.flatnonzero(~asks)
                if not len(held):
                    continue
                for first in range(0, len(asked), QUERY_ROWS):
                    at = asked[first : first + QUERY_ROWS]
                    for i, places, scores, _ in top_scores(vectors[at], keys[at], vectors[held], keys[held], k):
                        # Of equal scores only the smallest ids can count.
                        order = np.lexsort((ids[held][places], -scores))[:k]
                        own = np.full(len(order), at[i])
                        yield pa.RecordBatch.from_arrays(
                            [ids[own], keys[own], ids[held][places[order]], scores[order]], ["query_id", "query_key", "vec_id", "score"]
                        )

    return run


def best_matches(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``vectors`` has ``vec_id`` (long) and ``v`` (array of long); ``is_query`` selects the
    queries.  Returns ``query_id, rank, vec_id, score``, ties by smaller ``vec_id``.
    Queries meet the candidates part by part and block by block, so each task holds
    one part of the queries and one block.
    Shorter vectors count as ending in zeros.  Repeated rows are candidates, and
    queries, of their own.  A null id can't be told and takes no part.
    """
    ship_package(vectors.sparkSession)
    vectors, key = row_keyed(vectors)
    rows = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", F.xxhash64(key).alias("key"), "v")
    rows = staged(rows, "vectors")
    blocks, parts = (found // size + 1 for found, size in zip(rows.agg(F.count("*"), F.count_if(is_query)).first(), (BLOCK_ROWS, PART_ROWS)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_of = lambda n: F.pmod("key", F.lit(n)).cast("int")
    held = rows.select(one_of(blocks).alias("block"), each(parts).alias("part"), F.lit(False).alias("asks"), "key", "vec_id", "v")
    asked = rows.where(is_query).select(each(blocks).alias("block"), one_of(parts).alias("part"), F.lit(True).alias("asks"), "key", "vec_id", "v")
    found = held.unionByName(asked).repartition("block", "part").sortWithinPartitions("block", "part").mapInArrow(_search(k), "query_id long, query_key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding, on components in steps of 1/256."""
    rows = table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("x", lambda c: F.floor(c * 256))
    return best_matches(rows.where(F.col("x").isNotNull() & finite).select("vec_id", whole.alias("v")), F.col("vec_id") % 50 == 0)
