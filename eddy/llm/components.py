"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import staged


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` has two columns of one ordered type, in any direction; nulls and
    links of a node to itself are ignored.  Returns ``node`` and ``root``.

    Each pass points every node's neighbours at the smallest node it knows,
    first the larger ones, then the smaller ones, until nothing changes; the
    number of passes grows with the logarithm of the longest chain.  A pass
    reads and writes links only, in the shared folder.
    """
    one, two = links.columns
    pair = (F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
    now = staged(links.where(F.col(one) != F.col(two)).select(*pair).distinct(), "links")
    state = _state(now)
    while state[0]:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        now = staged(
            small.select(F.greatest("b", "low").alias("a"), F.col("low").alias("b")).where("a <> b").union(least).distinct(),
            "links",
        )
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
