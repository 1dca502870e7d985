"""Deal documents to shards of equal size and keep linked documents together.

Documents start on shards given by a hash.  Groups that take much of a shard are
placed first, whole where one fits.  Then, in each round, every other group of linked
documents names the shard that holds most of it, and moves there as far as the
shard has room, counting what leaves it in the same round.  Groups that are still
apart and documents without links then fill the shards up, longest documents first
and group by group, so that all shards end with nearly the same number of bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.tables import row_keyed, staged, table

#: Groups that are apart after so many rounds are brought together as the shards are filled up.
ROUNDS = 4
#: A group with more than this part of a shard's bytes or rows is placed on its own: 64 for each shard at most.
LARGE = 32
#: Rows whose running total one task builds, about.
BLOCK_ROWS = 50_000
#: Documents are filled in by size: above 1/32 of a shard, above 1/1024 of one, then the rest.
SIZE_CLASSES = (32, 1024)


def _unit(*cols: Column | str) -> Column:
    """A fraction from 0 to 1 that the columns decide."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / (1 << 30)


def running_total(rows: DataFrame, value: Column, within: list[str], n: int, out: str, together: tuple[str, ...] = ("file", "row")) -> DataFrame:
    """Add the sum of ``value`` over all rows of the same ``within`` before each row.

    Rows are dealt to blocks by ``together`` and summed there, those with equal
    values next to each other; the blocks' totals, a small table, are summed on their own.
    """
    rows = rows.withColumn("block", F.pmod(F.xxhash64(*together), F.lit(n // BLOCK_ROWS + 1)))
    totals = rows.groupBy(*within, "block").agg(F.sum(value).alias("total"))
    before = F.sum("total").over(Window.partitionBy(*within).orderBy("block")) - F.col("total")
    order = [*together, *(c for c in ("file", "row") if c in rows.columns and c not in together)]
    in_block = Window.partitionBy(*within, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.sum(value).over(in_block) - value
    keys = [*within, "block"]
    return rows.withColumn("own", own).join(totals.select(*keys, before.alias("before")), keys).withColumn(out, F.col("own") + F.col("before")).drop("own", "before", "block")


def _loads(rows: DataFrame, shards: int) -> list[int]:
    """Bytes on every shard: as many numbers as there are shards."""
    found = {r["shard"]: r["load"] for r in rows.groupBy("shard").agg(F.sum("size").alias("load")).collect()}
    return [found.get(k, 0) for k in range(shards)]


def place_large(sizes: list[tuple[int, int]], shards: int, room: float) -> list[tuple[int, list[float], list[int]]]:
    """Shards for groups of the given ids and sizes, the largest first.

    A group goes to the emptiest shard if it fits there, else it fills one shard
    after the other.  Returns each group's id, its shards, and the share of the group up
    to which each of them takes its documents.
    """
    free, placed = [room] * shards, []
    for group, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        left, edges, taken = float(size), [], []
        while not taken or (left > 0 and len(taken) < shards):
            at = max((k for k in range(shards) if k not in taken), key=lambda k: free[k])
            part = min(left, max(free[at], 0.0))
            left, free[at] = left - part, free[at] - part
            taken.append(at)
            edges.append(1 - left / size)
        placed.append((group, [*edges[:-1], 1.0], taken))
    return placed


def quotas(flow: dict[tuple[int, int], int], loads: list[int], room: list[float]) -> list[float]:
    """The share of what asks for each shard that can go there, when ``flow`` bytes would go from shard to shard.

    What leaves a shard makes room on it.  Shares begin at 1 and fall until no shard gets too much.
    """
    share, asked = [1.0] * len(loads), [0] * len(loads)
    for (_, goal), size in flow.items():
        asked[goal] += size
    while True:
        leaving = [0.0] * len(loads)
        for (source, goal), size in flow.items():
            leaving[source] += share[goal] * size
        fits = [min(s, max(0.0, r - x + out) / a) if a else s for s, r, x, out, a in zip(share, room, loads, leaving, asked)]
        if max(a - b for a, b in zip(share, fits)) < 0.001:
            return fits
        share = fits


def propagate(linked: DataFrame, shards: int, room: list[float], rounds: int) -> DataFrame:
    """Move groups of linked documents (``file, row, size, group, shard``) to the shard that holds most of each."""
    for k in range(rounds):
        votes = linked.groupBy("group", "shard").agg(F.sum("size").alias("held"))
        # Of shards that hold as much, the one with more room is the likelier goal.
        rooms = F.array(*[F.lit(max(x, 0.0)) for x in room])
        luck = F.element_at(rooms, F.col("shard") + 1) * _unit("group", "shard", F.lit(k))
        goal = votes.groupBy("group").agg(F.max_by("shard", F.struct("held", luck)).alias("goal"))
        moving = staged(linked.join(goal, "group"), "moving")
        flow = {(r["shard"], r["goal"]): r["size"] for r in moving.where("shard <> goal").groupBy("shard", "goal").agg(F.sum("size").alias("size")).collect()}
        if not flow:
            break
        share = F.array(*map(F.lit, quotas(flow, _loads(linked, shards), room)))
        goes = _unit("group", F.lit(k)) < F.element_at(share, F.col("goal") + 1)
        linked = staged(moving.withColumn("shard", F.when(goes, F.col("goal")).otherwise(F.col("shard"))).drop("goal"), "moved")
    return linked


def fill(rows: DataFrame, loads: list[int], target: float) -> DataFrame:
    """Give ``rows`` shards so that loads come near the target: stretches of their running total, as long as what is missing.

    Documents of one group follow each other, so that only the ends of stretches part them.
    """
    limits, done = [float("inf"), *(target / x for x in SIZE_CLASSES), -1.0], None
    for high, low in zip(limits, limits[1:]):
        part = rows.where((F.col("size") <= high) & (F.col("size") > low))
        n, whole = part.agg(F.count("*"), F.sum("size")).first()
        if not n:
            continue
        missing = [max(0.0, target - x) for x in loads]
        scale, edge, edges = whole / (sum(missing) or 1.0), 0.0, []
        for x in missing:
            edge += x * scale
            edges.append(edge)
        middle = F.col("at") + F.col("size") / 2
        shard = F.least(F.size(F.filter(F.array(*map(F.lit, edges)), lambda x: x < middle)), F.lit(len(loads) - 1))
        dealt = staged(running_total(part, F.col("size"), [], n, "at", ("group",)).withColumn("shard", shard).drop("at"), "dealt")
        loads = [a + b for a, b in zip(loads, _loads(dealt, len(loads)))]
        done = dealt if done is None else done.unionByName(dealt)
    return rows.limit(0) if done is None else done


def balanced_shards(docs: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) to ``shards`` of equal bytes, equal texts together where they fit.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 8 more), ``text_crc32``, ``shard``
    and ``slot``, the document's place on its shard.  A null text has no bytes;
    null texts are one group, like empty ones.  Repeated rows are documents of their own.  A group larger
    than a shard fills several.
    """
    spark = docs.sparkSession
    docs, key = row_keyed(docs)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(key.alias("key"), "doc_id", text.alias("text")).select(
        "key.*", "doc_id", (F.octet_length("text") + 8).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("group"),
    )
    rows = staged(rows.withColumn("shard", F.pmod(F.xxhash64("file", "row"), F.lit(shards)).cast("int")), "documents")
    n, whole = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    target = whole / shards
    own = ["file", "row", "size", "group"]
    groups = staged(rows.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("whole")).where("n > 1"), "groups")
    is_large = (F.col("whole") > target / LARGE) | (F.col("n") > n / shards / LARGE)
    found = [(r["group"], r["whole"]) for r in groups.where(is_large).select("group", "whole").collect()]
    places = spark.createDataFrame(place_large(found, shards, target), "group long, edges array<double>, shards array<int>")
    # Large groups are told apart without a shuffle; no other group is too much for one task.
    marked = staged(rows.select(*own, "shard").join(F.broadcast(places), "group", "left"), "marked")
    taker = F.least(F.size(F.filter("edges", lambda x: x <= _unit("file", "row"))), F.size("edges") - 1)
    large = marked.where("edges is not null").select(*own, F.element_at("shards", taker + 1).alias("shard"))
    room = [target - x for x in _loads(large, shards)]

    others = marked.where("edges is null").select(*own, "shard")
    linked = propagate(staged(others.join(groups.select("group"), "group"), "linked"), shards, room, rounds)
    # Groups that are together and fit stay where they are.
    united = linked.groupBy("group").agg(F.min("shard").alias("shard"), F.max("shard").alias("other"), F.sum("size").alias("whole")).where("shard = other")
    limit = F.element_at(F.array(*map(F.lit, room)), F.col("shard") + 1)
    settled = running_total(united.drop("other"), F.col("whole"), ["shard"], n, "at", ("group",)).where(F.col("at") + F.col("whole") <= limit)
    settled = staged(settled.select("group", "shard"), "settled")
    kept = staged(linked.select(*own).join(settled, "group").select(*own, "shard").unionByName(large), "kept")
    free = staged(others.select(*own).join(settled, "group", "left_anti"), "free")
    dealt = kept.unionByName(fill(free, _loads(kept, shards), target), allowMissingColumns=True)
    slots = running_total(dealt.select("file", "row", "shard"), F.lit(1), ["shard"], n, "slot")
    return rows.drop("shard", "group").join(slots, ["file", "row"]).select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents on 24 shards of equal bytes."""
    found = balanced_shards(table(spark, base_dir, "documents"), 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
