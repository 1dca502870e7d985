"""Mix sources to target weights by balanced sampling with the cube method.

A source's target over its size says how often each of its documents is taken:
the whole part is certain, the fraction is an inclusion probability.  The
flight moves the probabilities of three documents at a time along the one
direction that changes neither the expected number of documents nor their
expected words, until one of them is 0 or 1.  Blocks fly on their own; the two
or fewer open documents of each fly again together, level by level, until a
source has a single block.  What stays open there, with a few of the longest
documents, lands where the words come closest to the target.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.tables import free_name, row_keyed, staged, table
from eddy.session import ship_package

#: Documents that one task moves together at most, about.
BLOCK_ROWS = 20_000
#: Long documents kept for the landing of each source.
LANDING_ROWS = 12
#: A document is taken at most so often.
MOST_COPIES = 3
TINY = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row for each source: ``source`` and ``source_size``.  In the
    order of their names, null last, sources weigh 1, 2, 3 and so on again, and
    share all words by weight.  A source gives at most ``most`` times its size;
    the rest goes to the others by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    full, rank = Window.orderBy("full", "weight", "place"), F.row_number().over(named)
    rows = sizes.select("*", rank.alias("place"), ((rank - 1) % 3 + 1).alias("weight"))
    rows = rows.withColumn("full", most * F.col("source_size") / F.col("weight"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(most * F.col("source_size")).over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / open_weight
    rows = rows.withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("full") + TINY, F.struct("full", "level"))).over(everything)["level"]
    target = F.least(level * F.col("weight"), (most * F.col("source_size")).cast("double"))
    return rows.select("source", "source_size", "place", target.alias("target"))


def fly(share: list[float], size: list[int], draw: random.Random) -> list[float]:
    """Move inclusion probabilities until at most two are neither 0 nor 1."""
    share, window = list(share), []
    for k in range(len(share)):
        if not TINY < share[k] < 1 - TINY:
            share[k] = float(round(share[k]))
            continue
        window.append(k)
        if len(window) < 3:
            continue
        a, b, c = window
        step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(step):
            step = (1, -1, 0)
        up = min((1 - share[i] if u > 0 else share[i]) / abs(u) for i, u in zip(window, step) if u)
        down = min((share[i] if u > 0 else 1 - share[i]) / abs(u) for i, u in zip(window, step) if u)
        move = up if draw.random() * (up + down) < down else -down
        for i, u in zip(window, step):
            share[i] += move * u
            if not TINY < share[i] < 1 - TINY:
                share[i] = float(round(share[i]))
        window = [i for i in window if 0 < share[i] < 1]
    return share


def land(share: list[float], size: list[int]) -> list[float]:
    """Round the few open shares so that words, and then documents, come closest to what is due."""
    still = [k for k, x in enumerate(share) if 0 < x < 1]
    due, words = np.array([share[k] for k in still]), np.array([size[k] for k in still], float)
    choices = np.arange(1 << len(still))[:, None] >> np.arange(len(still)) & 1
    best = np.lexsort((abs((choices - due).sum(axis=1)), abs((choices - due) @ words).round()))[0]
    for k, x in zip(still, choices[best].tolist()):
        share[k] = float(x)
    return share


def _flight(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tie", "file", "row"], kind="stable")
        size, share, draw = rows["size"].tolist(), rows["share"].tolist(), random.Random(int(rows["tie"].iloc[0]))
        if not last:
            return rows.assign(share=fly(share, size, draw))
        # The longest open documents wait for the landing, where their choice evens out the words.
        still = sorted((k for k, x in enumerate(share) if TINY < x < 1 - TINY), key=lambda k: -size[k])[:LANDING_ROWS]
        flown = fly([0.0 if k in still else x for k, x in enumerate(share)], size, draw)
        for k in still:
            flown[k] = share[k]
        return rows.assign(share=land(flown, size))

    return run


def mix_sources(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often to take each document of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns one row per document: its place in the input (``file``, ``row``),
    ``doc_id``, ``size`` in words, ``source_size``, the source's ``target`` and
    ``copies`` (0 to 3).  A null text has no words; a null source is one source;
    repeated rows are documents of their own.  A source without words has target
    0.  Random steps follow from the rows, so a repeated run agrees.
    """
    ship_package(docs.sparkSession)
    docs, key = row_keyed(docs)
    rows = docs.select(key.alias("key"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = staged(rows.select("key.*", "doc_id", "source", "size", F.xxhash64("doc_id", "size", "key.row").alias("tie")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = staged(source_targets(sources.select("source", "source_size")).join(sources.select(F.col("source").alias("name"), "n"), F.col("source").eqNullSafe(F.col("name"))).drop("name"), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    due = rows.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "file", "row", "doc_id", "size", "tie", "place", "n", "source_size", "target", F.floor(ratio + TINY).alias("sure"),
        F.greatest(ratio - F.floor(ratio + TINY), F.lit(0.0)).alias("share"),
    )
    most = sources.agg(F.max("n")).first()[0] or 0
    blocks = F.ceil(F.col("n") / block_rows)
    done = []
    while True:
        last = most <= block_rows
        group = ["place", F.pmod("tie", blocks).alias("block")]
        flown = staged(due.groupBy(*group).applyInPandas(_flight(last), due.schema), "flight")
        if last:
            done.append(flown)
            break
        still = (F.col("share") > 0) & (F.col("share") < 1)
        done.append(flown.where(~still))
        # Each block leaves two open documents at most.
        due, most = flown.where(still), 2 * math.ceil(most / block_rows)
        blocks = F.ceil(2 * blocks / block_rows)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select("file", "row", "doc_id", "size", "source_size", "target", (F.col("sure") + F.col("share")).cast("int").alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: some not at all, others up to three times."""
    docs, key = row_keyed(docs)
    taken = mix_sources(docs).where("copies > 0").select("file", "row", F.sequence(F.lit(1), "copies").alias("times"))
    name = free_name(docs, "time_taken")
    met = docs.join(taken, (key["file"] == taken["file"]) & (key["row"] == taken["row"]))
    return met.select(*(docs[c] for c in docs.columns), F.explode(taken["times"]).alias(name)).drop(name)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that the mix takes from every document, repeats counted."""
    taken = mix_sources(table(spark, base_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
