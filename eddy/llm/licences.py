"""Licence notices in texts, found by votes of word pairs for the place of a template.

Every pair of neighbouring words is hashed and joined with the pairs of the
templates.  A match at word ``at`` of a text and word ``place`` of a template
votes for the diagonal ``at - place``.  Diagonals that lie close together are one
copy with words put in or left out.  The words of each such span are then
compared with the template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.tables import row_keyed, staged, table
from eddy.llm.wordspans import mix, span_hashes, spans, text_blocks
from eddy.session import ship_package

#: Words are runs of digits, letters and characters beyond ASCII, in lower case.
FOLD = np.full(256, 32, np.uint8)
for first, last in ((48, 57), (97, 122), (128, 255)):
    FOLD[first : last + 1] = np.arange(first, last + 1)
FOLD[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: A phrase stands word for word; a notice may differ in a fifth of its words.
    phrase: bool = True


#: Phrases that name a licence.
NAMES = [
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
]
#: Versions of licences, and the notices that licences ask to be put into files.
NOTICES = [
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("apache-2.0", "apache license version 2 0"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so""", False),
    Template("apache-2.0", """you may not use this file except in compliance with the License. You may obtain a copy of
        the License at http://www.apache.org/licenses/LICENSE-2.0""", False),
    Template("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""", False),
    Template("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""", False),
    Template("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""", False),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", False),
]
LEAST_SIMILARITY = 0.8
#: A diagonal of a notice needs three votes, and joins the next one up to eight words further.
LEAST_VOTES = 3
REACH = 8


def words_of(text: str | bytes | None) -> list[bytes]:
    raw = text.encode() if isinstance(text, str) else text or b""
    return FOLD[np.frombuffer(raw, np.uint8)].tobytes().split()


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one."""
    return mix(words[:-1] * np.uint64(3) + mix(words[1:] + np.uint64(1)))


def _template_pairs(templates: list[Template]) -> list[tuple[int, int, int]]:
    rows = []
    for k, template in enumerate(templates):
        data = np.frombuffer(b" ".join(words_of(template.text)), np.uint8)
        starts, ends, _ = spans(data, np.array([0, len(data)]))
        pairs = pair_hashes(span_hashes(data, starts, ends)).view(np.int64)
        rows += [(int(x), k, place) for place, x in enumerate(pairs)]
    return rows


def _paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = [c for c in batch.schema.names if c != "text"]
        for row, data, bounds in text_blocks(batch.column("text")):
            data = FOLD[data]
            starts, ends, of = spans(data, bounds)
            n = np.diff(of)
            hashes = span_hashes(data, starts, ends)
            pairs = np.append(pair_hashes(hashes), np.zeros(min(1, len(hashes)), np.uint64))
            # The last word of each text has no next one; its mark is in no template.
            pairs[of[1:][n > 0] - 1] = 0
            part = batch.slice(row, len(n))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in rest), pa.array(n, pa.int64()), pa.ListArray.from_arrays(pa.array(of, pa.int32()), pa.array(pairs.view(np.int64)))],
                [*rest, "n_words", "pairs"],
            )


def common_words(one: list[bytes], two: list[bytes]) -> int:
    """The most words that both lists hold in one order, one bit of a number for each word of ``one``."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(one)) - 1
    free = full
    for word in two:
        met = free & places.get(word, 0)
        free = (free + met | free - met) & full
    return len(one) - free.bit_count()


def _verified(templates: list[Template]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [words_of(t.text) for t in templates]
        for batch in batches:
            found = []
            for row, text, candidates in zip(range(batch.num_rows), batch.column("text"), batch.column("candidates")):
                words = words_of(text.as_py())
                for x in candidates.as_py():
                    own, want = words[x["start"] : x["stop"]], wanted[x["template"]]
                    score = common_words(want, own) / max(len(want), len(own))
                    if score == 1 or score >= LEAST_SIMILARITY and not templates[x["template"]].phrase:
                        found.append((row, x["template"], x["start"], x["stop"], score))
            at, *columns = zip(*found) if found else [()] * 5
            kept = batch.select(["file", "row"]).take(pa.array(at, pa.int64()))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(x, t) for x, t in zip(columns, kinds))], ["file", "row", "template", "start", "stop", "score"]
            )

    return run


def licence_spans(docs: DataFrame, templates: list[Template]) -> tuple[DataFrame, DataFrame]:
    """All documents with their number of words, and the places where they hold a template.

    The first table has ``file`` and ``row`` (which tell rows apart), ``doc_id`` and
    ``n_words``; the second ``file``, ``row``, ``template`` (its place in the list),
    ``start``, ``stop`` (words from 0) and ``score``, the share of words in common.
    A null text has no words.  Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs, key = row_keyed(docs)
    rows = docs.select(key.alias("key"), "doc_id", F.col("text").cast("binary").alias("text")).select("key.*", "doc_id", "text")
    schema = rows.select("file", "row", "doc_id", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("pairs")).schema
    pairs = rows.mapInArrow(_paired, schema).select("file", "row", "doc_id", "n_words", F.posexplode_outer("pairs").alias("at", "pair"))
    # Bounded by the words of the templates, which the caller gives.
    known = F.broadcast(spark.createDataFrame(_template_pairs(templates), "pair long, template int, place int"))
    sizes = [len(words_of(t.text)) for t in templates]
    asked = F.array(*[F.lit(n - 1 if t.phrase else LEAST_VOTES) for t, n in zip(templates, sizes)])
    # Words that no template holds fall together in one row for each document.
    votes = pairs.join(known, "pair", "left").groupBy("file", "row", "doc_id", "n_words", "template", (F.col("at") - F.col("place")).alias("shift")).agg(
        F.count("template").alias("votes"), F.min("at").alias("start"), (F.max("at") + 2).alias("stop")
    )
    votes = staged(votes.where(F.col("template").isNull() | (F.col("votes") >= F.get(asked, F.col("template")))), "votes")
    reach = F.array(*[F.lit(-1 if t.phrase else REACH) for t in templates])
    shifts = Window.partitionBy("file", "row", "template").orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(shifts) > F.get(reach, F.col("template"))
    merged = (
        votes.where("template IS NOT NULL").withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
        .withColumn("copy", F.sum("apart").over(shifts)).groupBy("file", "row", "template", "copy")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("stop").alias("stop"))
        .where(F.col("votes") >= F.get(F.array(*[F.lit(n // 2) for n in sizes]), F.col("template")))
    )
    candidates = staged(merged.groupBy("file", "row").agg(F.collect_list(F.struct("template", "start", "stop")).alias("candidates")), "candidates")
    found = rows.drop("doc_id").join(candidates, ["file", "row"]).mapInArrow(
        _verified(templates), "file long, row long, template int, start long, stop long, score double"
    )
    return votes.select("file", "row", "doc_id", "n_words").distinct(), found


def licence_labels(docs: DataFrame, names: list[Template] = NAMES, notices: list[Template] = NOTICES) -> DataFrame:
    """The licences that each document names, and where.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of ``names``), ``first_word`` and
    ``last_word`` (start of the first and last of these, null without one),
    ``base_labels``, ``labels`` (with those of ``notices``) and ``score``, that of the best
    match, 0 without one.  Labels are distinct, sorted and joined by commas.
    """
    templates = [*names, *notices]
    every, found = licence_spans(docs, templates)
    label = F.get(F.array(*[F.lit(t.label) for t in templates]), F.col("template"))
    base = F.col("template") < len(names)

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.collect_set(labels)))

    by_document = found.groupBy("file", "row").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), joined(F.when(base, label)).alias("base_labels"),
        joined(label).alias("labels"), F.max("score").alias("score"),
    )
    return every.join(by_document, ["file", "row"], "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences named in every document."""
    return licence_labels(table(spark, base_dir, "documents"))
