"""Repeated passages: paragraphs that match or nearly match, and passages inside longer ones.

Lines of at least five words are compared as paragraphs: equal ones belong together,
and for others MinHash bands bring likely pairs together, and the exact Jaccard
similarity of their five-word shingles decides.  A passage put into another paragraph
hardly changes that paragraph's similarity, so all stretches of 24 words are compared too.
Each is known by the least hash of its eight-word shingles, its seed: equal stretches
have equal seeds wherever they stand, neighbours mostly share theirs, and only
stretches whose seed stands in several documents are hashed: first all neighbours with
one seed as a whole, then one by one where documents agree on a part of them only.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.components import components
from eddy.llm.tables import free_name, row_keyed, staged, table, whole_runs
from eddy.llm.wordspans import mix, run_hashes, shingles, span_hashes, spans, text_blocks
from eddy.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
#: 12 bands of 4 rows find a pair at similarity 0.8 with probability 0.998.
BANDS, BAND_ROWS = 12, 4
#: A paragraph has one shingle at least.
LINE_WORDS = SHINGLE
#: A passage inside paragraphs has at least so many words. It is found to its last word.
PASSAGE_WORDS = 24
SEED_WORDS = 8
#: Paragraphs of one likely group that one task compares at most, twice.
GROUP_BLOCK = 2000
#: A seed or stretch that stands in more places than this, and than this share of all, is combined before it is shuffled.
FREQUENT, FREQUENT_SHARE = 5000, 0.001
STEPS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _joined(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for the words from each start to the next."""
    size = np.diff(np.append(starts, len(words)))
    place = (np.arange(len(words)) - np.repeat(starts, size)).astype(np.uint64)
    return np.add.reduceat(mix(words + mix(place + np.uint64(9))), starts)


def seeds(words: np.ndarray) -> np.ndarray:
    """The least shingle hash of every stretch of ``PASSAGE_WORDS`` words."""
    least, width, size = shingles(words, SEED_WORDS), 1, PASSAGE_WORDS - SEED_WORDS + 1
    while width < size:
        step = min(width, size - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every seed: its text's number, its hash, the first stretch that has it and how many in a row do."""
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            starts, ends, of = spans(data, bounds)
            if len(starts) < PASSAGE_WORDS:
                continue
            found = seeds(span_hashes(data, starts, ends))
            text = np.searchsorted(of, np.arange(len(found)), "right") - 1
            whole = np.flatnonzero(np.arange(len(found)) + PASSAGE_WORDS <= of[text + 1])
            if not len(whole):
                continue
            found, text = found[whole], text[whole]
            at = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])]))
            values = [found[at].view(np.int64), (whole - of[text])[at].astype(np.int32), np.diff(np.append(at, len(found))).astype(np.int32)]
            yield _rows(batch, first + text[at], ["piece", "place", "stretches"], values)


def _flat(column: pa.Array, first: int, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For rows of a column of lists of structs: each element's row, counted from ``first``, and its fields."""
    part = column.slice(first, n)
    size = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(n), size), [x.to_numpy(zero_copy_only=False).astype(np.int64) for x in part.flatten().flatten()]


def _hashed(each: bool):
    """Hash the neighbouring stretches that are asked for, as a whole or ``each`` of them; ``stays`` is false if words of it go with a line."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                starts, ends, of = spans(data, bounds)
                text, (place, size, seed) = _flat(batch.column("asked"), first, len(bounds) - 1)
                if not len(text):
                    continue
                if each:
                    place = np.repeat(place - np.cumsum(size) + size, size) + np.arange(size.sum())
                    text, seed, size = np.repeat(text, size), np.repeat(seed, size), np.ones(len(place), np.int64)
                at, length = of[text] + place, size + PASSAGE_WORDS - 1
                hashes = run_hashes(span_hashes(data, starts, ends), at, length)
                start, stop = starts[at], ends[at + length - 1]
                owner, (gone, till) = _flat(batch.column("gone"), first, len(bounds) - 1)
                gone, till = np.sort(gone + bounds[owner]), np.sort(till + bounds[owner])
                stays = np.append(gone, len(data))[np.searchsorted(till, start, "right")] >= stop
                numbers = [x.astype(np.int32) for x in (place, size, start - bounds[text], stop - bounds[text])]
                yield _rows(batch.select(["nr"]), first + text, ["piece", "seed", "place", "stretches", "start", "stop", "stays"], [hashes.view(np.int64), seed, *numbers, pa.array(stays)])

    return run


def _apart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text, those that it keeps without the parts that an earlier text keeps."""
    for batch in batches:
        out = []
        for nr, runs in zip(batch.column("nr").to_pylist(), batch.column("runs").to_pylist()):
            gone = []
            for x in sorted((x for x in runs if x["first"] != nr), key=lambda x: x["start"]):
                out.append((nr, x["start"], x["stop"], x["first"]))
                if gone and x["start"] <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], x["stop"])
                else:
                    gone.append([x["start"], x["stop"]])
            for x in runs:
                if x["first"] == nr:
                    at, k = x["start"], bisect_right(gone, x["start"], key=lambda g: g[1])
                    while at < x["stop"]:
                        start, stop = gone[k] if k < len(gone) else (x["stop"], x["stop"])
                        if at < start:
                            out.append((nr, at, min(start, x["stop"]), nr))
                        at, k = stop, k + 1
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["nr", "start", "stop", "first"])


def _rows(batch: pa.RecordBatch, at: np.ndarray, names: list[str], values: list) -> pa.RecordBatch:
    keys = [c for c in batch.schema.names if c != "text"]
    return pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at)) for c in keys), *values], [*keys, *names])


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line of enough words: its text's number, its hash, bytes and MinHash bands."""
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            starts, ends, of = spans(data, bounds)
            edges = np.searchsorted(starts, np.union1d(np.flatnonzero(data == 10), bounds))
            size = np.diff(edges)
            a, size = edges[:-1][size >= LINE_WORDS], size[size >= LINE_WORDS]
            if not len(a):
                continue
            # The words of these lines in a row; line k begins at at[k].
            at = np.cumsum(size) - size
            words = span_hashes(data, starts, ends)[np.arange(size.sum()) + np.repeat(a - at, size)]
            inside = np.ones(len(words), bool)
            for k in range(1, SHINGLE):
                inside[at + size - k] = False
            flat, begins = shingles(words, SHINGLE)[inside[: 1 - SHINGLE]], at - (SHINGLE - 1) * np.arange(len(at))
            least = np.stack([np.minimum.reduceat(flat * step, begins) for step in STEPS]).reshape(BANDS, BAND_ROWS, -1)
            bands = sum(mix(least[:, r] + np.uint64(r + 1)) for r in range(BAND_ROWS))
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.T.ravel().view(np.int64))
            text = np.searchsorted(of, a, "right") - 1
            values = [mix(_joined(words, at)).view(np.int64), starts[a] - bounds[text], ends[a + size - 1] - bounds[text], lists]
            yield _rows(batch, first + text, ["line", "start", "stop", "bands"], values)


def _line_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of the lines that are asked for."""
    for batch in batches:
        lines, sets = [], []
        for text, asked in zip(batch.column("text"), batch.column("asked").to_pylist()):
            raw = text.as_py()
            for x in asked:
                data = np.frombuffer(raw[x["start"] : x["stop"]], np.uint8)
                starts, ends, _ = spans(data, np.array([0, len(data)]))
                lines.append((x["root"], x["line"]))
                sets.append(np.unique(shingles(span_hashes(data, starts, ends), SHINGLE)).tobytes())
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in lines]), pa.array([x[1] for x in lines]), pa.array(sets, pa.binary())], ["root", "line", "found"])


def similar_links(sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links that join what pairs of at least that Jaccard similarity join."""
    sizes = np.array([len(x) for x in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    left, found = np.ones(len(sets), bool), []
    while left.any():
        queue = [int(np.flatnonzero(left)[0])]
        left[queue[0]] = False
        while queue and left.any():
            at = queue.pop()
            own = sets[at]
            place = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            both = np.bincount(owner[own[place] == flat], minlength=len(sets))
            hit = np.flatnonzero(left & (both >= least * (sizes + len(own) - both) - 1e-9)).tolist()
            found += [(at, x) for x in hit]
            queue += hit
            if hit:
                left[hit] = False
                keep = left[owner]
                flat, owner = flat[keep], owner[keep]
    return found


def _compare(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_runs(batches, ["root", "i", "j"]):
            lines, found = rows["line"].to_numpy(), rows["found"]
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                pairs = similar_links([np.frombuffer(x.as_py(), np.uint64) for x in found.slice(a, b - a)], least)
                if pairs:
                    at = np.array(pairs) + a
                    yield pa.RecordBatch.from_arrays([lines[at[:, 0]], lines[at[:, 1]]], ["a", "b"])

    return run


def similar_paragraphs(texts: DataFrame, lines: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Classes of different lines that are similar, directly or over others: ``line`` (its hash) and ``root``."""
    # Each band has hash functions of its own, so its buckets are not those of other bands.
    buckets = lines.select("line", F.explode("bands").alias("bucket"))
    ends = buckets.groupBy("bucket").agg(F.min("line").alias("lowest"), F.max("line").alias("highest"))
    mixed = staged(ends.where("lowest <> highest").drop("highest"), "buckets")
    likely = components(buckets.join(mixed, "bucket").select("line", "lowest"))
    each = lines.join(likely, F.col("line") == F.col("node")).groupBy("root", "line").agg(F.min(F.struct("nr", "start", "stop")).alias("at"))
    asked = each.groupBy("at.nr").agg(F.collect_list(F.struct("root", "line", "at.start", "at.stop")).alias("asked"))
    sets = staged(texts.join(asked, "nr").select("text", "asked").mapInArrow(_line_sets, "root long, line long, found binary"), "shingles")
    blocks = sets.groupBy("root").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("line"), "blocks").cast("int")
    dealt = (
        sets.join(blocks, "root").select("root", "line", "found", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "line", "found")
    )
    keys = ["root", "i", "j"]
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(least), "a long, b long")
    return components(links).select(F.col("node").alias("line"), "root")


def frequent_pieces(pieces: DataFrame) -> list[int]:
    """All pieces in more than ``FREQUENT`` places and ``FREQUENT_SHARE`` of all, and maybe rarer ones: a thousand at most."""
    share = max(FREQUENT / max(1, pieces.count()), FREQUENT_SHARE)
    return pieces.stat.freqItems(["piece"], share).first()[0] if share < 1 else []


def shared_pieces(pieces: DataFrame, who: Column) -> DataFrame:
    """The pieces that stand in more than one text, with ``first``, the least ``who`` that holds each.

    ``who`` is the text's number, or null where a text can't be the first.  Pieces of
    equal words meet in one task, but for frequent ones: of those only each
    task's least and greatest texts are shuffled, and joined back.
    """
    frequent, same = F.col("piece").isin(frequent_pieces(pieces)), Window.partitionBy("piece")
    ends = {"first": F.min(who), "last": F.max("nr"), "least": F.min("nr")}
    often = pieces.where(frequent)
    often = often.join(F.broadcast(often.groupBy("piece").agg(*[x.alias(c) for c, x in ends.items()])), "piece")
    rest = pieces.where(~frequent).select("*", *[x.over(same).alias(c) for c, x in ends.items()])
    return rest.unionByName(often).where("least <> last and first is not null").drop("least", "last")


def shared_stretches(texts: DataFrame, gone: DataFrame) -> DataFrame:
    """Passages that another text also holds: ``nr``, ``start``, ``stop`` and ``first``, the text that keeps it.

    ``gone`` has the lines that are removed as paragraphs; a text keeps no stretch
    for others that touches one of its own.
    """
    lines = gone.groupBy("nr").agg(F.collect_list(F.struct("start", "stop")).alias("gone"))
    none = F.array().cast("array<struct<start:long,stop:long>>")
    columns = "nr long, piece long, seed long, place int, stretches int, start int, stop int, stays boolean"
    stays = F.when(F.col("stays"), F.col("nr"))

    def hashed(seeds: DataFrame, each: bool) -> DataFrame:
        asked = shared_pieces(seeds, F.col("nr")).groupBy("nr").agg(F.collect_list(F.struct("place", "stretches", "piece")).alias("asked"))
        near = texts.join(asked, "nr").join(lines, "nr", "left").withColumn("gone", F.coalesce("gone", none))
        return staged(near.mapInArrow(_hashed(each), columns), "stretches")

    wide = hashed(staged(texts.mapInArrow(_seeds, "nr long, piece long, place int, stretches int"), "seeds"), False)
    whole = staged(shared_pieces(wide.drop("seed"), stays).where("first <= nr"), "whole")
    # A text that an earlier one covers as a whole has nothing to add; the others may still agree in part.
    rest = wide.join(whole.where("first < nr").select("nr", "place"), ["nr", "place"], "left_anti")
    single = hashed(staged(rest.select("nr", F.col("seed").alias("piece"), "place", "stretches"), "partial-seeds"), True)
    shared = whole.unionByName(shared_pieces(single.drop("seed"), stays).where("first <= nr"))

    in_first = Window.partitionBy("nr", "first").orderBy("place")
    reached = F.max(F.col("place") + F.col("stretches")).over(in_first.rowsBetween(Window.unboundedPreceding, -1))
    runs = shared.withColumn("begins", F.when(F.col("place") <= reached, 0).otherwise(1)).withColumn("run", F.sum("begins").over(in_first))
    runs = runs.groupBy("nr", "first", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    by_text = runs.groupBy("nr").agg(F.collect_list(F.struct("start", "stop", "first")).alias("runs"))
    return by_text.mapInArrow(_apart, "nr long, start long, stop long, first long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every place where a document holds a passage that another document also holds.

    ``docs`` has ``doc_id`` and ``text``.  Returns the document's place in the input
    (``file``, ``row``), ``doc_id``, the passage's ``start`` and ``stop`` in bytes, its ``kind``
    (``exact`` or ``similar``), ``first_doc_id``, a document that keeps the passage, and ``removed``,
    false in the document that keeps it.  Null and empty texts hold no passage.  Repeated rows are
    documents of their own, of which the first keeps its text.  Repeats within one document don't count.
    """
    ship_package(docs.sparkSession)
    docs, key = row_keyed(docs)
    rows = docs.select(key.alias("key"), "doc_id", F.col("text").cast("binary").alias("text")).select("key.*", "doc_id", "text")
    # Texts are numbered in the order in which they keep a passage.
    order = rows.select("file", "row", "doc_id").orderBy(F.col("doc_id").asc_nulls_last(), "file", "row")
    order = staged(order.withColumn("nr", F.monotonically_increasing_id()), "order")
    texts = staged(rows.where("text <> ''").join(order.select("file", "row", "nr"), ["file", "row"]).select("nr", "text"), "texts")

    lines = staged(texts.mapInArrow(_lines, "nr long, line long, start long, stop long, bands array<long>"), "lines")
    classes = similar_paragraphs(texts, lines)
    # Each different line once, with the texts that hold it; a line without similar ones is a class of its own.
    holders = lines.groupBy("line").agg(F.min("nr").alias("first"), F.max("nr").alias("last"))
    classed = staged(holders.join(classes, "line", "left").withColumn("root", F.coalesce("root", "line")), "line-classes")
    firsts = classed.groupBy("root").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.when(F.count("*") > 1, "similar").otherwise("exact").alias("kind"),
    ).where("first <> last")
    repeated = staged(classed.select("line", "root").join(firsts, "root").select("line", "first", "kind"), "repeated-lines")
    alike = staged(lines.join(repeated, "line").select("nr", "start", "stop", "first", "kind"), "paragraphs")

    inside = shared_stretches(texts, alike.where("first <> nr").select("nr", "start", "stop"))
    places = alike.unionByName(inside.withColumn("kind", F.lit("exact")))
    keeper = order.select(F.col("nr").alias("first"), F.col("doc_id").alias("first_doc_id"))
    return places.join(order, "nr").join(keeper, "first").select(
        "file", "row", "doc_id", "start", "stop", "kind", "first_doc_id", (F.col("first") != F.col("nr")).alias("removed"),
    )


def _cut(column: str, cuts_column: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans_ in zip(batch.column(column).to_pylist(), batch.column(cuts_column).to_pylist()):
                if spans_:
                    raw, at, kept = text.encode(), 0, []
                    for x in sorted(spans_, key=lambda x: (x["start"], x["stop"])):
                        kept.append(raw[at : max(at, x["start"])])
                        at = max(at, x["stop"])
                    text = b"".join([*kept, raw[at:]]).decode("utf-8", "replace").strip()
                texts.append(text)
            names = [c for c in batch.schema.names if c != cuts_column]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == column else batch.column(c) for c in names], names)

    return run


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage cut out of all documents but one.

    ``n_chars``, where there is such a column, follows the text.  A document of
    which nothing is left goes; other documents and columns stay as they are.
    """
    docs, key = row_keyed(docs)
    found = repeated_passages(docs).where("removed").groupBy("file", "row").agg(F.collect_list(F.struct("start", "stop")).alias("cut_spans"))
    name = free_name(docs, "cut_spans")
    met = docs.join(found, (key["file"] == found["file"]) & (key["row"] == found["row"]), "left")
    out = met.select(*(docs[c] for c in docs.columns), found["cut_spans"].alias(name)).mapInArrow(_cut("text", name), docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.where("text is null or text <> ''")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All repeated passages of the documents, with the document that keeps each."""
    return repeated_passages(table(spark, base_dir, "documents")).drop("file", "row")
