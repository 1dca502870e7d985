"""Quality rules on whole documents and on lines that recur across a host.

Every document is measured on its own first.  Then lines are normalised and
hashed, the documents of each host that hold a line are counted, and lines in
more documents than the host's limit are taken out of the texts.  A document that
keeps too little of its text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.tables import free_name, row_keyed, staged, table
from eddy.llm.wordspans import SPACE, mix, shingles, span_hashes, spans, text_blocks
from eddy.session import ship_package

#: A line in more than this share of a host's documents is boilerplate, if it is in more than a few.
LINE_SHARE = 0.01
LINE_DOCUMENTS = 20
#: A document must keep this share of its words, and as many words as the base rules ask for.
LEAST_SHARE = 0.5
LEAST_WORDS = 50
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Lines are compared in lower case, with every digit as 0 and white space as one mark.
LINE_FOLD = np.arange(256, dtype=np.uint8)
LINE_FOLD[65:91] += 32
LINE_FOLD[48:58] = 48

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: A line's hash, its words, its bytes in the text with the line end, and whether the text has it for the first time.
LINE = pa.struct([("line", pa.int64()), ("words", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("new", pa.bool_())])


def measure(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """For each text of a block: the measures, and the fields of ``LINE`` for its lines that have a word."""
    starts, ends, of = spans(data, bounds)
    words = span_hashes(data, starts, ends)
    folded = span_hashes(LINE_FOLD[data], starts, ends)
    points = np.concatenate([[0], np.cumsum(((data & 0xC0) != 0x80) & ~SPACE[data])])[bounds]
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])[bounds]
    breaks = np.flatnonzero(data == 10)
    for k in range(len(bounds) - 1):
        a, b = of[k], of[k + 1]
        n, own = int(b - a), words[a:b]
        if not n:
            yield [0, 0, int(symbols[k + 1] - symbols[k]), 0, 0], [np.zeros(0, np.int64)] * len(LINE)
            continue
        windows, where, times = np.unique(shingles(own, 3), return_inverse=True, return_counts=True)
        twice = np.flatnonzero(times[where] > 1) if len(windows) else np.zeros(0, np.int64)
        covered = np.zeros(n + 2, bool)
        for x in range(3):
            covered[twice + x] = True
        cuts = breaks[np.searchsorted(breaks, bounds[k]) : np.searchsorted(breaks, bounds[k + 1])]
        edges = np.concatenate([[bounds[k]], cuts + 1, [bounds[k + 1] + 1]])
        first = np.searchsorted(starts[a:b], edges)
        full = first[1:] > first[:-1]
        whole = span_bytes(data, edges[:-1][full], edges[1:][full] - 1)
        place = (np.arange(n) - np.repeat(first[:-1][full], np.diff(first)[full])).astype(np.uint64)
        lines = np.add.reduceat(mix(folded[a:b] + place * np.uint64(0x632BE59BD9B4E019)), first[:-1][full])
        new = np.zeros(len(lines), bool)
        new[np.unique(lines, return_index=True)[1]] = True
        stops = np.minimum(edges[1:][full], bounds[k + 1])
        yield [
            n, int(points[k + 1] - points[k]), int(symbols[k + 1] - symbols[k]), len(whole) - len(set(whole)), int(covered.sum()),
        ], [lines.view(np.int64), np.diff(first)[full], edges[:-1][full] - bounds[k], stops - bounds[k], new]


def span_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of each span."""
    raw, base = data[starts[0] : ends[-1]].tobytes(), int(starts[0])
    return [raw[a - base : b - base] for a, b in zip(starts.tolist(), ends.tolist())]


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = [c for c in batch.schema.names if c != "text"]
        found, lines = [], []
        for _, data, bounds in text_blocks(batch.column("text")):
            for numbers, fields in measure(data, bounds):
                found.append(numbers)
                lines.append(fields)
        cuts = np.concatenate([[0], np.cumsum([len(x[0]) for x in lines])]).astype(np.int32)
        flat = [np.concatenate(x) for x in zip(*lines)] or [[]] * len(LINE)
        held = pa.StructArray.from_arrays([pa.array(x).cast(field.type) for x, field in zip(flat, LINE)], fields=list(LINE))
        numbers = np.array(found, np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in rest), *(pa.array(x) for x in numbers.T), pa.ListArray.from_arrays(cuts, held)], [*rest, *MEASURES, "lines"]
        )


def _judged(docs: DataFrame, key: Column, host: str, line_documents: int, line_share: float, least_share: float) -> DataFrame:
    """The result of ``quality_rules`` with each row's ``file`` and ``row``."""
    ship_package(docs.sparkSession)
    rows = docs.select(key.alias("key"), "doc_id", F.xxhash64(F.col(host).cast("string")).alias("host"), F.col("text").cast("binary").alias("text"))
    no_lines = F.array().cast("array<struct<line:long,words:int,start:int,stop:int,new:boolean>>").alias("lines")
    schema = rows.select("key.file", "key.row", "doc_id", "host", *[F.lit(0).cast("long").alias(c) for c in MEASURES], no_lines).schema
    flat = rows.select("key.file", "key.row", "doc_id", "host", "text")
    found = staged(flat.mapInArrow(_measured, schema), "measured")
    lines = found.select("file", "row", "host", F.inline("lines"))
    often = lines.where("new").groupBy("host", "line").agg(F.count("*").alias("held")).where(F.col("held") > line_documents)
    hosts = found.groupBy("host").agg(F.count("*").alias("documents"))
    common = often.join(hosts, "host").where(F.col("held") > line_share * F.col("documents")).select("host", "line")
    removed = lines.join(common, ["host", "line"]).groupBy("file", "row").agg(
        F.sum("words").alias("removed_words"), F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("removed"),
    )
    left = F.col("n_words") - F.col("removed_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        found.select("file", "row", "doc_id", *MEASURES)
        .join(removed, ["file", "row"], "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .select(
            "file", "row", "doc_id", *MEASURES, "removed_words", failed.alias("base_failed"),
            (~failed & (left >= LEAST_WORDS) & (left >= least_share * F.col("n_words"))).alias("kept"),
            F.coalesce("removed", F.array().cast("array<struct<start:int,stop:int>>")).alias("removed"),
        )
    )


def quality_rules(
    docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS, line_share: float = LINE_SHARE, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text`` and the ``host`` column).

    Returns ``doc_id``, the measures, ``removed_words`` (words in lines that too
    many documents of the host hold), ``base_failed``, ``kept``, and ``removed``, where
    those lines stand (``start`` and ``stop`` in bytes, with the line end).  A line is removed if
    it is in more than ``line_documents`` documents and in more than ``line_share`` of
    all documents of the host.  A null text counts as empty and fails; rows without a host are
    one host.  Repeated rows count as documents of their own.  A line that repeats
    within a document counts once for it.
    """
    docs, key = row_keyed(docs)
    return _judged(docs, key, host, line_documents, line_share, least_share).drop("file", "row")


def _without_spans(column: str, spans_column: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, removed in zip(batch.column(column).to_pylist(), batch.column(spans_column).to_pylist()):
                if removed:
                    raw = text.encode()
                    edges = [0, *(x for span in removed for x in (span["start"], span["stop"])), len(raw)]
                    text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                texts.append(text)
            names = [c for c in batch.schema.names if c != spans_column]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == column else batch.column(c) for c in names], names)

    return run


def clean_documents(
    docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS, line_share: float = LINE_SHARE, least_share: float = LEAST_SHARE
) -> DataFrame:
    """The documents that ``quality_rules`` keeps, without the lines that recur across their host.

    All columns stay; ``n_chars``, where there is such a column, follows the text.
    """
    docs, key = row_keyed(docs)
    good = _judged(docs, key, host, line_documents, line_share, least_share).where("kept").select("file", "row", "removed")
    name = free_name(docs, "removed_spans")
    met = docs.join(good, (key["file"] == good["file"]) & (key["row"] == good["row"]))
    out = met.select(*(docs[c] for c in docs.columns), good["removed"].alias(name)).mapInArrow(_without_spans("text", name), docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document, with its source as the host."""
    return quality_rules(table(spark, base_dir, "documents"))
