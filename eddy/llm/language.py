"""Language identification in two steps: first the family, then the language.

One linear classifier per family decides which family a text belongs to.
Within the family, a linear support vector machine for every two languages
votes, so each boundary between close relatives has weights of its own.
Features are frequencies of hashed byte pairs and triples of the whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.tables import free_name, row_keyed, table
from eddy.llm.wordspans import text_blocks
from eddy.session import ship_package

#: Families of languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}
UNKNOWN = "und"
#: Learned from at most about this many rows of each language; only this sample reaches the driver, as feature counts
#: that take about 26 MB for each language.
SAMPLE_PER_LANGUAGE = 800
#: A text is typical of a language down to this much below the hundredth part of held-out examples that is least typical.
SLACK = 0.3
#: Short texts vary more: their mean is this much over the root of their features less sure.
NOISE = 10
WIDTH = 4096
LETTER = regex.compile(r"\p{L}")
#: ASCII letters in lower case, other ASCII as a space, everything else as it is.
FOLD = np.arange(256, dtype=np.uint32)
FOLD[65:91] += 32
FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def features(data: np.ndarray) -> np.ndarray:
    """For every byte the hashed features that end there: row 0 pairs, row 1 triples."""
    b = np.concatenate([np.full(2, 32, np.uint32), FOLD[data]])
    two = b[1:-1] << 8 | b[2:]
    return np.stack([two, b[:-2] << 16 | two | 1 << 24]) * np.uint32(2654435761) >> np.uint32(20)


def _counts(data: np.ndarray) -> np.ndarray:
    return np.bincount(features(data).ravel(), minlength=WIDTH)


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two examples of each text: all of it, and one of its lines, so that short texts are learned too."""
    for batch in batches:
        langs, found = [], []
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            lines = [x for x in text.split(b"\n") if len(x) > 20]
            for part in [text, *lines[len(text) % len(lines) :][:1]] if lines else [text]:
                langs.append(lang)
                found.append(zlib.compress(np.minimum(_counts(np.frombuffer(part, np.uint8)), 65535).astype(np.uint16).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "counts"])


def fit_svm(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by accelerated gradient steps.

    ``y`` is 1 or -1, or 0 for rows that don't count.
    """
    weight = (0.5 * (y > 0) / max(1, (y > 0).sum()) + 0.5 * (y < 0) / max(1, (y < 0).sum())).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        v = x.T @ (weight * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    rate = 1 / (2.4 * float(np.linalg.norm(x.T @ (weight * (x @ v)))) + 2.4 + penalty)
    w, bias, w0, bias0 = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1], np.float32), 0.0
    for k in range(steps):
        m = k / (k + 3)
        wm, bm = w + m * (w - w0), bias + m * (bias - bias0)
        slack = 2 * weight * y * np.maximum(0, 1 - y * (x @ wm + bm))
        w0, bias0, w, bias = w, bias, wm + rate * (x.T @ slack - penalty * wm), bm + rate * float(slack.sum())
    return w, bias


class LanguageModel:
    """Families, languages and one weight per feature for every classifier."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        """``counts``: a row of feature counts (float32) for each example, overwritten here; ``langs``: its language."""
        self.langs = sorted(set(langs))
        family = {x: FAMILY_OF.get(x.lower(), x.lower()) for x in self.langs}
        self.families = sorted(set(family.values()))
        self.members = {f: [x for x in self.langs if family[x] == f] for f in self.families}
        x, size = counts, np.maximum(1, counts.sum(axis=1, keepdims=True))
        x /= size
        self._learn_typical(np.array(langs), x, size[:, 0])
        mean = x.mean(axis=0)
        x -= mean
        spread = np.sqrt(np.einsum("ij,ij->j", x, x) / len(x))
        scale = 1 / (spread + 0.5 * spread.mean() + 1e-9) / np.float32(np.sqrt(WIDTH))
        x *= scale
        kind, own = np.array(langs), np.array([family[x] for x in langs])
        # The rows of a family lie together, so its classifiers read a stretch of the matrix and copy nothing.
        held = {f: slice(at.min(), at.max() + 1) for f in self.families for at in [np.flatnonzero(own == f)]}
        self.pairs = [p for f in self.families for p in combinations(self.members[f], 2)]
        tasks = [(slice(None), np.where(own == f, 1, -1)) for f in self.families if len(self.families) > 1]
        tasks += [(held[family[a]], 1 * (kind == a) - 1 * (kind == b)) for a, b in self.pairs]
        found = [fit_svm(x[rows], y[rows].astype(np.float32)) for rows, y in tasks]
        self.weights = np.array([w * scale for w, _ in found], np.float32).reshape(-1, WIDTH)
        self.bias = np.array([b - float((w * scale) @ mean) for w, b in found])

    def _learn_typical(self, langs: np.ndarray, x: np.ndarray, size: np.ndarray) -> None:
        """For each language the logarithms of its feature frequencies, and how low their mean may be in a text.

        The frequencies are those of three quarters of its examples, the limit comes from the others.
        """
        self.typical, self.lowest = np.empty((len(self.langs), WIDTH), np.float32), np.empty(len(self.langs))
        for k, lang in enumerate(self.langs):
            rows = np.flatnonzero(langs == lang)
            self.typical[k] = np.log((x[rows[np.arange(len(rows)) % 4 > 0]] if len(rows) > 1 else x[rows]).mean(axis=0) + 0.02 / WIDTH)
            held = rows[::4]
            self.lowest[k] = np.percentile(x[held] @ self.typical[k] + NOISE / np.sqrt(size[held]), 1) - SLACK

    def is_typical(self, data: np.ndarray, lang: str) -> bool:
        """Whether a text looks like the examples of the language, and not only more so than like those of others."""
        at, k = features(data), self.langs.index(lang)
        return float(self.typical[k][at].mean(dtype=np.float64)) + NOISE / np.sqrt(at.size) >= self.lowest[k]

    def margins(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One row for each text of a block, one column for each classifier."""
        at = features(data)
        size = np.maximum(1, 2 * np.diff(bounds))[:, None]
        sums = np.empty((len(bounds), len(self.weights)))
        for k, w in enumerate(self.weights):
            run = np.concatenate([[0.0], np.cumsum(w[at[0]] + w[at[1]], dtype=np.float64)])
            sums[:, k] = run[bounds]
        return np.diff(sums, axis=0) / size + self.bias

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row of margins and a score from 0 to 1."""
        sure = lambda x: 1 / (1 + np.exp(-np.clip(4 * x, -50, 50)))
        n, f = len(margins), len(self.families) if len(self.families) > 1 else 0
        best = margins[:, :f].argmax(axis=1) if f else np.zeros(n, int)
        ranked = np.sort(margins[:, :f], axis=1)
        score = sure((ranked[:, -1] - ranked[:, -2]) / 2) if f else np.ones(n)
        lang = np.empty(n, object)
        for k, family in enumerate(self.families):
            mine, members = best == k, self.members[family]
            votes, weakest = np.zeros((n, len(members))), np.full((n, len(members)), np.inf)
            for j, (a, b) in enumerate(self.pairs):
                if a in members:
                    for x, m in ((members.index(a), margins[:, f + j]), (members.index(b), -margins[:, f + j])):
                        votes[:, x] += (m > 0) + 1e-3 * np.tanh(m)
                        weakest[:, x] = np.minimum(weakest[:, x], m)
            won = votes.argmax(axis=1)
            lang[mine] = np.array(members, object)[won[mine]]
            score[mine] *= sure(weakest[np.arange(n), won][mine])
        return lang, score


def fit(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the columns ``text`` and ``lang``; None if no row has both.

    Rows are drawn by a hash of their place in the input, so a repeated run
    learns the same and copies of one text are not drawn together.
    """
    ship_package(labelled.sparkSession)
    labelled, key = row_keyed(labelled)
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64(key).alias("key"))
    share = {r["lang"]: sample / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not share:
        return None
    unit = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    limit = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    drawn = rows.where(unit < limit).select("lang", F.col("text").cast("binary").alias("text"))
    found = drawn.mapInArrow(_examples, "lang string, counts binary").toArrow()
    if not found.num_rows:
        return None
    rows = sorted(zip(found["lang"].to_pylist(), found["counts"].to_pylist()), key=lambda x: (FAMILY_OF.get(x[0].lower(), x[0].lower()), x))
    counts = np.empty((len(rows), WIDTH), np.float32)
    for k, (_, packed) in enumerate(rows):
        counts[k] = np.frombuffer(zlib.decompress(packed), np.uint16)
    return LanguageModel([lang for lang, _ in rows], counts)


def _predictor(model: LanguageModel | None, kept: list[str], names: list[str], typical: bool) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            for first, data, bounds in text_blocks(batch.column("text")) if model else ():
                lang, score = model.predict(model.margins(data, bounds))
                raw = data.tobytes()
                for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    letter = LETTER.search(raw[a : min(b, a + 200)].decode("utf-8", "ignore")) or LETTER.search(raw[a:b].decode("utf-8", "ignore"))
                    if letter and (not typical or model.is_typical(data[a:b], lang[k])):
                        langs[first + k], scores[first + k] = lang[k], score[k]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(langs, pa.string()), pa.array(scores)], [*kept, *names]
            )

    return run


def identify(rows: DataFrame, model: LanguageModel | None, kept: list[str], names: tuple[str, str] = ("lang_pred", "score"), typical: bool = False) -> DataFrame:
    """The columns ``kept`` of the rows, with the language of ``text`` and its score.

    A text that is null or has no letter, and any text if there was nothing to
    learn from, is ``und`` with score 0; with ``typical`` also one that is unlike
    all that was learned of its language, such as code or a language that was not learned.
    """
    ship_package(rows.sparkSession)
    schema = rows.select(*kept, F.lit(None).cast("string").alias(names[0]), F.lit(0.0).alias(names[1])).schema
    return rows.select(*dict.fromkeys([*kept, "text"])).mapInArrow(_predictor(model, kept, list(names), typical), schema)


def documents_in_a_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that no language claims; a missing ``lang`` is filled in.

    The languages are learned from the documents that name theirs.
    """
    lang, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    found = identify(docs, fit(docs), docs.columns, (lang, score), typical=True).where(F.col(lang) != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", lang)).select(*docs.columns)


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's predicted language, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out from learning;
    one without an id is neither held out nor learned from.
    """
    docs = table(spark, base_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit(docs.where(part != 2))
    rows = docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "text")
    return identify(rows, model, ["doc_id", "held_out"])
