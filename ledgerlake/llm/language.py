"""Language identification with sparse logistic regression on character n-grams.

A text becomes TF-IDF weights of its hashed runs of one to three characters.  One linear
model over all languages is trained with follow-the-regularised-leader, whose
L1 part keeps most weights at zero and whose L2 part keeps the rest small.  A temperature, fitted on rows that
the model did not see, turns its outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import written

WIDTH_BITS = 15
WIDTH = 1 << WIDTH_BITS
#: The model is fitted on about this many different texts of each language; document frequencies count all documents.
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SLICE = 1 << 18


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one, two or three characters occurs in the whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(WIDTH, np.int64)
    for at in range(0, len(codes), _SLICE):
        part = codes[at: at + _SLICE + 2]
        total = part * _FACTORS[0]
        for n in range(3):
            if n:
                total = total[:-1] + part[n:] * _FACTORS[n]
            own = total[: min(_SLICE, len(total))]
            spread = (own ^ (own >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            counts += np.bincount(spread >> np.uint32(32 - WIDTH_BITS), minlength=WIDTH)
    return counts


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights (features x languages) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return tfidf(text, self.idf)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        at, x = self.features(text)
        p = softmax(x @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    x = (1 + np.log(counts[at])) * idf[at]
    return at, x / max(np.sqrt(x @ x), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(rows: Sequence[tuple[np.ndarray, np.ndarray, int]], classes: int,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.01, epochs: int = 2) -> np.ndarray:
    """Weights (features x classes) from rows of feature numbers, values and class."""
    z, n = np.zeros((WIDTH, classes)), np.zeros((WIDTH, classes))

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for at, x, y in rows:
            x = x.astype(float)
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[y] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(z, n)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature that makes the held-back rows likeliest."""
    if not len(y):
        return 1.0
    grid = np.geomspace(0.02, 10, 60)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(y)), y], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(WIDTH, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            total += ngram_counts(text or "") > 0
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"feature": pa.array(at, pa.int32()), "n": pa.array(total[at], pa.int64())})


def fit_languages(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on the text and ``lang`` of the documents for which ``usable`` holds.

    Document frequencies count every usable document.  The weights are fitted on about
    ``per_language`` different texts of each language, chosen by a hash of the text, so that reruns agree.  A language with fewer
    texts than that, but many documents, has its texts used several times.
    """
    usable_docs = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    mark = F.xxhash64("text", F.lit(11))
    texts = usable_docs.groupBy("lang", mark.alias("mark")).agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["lang"]: (r["n"], r["texts"]) for r in texts.groupBy("lang").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts")).collect()}
    counts = {lang: n for lang, (n, _) in sizes.items()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones(WIDTH), np.zeros((WIDTH, 0)))
    idf = np.full(WIDTH, np.log(1 + sum(counts.values())) + 1)
    for r in usable_docs.mapInArrow(_document_frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toLocalIterator():
        idf[r["feature"]] = np.log((1 + sum(counts.values())) / (1 + r["n"])) + 1

    place = F.pmod(mark, F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(v) for k in languages for v in (k, min(1.0, per_language / sizes[k][1]))))
    schema = "lang string, place double, at binary, x binary"

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [tfidf(t, idf) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang"), "place": batch.column("place"),
                "at": [at.astype(np.uint16).tobytes() for at, _ in rows], "x": [x.astype(np.float32).tobytes() for _, x in rows],
            })

    chosen = usable_docs.withColumn("place", place).where(F.col("place") < share[F.col("lang")])
    # Written first, the sample is made by all tasks at once and then read a part at a time.
    sample = written(chosen.groupBy("lang", "place").agg(F.any_value("text").alias("text")).mapInArrow(sampled, schema), "language-sample")
    found: dict[str, list] = {lang: [] for lang in languages}
    for r in sample.toLocalIterator():
        found[r["lang"]].append((r["place"], np.frombuffer(r["at"], np.uint16), np.frombuffer(r["x"], np.float32)))
    for own in found.values():
        own.sort(key=lambda row: row[0])
    # A fifth of each language's texts is held back; a language with fewer than five has none to spare.
    held, rows = [], []
    for y, lang in enumerate(languages):
        own, spare = found[lang], len(found[lang]) // 5
        held += [(at, x, y) for _, at, x in own[:spare]]
        times = max(1, min(per_language, counts[lang]) // max(1, len(own)))
        rows += [((p * 997 + i * 0.6180339887) % 1, y, at, x) for p, at, x in own[spare:] for i in range(times)]
    weights = train_ftrl([(at, x, y) for _, y, at, x in sorted(rows, key=lambda r: r[:2])], len(languages))
    logits = np.array([x.astype(float) @ weights[at] for at, x, _ in held]).reshape(len(held), len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(logits, np.array([y for *_, y in held], int)))


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """``doc_id`` (or the columns ``keep``), lang_pred and score of every document, from its whole text alone.

    A null text or one without letters is ``und`` with score 0; so is every text if the model had no labelled rows.
    """
    columns = keep or ("doc_id",)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column("_text").to_pylist()]
            own = {c: batch.column(c) for c in columns}
            yield pa.RecordBatch.from_pydict(own | {"lang_pred": pa.array([p for p, _ in found], pa.string()), "score": pa.array([s for _, s in found], pa.float64())})

    given = docs.select(*columns, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema if f.name != "_text")
    return given.mapInArrow(predicted, f"{schema}, lang_pred string, score double")


def held_out(of: int, rest: int) -> Column:
    """Whether a document's id falls into the test fold: CRC-32 of its text form modulo ``of``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == rest, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents; a quarter of them is kept out of the training."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs, ~held_out(4, 2))
    return identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
