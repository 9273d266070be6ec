"""Document quality scores: kernel ridge regression with random Fourier features.

Each document is reduced to a few statistics of its whole text.  Random
cosines of them approximate a Gaussian kernel, so a linear ridge fit learns
a smooth non-linear score.  Its normal equations are sums over rows: every
task adds up its own, and only the sums travel.  Isotonic regression on rows
that the fit did not see turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .language import held_out
from .tables import written
from .tokens import encode, word_hashes

COSINES = 256
RIDGE = 1e-3
#: Width of the Gaussian kernel over standardised statistics.
KERNEL_WIDTH = 4.0
THRESHOLD = 0.3

_CLASSES = np.zeros((256, 8))
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\r\v\f", b"\n")):
    _CLASSES[list(_chars), _i] = 1
_CLASSES[128:, 7] = 1

STATISTICS = (
    "log_bytes", "log_words", "upper", "digits", "punctuation", "exclamations", "symbols", "blanks", "line_breaks", "non_ascii",
    "word_length", "distinct_words", "commonest_word", "repeated_lines",
)


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are 0 for an empty text."""
    raw = encode(texts)
    words, bounds = word_hashes(raw)
    out = np.zeros((len(raw), len(STATISTICS)))
    for i, text in enumerate(raw):
        own = np.sort(words[bounds[i]: bounds[i + 1]])
        if not len(own):
            continue
        edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
        lines = text.split(b"\n")
        shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / len(text)
        out[i] = [
            np.log1p(len(text)), np.log1p(len(own)), *shares,
            np.log1p((len(text) - len(own)) / len(own)), (len(edges) - 1) / len(own), np.diff(edges).max() / len(own), 1 - len(set(lines)) / len(lines),
        ]
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "x": pa.array(list(rows), pa.list_(pa.float64()))})


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, len(STATISTICS)))


class KernelScore:
    """Standardise, map to random cosines, weigh."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.directions = draw.normal(size=(len(mean), COSINES)) / KERNEL_WIDTH
        self.phases = draw.uniform(0, 2 * np.pi, COSINES)
        self.weights = np.zeros(COSINES + 1)
        self.steps = (np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def cosines(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.concatenate([np.sqrt(2 / COSINES) * np.cos(z @ self.directions + self.phases), np.ones((len(x), 1))], axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.cosines(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated; a small part of the raw score keeps the order within a step."""
        raw = self.raw(x)
        return np.clip(0.99 * np.interp(raw, *self.steps) + 0.01 * np.clip(raw, 0, 1), 0, 1)


def _summed(rows: DataFrame, model: KernelScore) -> np.ndarray:
    """Normal equations [Z'Z | Z'y]: each task sums its rows, then tasks sum line by line."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            z = model.cosines(_matrix(batch.column("x")))
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy(zero_copy_only=False)])
        if total.any():
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "sums": [r.tobytes() for r in total]})

    def together(key, table):
        total = sum(np.frombuffer(r, float) for r in table.column("sums").to_pylist())
        return pa.table({"line": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    out = np.zeros((COSINES + 1, COSINES + 2))
    schema = "line int, sums binary"
    for r in rows.mapInArrow(partial, schema).groupBy("line").applyInArrow(together, schema).collect():
        out[r["line"]] = np.frombuffer(r["sums"], float)
    return out


def _scored(rows: DataFrame, model: KernelScore, how: str, *keep: str) -> DataFrame:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {c: batch.column(c) for c in keep}
            yield pa.RecordBatch.from_pydict(own | {"score": pa.array(getattr(model, how)(_matrix(batch.column("x"))), pa.float64())})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    return rows.select("x", *keep).mapInArrow(scores, f"{schema}, score double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A quality score between 0 and 1 for every document, learned from ``labels.quality``.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3).  Documents whose id has a CRC-32 divisible by 5 are held out: their
    labels are not used.  A fifth of the rest calibrates, the others fit.
    Null and empty texts are scored by their (zero) statistics; without any labels every score is about 0.5.
    Other columns are ignored; a document labelled twice counts with its higher label.
    """
    stats = written(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, x array<double>"), "text-statistics")
    each = [f(F.col("x")[i]).alias(f"{f.__name__}{i}") for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)]
    moments = np.array([v or 0.0 for v in stats.agg(*each).first()], float).reshape(-1, 2)
    model = KernelScore(moments[:, 0], np.maximum(moments[:, 1], 1e-9))

    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("y"))
    rows = stats.join(known, "doc_id").where(~held_out(5, 0))
    sums = _summed(rows.where(~held_out(5, 1)).select("x", "y"), model)
    if sums[-1, -2]:
        ridge = RIDGE * sums[-1, -2] * np.eye(COSINES + 1)
        ridge[-1, -1] = 0
        model.weights = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])
        held = _scored(rows.where(held_out(5, 1)), model, "raw", "y")
        steps = held.groupBy(F.round("score", 3).alias("at")).agg(F.avg("y").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
        if steps.take(1):
            points = VectorAssembler(inputCols=["at"], outputCol="features").transform(steps)
            fitted = IsotonicRegression(weightCol="weight").fit(points)
            model.steps = (fitted.boundaries.toArray(), fitted.predictions.toArray())
    return _scored(stats, model, "score", "doc_id").select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
