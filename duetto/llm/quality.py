"""Quality classifier by co-training two views of a document: its text and its metadata.

Each view has its own logistic model. The text view sees hashed byte trigrams and a few
shares of character kinds; the metadata view sees source, language and length, never the
text. In every round each view labels the unlabelled documents it is sure of, and the
other view learns from those labels as well. At the end both are calibrated on labelled
rows that neither saw, and combined.

Only bounded samples of rows are learned from (see SAMPLE_ROWS). Every document is scored in
every round, by a column expression that never moves its text.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from duetto.llm.arrays import IS_SPACE, gram_counts, text_slices
from duetto.session import saved

#: Most labelled rows that the models are fitted on, and most that one view teaches the other in a round.
SAMPLE_ROWS = 6000
ROUNDS = 3
#: A view labels a document for the other one if its calibrated probability is this clear.
SURE = 0.98
THRESHOLD = 0.5
GRAM_BITS = 10
META_BITS = 6
#: Columns of the text view and of the metadata view.
WIDTHS = ((1 << GRAM_BITS) + 7, 2 * (1 << META_BITS) + 2)


def text_features(texts: pa.Array) -> np.ndarray:
    """The text view: per text, trigram shares and the shares of kinds of characters."""
    parts = [np.zeros((0, WIDTHS[0]), dtype=np.float32)]
    for part in text_slices(texts, max_rows=2048):
        data, sizes = part.data, np.maximum(np.diff(part.offsets), 1).astype(np.float32)
        upper = (data >= 65) & (data <= 90)
        digit = (data >= 48) & (data <= 57)
        lower = ((data >= 97) & (data <= 122)) | (data >= 128)
        space = IS_SPACE[data]
        kinds = [upper, digit, lower, space, ~(upper | digit | lower | space), data == 10]
        sums = np.zeros((len(kinds), len(data) + 1), dtype=np.int32)
        np.cumsum(kinds, axis=1, out=sums[:, 1:])
        shares = (sums[:, part.offsets[1:]] - sums[:, part.offsets[:-1]]).T / sizes[:, None]
        grams = gram_counts(data, part.offsets, (3,), GRAM_BITS) / sizes[:, None]
        parts.append(np.hstack([np.sqrt(grams), shares, np.log(sizes)[:, None] / 10]).astype(np.float32))
    return np.concatenate(parts)


def meta_features(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """The metadata view: hashed source and language, and the stated length (0 if unknown)."""
    out = np.zeros((len(source), WIDTHS[1]), dtype=np.float32)
    for at, column in enumerate((source, lang)):
        coded = column.dictionary_encode()
        names = [zlib.crc32(repr(x).encode()) % (1 << META_BITS) for x in coded.dictionary.to_pylist()]
        known = np.asarray(coded.indices.is_valid())
        picked = np.asarray(coded.indices.fill_null(0), dtype=np.int64)[known]
        out[np.flatnonzero(known), (at << META_BITS) + np.array(names, dtype=np.int64)[picked]] = 1
    chars = np.asarray(n_chars.cast(pa.float64()).fill_null(0.0))
    out[:, -2] = np.log1p(np.maximum(chars, 0)) / 10
    out[:, -1] = chars <= 0
    return out


class Linear(NamedTuple):
    """A logistic model: the log-odds of a row x are x @ weights + bias."""

    weights: np.ndarray
    bias: float

    def odds(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + np.float32(self.bias)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300, overwrite: bool = False) -> Linear:
    """Logistic regression on standardised columns by accelerated gradient steps; with overwrite, x is standardised in place."""
    mean = x.mean(axis=0)
    spread = np.concatenate([x[:, at : at + 64].std(axis=0) for at in range(0, x.shape[1], 64)]) + 1e-4
    z = np.subtract(x, mean, out=x if overwrite else None)
    z /= spread
    power = np.ones(z.shape[1], dtype=np.float32)
    for _ in range(15):
        power = z.T @ (z @ power)
        power /= np.linalg.norm(power) + 1e-12
    step = 1 / (0.3 * (np.linalg.norm(z @ power) ** 2 / len(z) + 1) + penalty)
    w = ahead = np.zeros(z.shape[1], dtype=np.float32)
    b = ahead_b = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    for i in range(steps):
        wrong = (sigmoid(z @ ahead + ahead_b) - y).astype(np.float32)
        w_new = ahead - step * (z.T @ wrong / len(z) + penalty * ahead)
        b_new = ahead_b - step * float(wrong.mean())
        pull = i / (i + 3)
        ahead, ahead_b = w_new + pull * (w_new - w), b_new + pull * (b_new - b)
        w, b = w_new, b_new
    weights = (w / spread).astype(np.float32)
    return Linear(weights, float(b - mean @ weights))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class CoTrained(NamedTuple):
    """Both views and the calibrated combination of their log-odds."""

    text: Linear
    meta: Linear
    combine: Linear

    def quality(self, text_x: np.ndarray, meta_x: np.ndarray) -> np.ndarray:
        odds = np.stack([self.text.odds(text_x), self.meta.odds(meta_x)], axis=1)
        return sigmoid(self.combine.odds(np.clip(odds, -20, 20)))


class Lessons(NamedTuple):
    """Rows that a view learns from, with their labels."""

    x: np.ndarray
    y: np.ndarray


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> CoTrained:
    """Fit the classifier on at most sample_rows labelled documents, co-training over all others.

    docs has doc_id, text, source, lang and n_chars; labels has doc_id and quality (0 or 1;
    null says nothing, and of several labels the mean counts). In every round both views
    score all documents outside the labelled sample; at most sample_rows of those that one
    view is sure of teach the other. Samples are the smallest id hashes, so reruns learn the
    same. Every fifth labelled row only calibrates.
    """
    key = F.xxhash64("doc_id")
    marked = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
    marked = saved(marked.agg(F.avg("quality").alias("label")).orderBy(key).limit(sample_rows), "quality-labels")
    views = [_lessons(docs, marked, row, sample_rows) for row in (_text_row("text"), _meta_row("source", "lang", "n_chars"))]
    label = np.round(views[0].y)
    held = np.arange(len(label)) % 5 == 0
    if len(np.unique(label[~held])) < 2:
        flat = [Linear(np.zeros(width, dtype=np.float32), 0.0) for width in WIDTHS]
        only = float(label.mean()) if len(label) else 1.0
        return CoTrained(*flat, Linear(np.zeros(2, dtype=np.float32), 20.0 if only >= 0.5 else -20.0))

    others = docs.join(F.broadcast(marked.select("doc_id")), "doc_id", "left_anti")
    taught = [Lessons(view.x[:0], view.y[:0]) for view in views]
    for turn in range(rounds + 1):
        models = [_fitted(view.x, label, ~held, more) for view, more in zip(views, taught)]
        odds = np.clip(np.stack([model.odds(view.x[held]) for model, view in zip(models, views)], axis=1), -20, 20)
        if turn < rounds:
            scales = [fit_logistic(odds[:, [at]], label[held]) for at in range(2)]
            taught = []
            taught = _taught_by_the_other(others, models, scales, sample_rows)
    return CoTrained(*models, fit_logistic(odds, label[held]))


def _fitted(x: np.ndarray, label: np.ndarray, used: np.ndarray, more: Lessons) -> Linear:
    """A view's model of the used rows and of what the other view taught it, holding one joint copy of both."""
    if not len(more.y):
        return fit_logistic(x[used], label[used], overwrite=True)
    return fit_logistic(np.concatenate([x[used], more.x]), np.concatenate([label[used], more.y]), overwrite=True)


def _lessons(docs: DataFrame, labels: DataFrame, row: Column, most: int) -> Lessons:
    """One view's rows for the labelled documents (doc_id, label), in an order that every run and view repeats."""
    key = F.xxhash64("doc_id", "text", "source", "lang", "n_chars")
    picked = docs.join(F.broadcast(labels), "doc_id").select("label", row.alias("x"), key.alias("key"))
    rows = picked.orderBy("key").limit(most).toArrow()
    x = np.zeros((len(rows), len(rows["x"][0].as_buffer()) // 4 if len(rows) else 1), dtype=np.float32)
    for at, one in enumerate(rows["x"]):
        x[at] = np.frombuffer(one.as_buffer(), dtype=np.float32)
    return Lessons(x, rows["label"].to_numpy().astype(float))


def _taught_by_the_other(others: DataFrame, models: list[Linear], scales: list[Linear], most: int) -> list[Lessons]:
    """For each view, documents that the other one is sure of, labelled by it."""
    chances = _chances(models, scales)
    sure = (F.col("chance") >= SURE) | (F.col("chance") <= 1 - SURE)
    scored = saved(others.filter("doc_id is not null").select("doc_id", F.posexplode(chances).alias("view", "chance")).filter(sure), "quality-scores")
    lessons = []
    for teacher, row in ((1, _text_row("text")), (0, _meta_row("source", "lang", "n_chars"))):
        picked = scored.filter(F.col("view") == teacher).groupBy("doc_id").agg(F.avg("chance").alias("chance"))
        picked = picked.orderBy(F.xxhash64("doc_id")).limit(most)
        lessons.append(_lessons(others, picked.select("doc_id", (F.col("chance") >= 0.5).cast("double").alias("label")), row, most))
    return lessons


def _chances(models: list[Linear], scales: list[Linear]) -> Column:
    """What each view by itself makes of a document: the calibrated probabilities of text and metadata."""

    @arrow_udf(ArrayType(DoubleType()))
    def chances(texts: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        text_odds = [np.zeros(0)] + [models[0].odds(text_features(texts[at : at + 512])) for at in range(0, len(texts), 512)]
        both = np.concatenate(text_odds), models[1].odds(meta_features(source, lang, n_chars))
        found = [sigmoid(scale.odds(np.clip(odds, -20, 20)[:, None])) for scale, odds in zip(scales, both)]
        return pa.FixedSizeListArray.from_arrays(pa.array(np.stack(found, axis=1).ravel(), pa.float64()), 2).cast(pa.list_(pa.float64()))

    return chances("text", "source", "lang", "n_chars")


@arrow_udf(BinaryType())
def _text_row(texts: pa.Array) -> pa.Array:
    return pa.array([x.tobytes() for x in text_features(texts)], pa.binary())


@arrow_udf(BinaryType())
def _meta_row(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
    return pa.array([x.tobytes() for x in meta_features(source, lang, n_chars)], pa.binary())


def quality_column(model: CoTrained) -> Column:
    """The probability that a document is good, from its columns text, source, lang and n_chars."""

    @arrow_udf(DoubleType())
    def quality(texts: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        meta_x = meta_features(source, lang, n_chars)
        for at in range(0, len(texts), 512):
            to = at + 512
            scores.append(model.quality(text_features(texts[at:to]), meta_x[at:to]))
        return pa.array(np.concatenate(scores), pa.float64())

    return quality("text", "source", "lang", "n_chars")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality: (doc_id, quality, good). Null and empty texts are scored like others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", quality_column(model).alias("quality")).withColumn("good", F.col("quality") >= THRESHOLD)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that the classifier accepts, with the columns of docs."""
    return docs.filter(quality_column(train_quality(docs, labels)) >= THRESHOLD)
