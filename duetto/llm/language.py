"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over every document of the training folds. The model is
fitted on a bounded sample of them with the follow-the-regularised-leader update, whose L1
part leaves most weights at zero and whose L2 part keeps the others small. A temperature,
chosen on sampled rows that the model did not see, makes the scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from duetto.llm.arrays import gram_counts, text_slices

#: Most rows that the model is fitted on.
SAMPLE_ROWS = 6000
GRAM_SIZES = (1, 2, 3)
BITS = 12
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"


def gram_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of the lower-cased texts' hashed character n-grams, a few hundred rows at a time."""
    for at in range(0, len(texts), 4096):
        for part in text_slices(pc.utf8_lower(texts[at : at + 4096]), max_rows=512):
            begins = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
            codes = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            yield gram_counts(codes, begins[part.offsets], GRAM_SIZES, BITS)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length; term frequencies count by their logarithm."""
    x = np.log1p(counts)
    x *= idf
    x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]
    return x


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_ftrl(
    x: np.ndarray, y: np.ndarray, taught: np.ndarray, n_classes: int, l1: float = 0.02, l2: float = 0.1, rate: float = 1.0, passes: int = 6
) -> np.ndarray:
    """Weights (features, classes) after passes over the taught rows in batches of 32."""
    z = np.zeros((x.shape[1], n_classes), dtype=np.float64)
    squares = np.zeros_like(z)
    w = np.zeros_like(z)
    wanted = np.eye(n_classes)[y]
    order = np.random.default_rng(7)
    for _ in range(passes):
        mixed = order.permutation(taught)
        for at in range(0, len(mixed), 32):
            rows = mixed[at : at + 32]
            slope = x[rows].T @ (softmax(x[rows] @ w) - wanted[rows])
            grown = squares + slope**2
            z += slope - (np.sqrt(grown) - np.sqrt(squares)) / rate * w
            squares = grown
            w = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares)) / rate + l2)
    return w


class LanguageModel(NamedTuple):
    """Known languages, n-gram weights, and the temperature its log-odds are divided by."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and probability of each row's best language."""
        p = softmax(weigh(counts, self.idf) @ self.weights / self.temperature)
        return p.argmax(axis=1), p.max(axis=1)


def fit_languages(counts: np.ndarray, languages: list[str], idf: np.ndarray) -> LanguageModel:
    """Fit on count rows and their languages; every fifth row only sets the temperature."""
    known = sorted(set(languages))
    y = np.searchsorted(np.array(known, dtype=object), np.array(languages, dtype=object)).astype(np.int64)
    x = weigh(counts, idf)
    held = np.arange(len(x)) % 5 == 4
    weights = fit_ftrl(x, y, np.flatnonzero(~held), len(known))
    odds, right = x[held] @ weights, y[held]
    tried = np.geomspace(0.02, 20, 61)
    losses = [-np.log(softmax(odds / t)[np.arange(len(right)), right] + 1e-12).sum() for t in tried]
    return LanguageModel(known, idf, weights.astype(np.float32), float(tried[int(np.argmin(losses))]) if held.any() else 1.0)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per n-gram hash and task: the number of its texts that hold it; hash -1 counts the texts."""
    found, texts = np.zeros(1 << BITS, dtype=np.int64), 0
    for batch in batches:
        for counts in gram_rows(batch.column(0)):
            found += np.count_nonzero(counts, axis=0)
            texts += len(counts)
    arrays = [pa.array(np.arange(-1, 1 << BITS)), pa.array(np.concatenate([[texts], found]))]
    yield pa.RecordBatch.from_arrays(arrays, ["gram", "n"])


@arrow_udf(BinaryType())
def _count_row(texts: pa.Array) -> pa.Array:
    return pa.array([row.astype(np.uint32).tobytes() for rows in gram_rows(texts) for row in rows], pa.binary())


def train_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from rows (doc_id, text, lang); those without a language or a letter teach nothing.

    Document frequencies cover all rows; the weights come from the sample_rows rows with the
    smallest id hashes. None if there is nothing to learn from.
    """
    lessons = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    found = lessons.select("text").mapInArrow(_document_frequencies, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    frequency = found.orderBy("gram").toPandas()["n"].to_numpy()
    if not len(frequency) or not frequency[0]:
        return None
    idf = (np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1).astype(np.float32)
    key = F.xxhash64("doc_id")
    picked = lessons.select(key.alias("key")).orderBy("key").limit(sample_rows).agg(F.max("key")).first()[0]
    sample = lessons.filter(key <= picked).select(key.alias("key"), "lang", _count_row("text").alias("counts"))
    rows = sample.orderBy("key", "lang", "counts").limit(sample_rows).toPandas()
    counts = np.zeros((len(rows), 1 << BITS), dtype=np.float32)
    for i, row in enumerate(rows.pop("counts")):
        counts[i] = np.frombuffer(row, np.uint32)
    return fit_languages(counts, rows["lang"].tolist(), idf)


def language_column(model: LanguageModel | None) -> Column:
    """A struct (lang_pred, score) for the column text; `und` with score 0 if it is null or has no letter."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores = zip(*[model.predict(counts) for counts in gram_rows(texts)]) if len(texts) else ([], [])
        names = pa.array([model.languages[i] for part in best for i in part], pa.string())
        scores = pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())
        return pa.StructArray.from_arrays([names, scores], names=["lang_pred", "score"])

    return F.when(F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False)), predict("text")).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language: (doc_id, held_out, lang_pred, score).

    The quarter of the documents whose id has a CRC-32 of 2 modulo 4 is held out of all
    learning, as are rows without an id.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = train_languages(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
