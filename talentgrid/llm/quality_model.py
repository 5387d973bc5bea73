"""Score document quality by a regularised quadratic discriminant.

Each class, good and bad, is a normal distribution over transformed text
statistics. Its covariance is shrunk towards the pooled and the diagonal one,
and the score compares the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from talentgrid.llm.batches import chunks, text_bytes, text_parts
from talentgrid.llm.quality_rules import TextFacts
from talentgrid.llm.splits import is_held_out
from talentgrid.operators.checks import materialize_table

# Weights of the pooled covariance, and of the diagonal one, in each class's own.
POOLED, DIAGONAL = 0.1, 0.1


def text_statistics(text: bytes | None) -> list[float]:
    """Shares and lengths of a text, on scales on which they spread evenly."""
    t = TextFacts(text)
    words, chars, lines = max(t.n_words, 1), max(t.word_chars, 1), t.text.count(b"\n") + 1

    def share(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole + 1.0)))

    return [
        float(np.log1p(t.n_words)),
        float(np.log(chars / words)),
        share(t.n_symbols, words),
        share(t.n_repeat_words, words),
        share(t.n_dup_lines, lines),
        share(t.n_capitals, chars),
        share(chars - t.n_letters, chars),
        share(len(set(t.words)), words),
        float(np.log(words / lines)),
    ]


@dataclass(frozen=True)
class NormalClass:
    """One class: its share of the rows, its mean, and the inverse Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Log density of the rows of ``x``, up to a constant that all classes share."""
        distance = (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whiten)).sum() - distance / 2


def _moments(features: DataFrame) -> DataFrame:
    """Count, sums and sums of products by label, added up over all rows of (quality, x)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = np.array(batch.column("quality").to_pylist())
            x = np.array(batch.column("x").to_pylist())
            for own in np.unique(label):
                rows = np.column_stack([np.ones((label == own).sum()), x[label == own]])
                yield pa.RecordBatch.from_pydict({"quality": pa.array([int(own)], pa.int32()),
                                                  "m": [(rows.T @ rows).ravel()]})

    return (features.mapInArrow(sums, "quality int, m array<double>")
            .select("quality", F.posexplode("m")).groupBy("quality", "pos").agg(F.sum("col").alias("m")))


def fit(features: DataFrame) -> dict[int, NormalClass]:
    """Classes 0 and 1 from all rows of ``features`` (quality, x); empty unless both occur."""
    table = _moments(features).toPandas()
    found = {}
    for label, own in table.groupby("quality"):
        m = own.sort_values("pos")["m"].to_numpy()
        size = round(len(m) ** 0.5)
        m = m.reshape(size, size)
        mean = m[0, 1:] / m[0, 0]
        found[int(label)] = (m[0, 0], mean, m[1:, 1:] / m[0, 0] - np.outer(mean, mean))
    if len(found) < 2:
        return {}
    rows = sum(n for n, _, _ in found.values())
    pooled = sum(n * c for n, _, c in found.values()) / rows
    classes = {}
    for label, (n, mean, own) in found.items():
        shrunk = (1 - POOLED - DIAGONAL) * own + POOLED * pooled + DIAGONAL * np.diag(np.diag(own))
        factor = np.linalg.cholesky(shrunk + 1e-3 * np.eye(len(mean)))
        classes[label] = NormalClass(float(np.log(n / rows)), mean, np.linalg.inv(factor))
    return classes


def _describe(docs: DataFrame) -> DataFrame:
    """(doc_id, x) with the statistics of every text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            x = [text_statistics(t) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(x, pa.list_(pa.float64()))],
                                             ["doc_id", "x"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(describe, "doc_id long, x array<double>")


def _learn(features: DataFrame, labels: DataFrame) -> dict[int, NormalClass]:
    known = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    return fit(features.filter(~is_held_out(F.col("doc_id"))).join(known, "doc_id").select("quality", "x"))


def good_probability(x: list[list[float]], classes: dict[int, NormalClass]) -> np.ndarray:
    if not classes or not x:
        return np.full(len(x), 0.5)
    odds = classes[1].log_density(np.array(x)) - classes[0].log_density(np.array(x))
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that a document is good, from its text alone.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1 good, 0
    bad); other columns are ignored. Learns from all labelled documents that
    are not held out. Returns doc_id, held_out, score (0 to 1) and predicted
    (1 if the score is 0.5 or more). A NULL text counts as empty, NULL labels
    are left out, repeated rows count each time, and if one class has no rows
    every score is 0.5.
    """
    features = materialize_table(_describe(docs), "text_statistics")
    classes = _learn(features, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = good_probability(batch.column("x").to_pylist(), classes)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return features.mapInArrow(judge, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_bad(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score, as in :func:`score_quality`, is ``least`` or more, with all their columns."""
    classes = _learn(_describe(docs), labels)

    # Only texts go to Python and only scores come back; all other columns stay in the JVM.
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([good_probability([text_statistics(t) for t in part], classes)
                                        for part in text_parts(texts)] or [np.zeros(0)]))

    return docs.filter(score(F.col("text").cast("string")) >= least)
