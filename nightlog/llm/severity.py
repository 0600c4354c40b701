"""Toxicity graded by cumulative-link ordinal regression.

Grades are ordered: 0 is fine, higher ones are worse. A document's score is a
weighted count of its distinct words' features; the probability of each grade or
a worse one is a logistic function of the score less the grade's threshold. All
thresholds share the weights. The result is the expected grade.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.sinks.files import materialize
from nightlog.sources.tables import run_folder

#: Labelled documents that the model is fitted on, at most, per grade and for grade 0.
ROWS_PER_GRADE = 2000
CLEAN_ROWS = 6000
#: Features kept: those whose presence says most about toxicity.
FEATURES = 2000
LEAST_CHI_SQUARE = 15.0
PREFIXES = (4, 5, 6)
WORD = re.compile(r"\w+")


def word_features(token: str) -> tuple[str, ...]:
    """Features of a white-space separated token: its words, and their beginnings
    marked with a star, which inflected forms share."""
    words = WORD.findall(token)
    return (*words, *(f"{w[:n]}*" for w in words for n in PREFIXES if len(w) >= n))


def document_features(text: str | None) -> Counter[str]:
    """How many distinct tokens of the text have each feature."""
    return Counter(f for token in set((text or "").lower().split()) for f in word_features(token))


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` by feature and the rising ``thresholds`` of grades 1, 2, ..."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def scorer(self) -> Callable[[str | None], float]:
        """A function of a text that remembers the weight of each token."""
        weight = functools.lru_cache(300_000)(lambda token: sum(self.weights.get(f, 0.0) for f in word_features(token)))
        return lambda text: sum(map(weight, set((text or "").lower().split())))

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on or a worse one, a column for each."""
        return _logistic(scores[:, None] - np.array(self.thresholds)[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_cumulative_link(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int, penalty: float = 3e-4, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that fit ``grades`` to a sparse matrix given by
    entries; adaptive gradient steps on the mean likelihood with a ridge penalty."""
    top, n = int(grades.max()), len(grades)
    # The thresholds are a first value and positive gaps, so that they stay in order.
    x = np.concatenate([np.zeros(width), [1.0], np.zeros(top - 1)])
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, free = x[:width], x[width:]
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        score = np.bincount(rows, w[columns] * values, n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        by_score = (1 - upper - lower) / n
        by_edge = np.zeros(top + 2)
        np.add.at(by_edge, grades + 1, -upper * (1 - upper) / chance / n)
        np.add.at(by_edge, grades, lower * (1 - lower) / chance / n)
        tail = np.cumsum(by_edge[1:-1][::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(columns, by_score[rows] * values, width) + penalty * w,
            tail[:1],
            tail[1:] * np.exp(free[1:]),
        ])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        x = x - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return x[:width], np.cumsum(np.concatenate([x[width : width + 1], np.exp(x[width + 1 :])]))


def sample_labelled(docs: DataFrame, grades: DataFrame, rows_per_grade: int = ROWS_PER_GRADE, clean_rows: int = CLEAN_ROWS) -> DataFrame:
    """``grade`` and ``text`` of a bounded, repeatable sample of labelled documents."""
    known = grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    bad = [r[0] for r in known.where("grade > 0").select("grade").distinct().collect()]
    chosen = known.where("grade = 0").orderBy(*order).limit(clean_rows)
    for grade in sorted(bad):
        chosen = chosen.unionByName(known.where(F.col("grade") == grade).orderBy(*order).limit(rows_per_grade))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")


def fit_severity(spark: SparkSession, docs: DataFrame, grades: DataFrame) -> SeverityModel:
    """Fit the model on at most ``ROWS_PER_GRADE`` documents of each bad grade and
    ``CLEAN_ROWS`` others. ``grades`` has ``doc_id`` and ``grade``; with a single
    bad grade, half its documents, those with the most marked words, get a worse
    one. Without documents of both kinds the model finds nothing toxic."""
    sample = materialize(sample_labelled(docs, grades), f"{run_folder(spark, 'severity')}/sample")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for grade, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[grade > 0].update(document_features(text).keys())
        names = list(seen[1])  # features of no toxic document say little and are left out
        yield pa.record_batch([pa.array(names, pa.string())] + [pa.array([s[f] for f in names], pa.int64()) for s in seen[::-1]], names=["feature", "toxic", "clean"])

    n = {bool(r[0]): r[1] for r in sample.groupBy(F.col("grade") > 0).count().collect()}
    if len(n) < 2:
        return SeverityModel({}, (35.0,))
    # A task without toxic documents would lose its clean counts, so few tasks share the sample.
    counts = sample.coalesce(1).mapInArrow(presence, "feature string, toxic long, clean long")
    share = F.lit(n[True] / (n[True] + n[False]))
    expected = (F.col("toxic") + F.col("clean")) * share
    chi_square = (F.col("toxic") - expected) * F.abs(F.col("toxic") - expected) / (expected * (1 - share))
    best = counts.withColumn("chi", chi_square).where(F.col("chi") >= LEAST_CHI_SQUARE).orderBy(F.desc("chi"), "feature").limit(FEATURES)
    features = {r[0]: i for i, r in enumerate(best.select("feature").collect())}

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{features[f]: c for f, c in document_features(t).items() if f in features} for t in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), pa.array([list(x) for x in found], pa.list_(pa.int32())), pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))],
                names=["grade", "columns", "values"],
            )

    matrix = sample.mapInArrow(entries, "grade int, columns array<int>, values array<int>").collect()
    rows = np.repeat(np.arange(len(matrix)), [len(r[1]) for r in matrix])
    columns, values = (np.array([x for r in matrix for x in r[k]], dtype=np.int64) for k in (1, 2))
    graded = np.array([r[0] for r in matrix])
    if graded.max() == 1:
        # Labels that only tell toxic from clean: documents with more marked words than usual are graded worse.
        marks = np.bincount(rows, values, len(matrix))
        graded[(graded == 1) & (marks > np.median(marks[graded == 1]))] = 2
    weights, thresholds = fit_cumulative_link(rows, columns, values, graded, max(1, len(features)))
    return SeverityModel({f: float(weights[i]) for f, i in features.items()}, tuple(thresholds.tolist()))


def grade_severity(docs: DataFrame, model: SeverityModel, reject_above: float = 0.3) -> DataFrame:
    """All columns of ``docs`` plus ``expected_severity`` and ``kept``: whether the
    probability of any bad grade is at most ``reject_above``.

    Null and empty texts have no features and are kept if the model keeps such
    documents; every row is graded by itself, repeated ones alike. Input columns
    with these names are replaced.
    """

    @F.pandas_udf("struct<expected_severity: double, kept: boolean>")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for batch in texts:
            chances = model.at_least(np.array([score(t) for t in batch], dtype=float).reshape(-1))
            yield pd.DataFrame({"expected_severity": chances.sum(axis=1), "kept": chances[:, 0] <= reject_above})

    graded = docs.withColumn("_severity", grade("text"))
    return graded.withColumns({c: F.col(f"_severity.{c}") for c in ("expected_severity", "kept")}).drop("_severity")
