"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

A severity grade is 0 (clean) or higher. One weight per hashed word is shared by all grades, and ordered thresholds part
them: P(grade > k) = logistic(sum of the weights of the distinct words - threshold k). An L1 penalty keeps only words that
tell grades apart, so that length alone adds nothing. The severity is the expected grade, and a text is toxic if that
comes to SEVERE or more.

The model is fitted on at most SAMPLE graded documents, those with the smallest hashed id; every document is scored. Null
and blank texts have only the base rate. Grades that are null, or whose document is missing, are not used. With
fewer than two grades, every severity is the one known grade, or 0. Texts are read whole, however long. Repeated rows are scored
alike. Columns other than doc_id, text and grade are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import letter_words, lists, small

BUCKETS = 1 << 20
SAMPLE = 20_000
PENALTY = 0.4
STEPS = 200
SEVERE = 0.5


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _hashes(text: Column) -> Column:
    return F.transform(letter_words(text), lambda w: F.xxhash64(w))


def _descend(rows, words, grades, cuts, size, penalty):
    """Minimize the loss with an L1 penalty by accelerated proximal steps."""
    count, top = len(grades), len(cuts)
    # An upper bound on the curvature per weight lets rare words learn as fast as frequent ones.
    curvature = 0.25 * np.bincount(words, np.bincount(rows, minlength=count)[rows], size) / count + 1e-9
    weights = ahead = np.zeros(size)
    pace = 1.0
    for _ in range(STEPS):
        eta = np.bincount(rows, ahead[words], count)
        bounds = np.concatenate([[-40.0], cuts, [40.0]])
        upper, lower = _logistic(bounds[grades + 1] - eta), _logistic(bounds[grades] - eta)
        pull = (1 - upper - lower) / count  # minus the gradient of the loss by eta
        moved = ahead - np.bincount(words, pull[rows], size) / curvature
        new = np.sign(moved) * np.maximum(np.abs(moved) - penalty / curvature, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - weights)
        weights, pace = new, faster
        width = np.maximum(upper - lower, 1e-9)
        for k in range(top):
            slope = upper * (1 - upper) / width * (grades == k) - lower * (1 - lower) / width * (grades == k + 1)
            cuts[k] += np.clip(2 * slope.sum() / max(1.0, (slope**2).sum()), -0.5, 0.5)
        cuts = np.maximum.accumulate(cuts)
    return weights, cuts


def fit_ordinal(rows: np.ndarray, words: np.ndarray, grades: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds. `rows` and `words` name the distinct words of each text; grades are 0 to the highest.

    Words that tell nothing on their own are left out first. The penalty then picks among the rest, and a second fit of
    the picked words alone undoes its shrinking of their weights.
    """
    count, top = len(grades), int(grades.max(initial=0))
    weights = np.zeros(size)
    above = np.clip([(grades > k).mean() for k in range(top)], 1e-6, 1 - 1e-6)
    cuts = -np.log(above / (1 - above))
    penalty = PENALTY / np.sqrt(max(count, 1))
    chosen = np.abs(np.bincount(words, (grades - grades.mean())[rows] / count, size)) > penalty if top else weights > 0
    for strength in (penalty, penalty / 20):
        names = np.flatnonzero(chosen)
        if not len(names):
            break
        keep = chosen[words]
        found, cuts = _descend(rows[keep], np.searchsorted(names, words[keep]), grades, cuts, len(names), strength)
        weights[:] = 0
        weights[names] = found
        chosen = weights != 0
    return weights, cuts


def learn(docs: DataFrame, graded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds from `docs` (doc_id, text) and `graded` (doc_id, grade)."""
    chosen = (graded.select(F.col("doc_id").alias("graded_id"), F.col("grade").cast("int").alias("grade")).where("grade >= 0 and graded_id is not null")
              .orderBy(F.xxhash64("graded_id"), "graded_id", "grade").limit(SAMPLE))
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("graded_id")).select(
        "grade", F.array_distinct(F.transform(_hashes(F.col("text")), bucket)).alias("w")).toArrow()
    if not sample.num_rows:
        return np.zeros(BUCKETS), np.zeros(0)
    found = sample.column("w").combine_chunks()
    rows = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    return fit_ordinal(rows, found.flatten().to_numpy(), sample.column("grade").to_numpy(), BUCKETS)


def rate(docs: DataFrame, weights: np.ndarray, cuts: np.ndarray) -> DataFrame:
    """doc_id, severity (expected grade) and toxic for every row of `docs`."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, cuts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cuts = shared.value
        for batch in small(batches):
            offsets, values = lists(batch.column("h"))
            buckets = (values.view(np.int64) % BUCKETS)
            at = np.flatnonzero(weights[buckets])
            rows = np.searchsorted(offsets, at, "right") - 1
            pairs = np.unique(rows * BUCKETS + buckets[at])  # each word counts once a text
            eta = np.bincount(pairs // BUCKETS, weights[pairs % BUCKETS], batch.num_rows)
            severity = _logistic(eta[:, None] - cuts).sum(axis=1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(severity), pa.array(severity >= SEVERE)], ["doc_id", "severity", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _hashes(F.col("text")).alias("h")).mapInArrow(score, f"doc_id {kind}, severity double, toxic boolean")
