"""Text quality scores from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.hashing import small_batches, split_words

#: Statistics of a text as (name, usual share); each is a count over the text's words.
#: Short texts are pulled towards the usual share, so chance does not make them outliers.
USUAL = {"upper": 0.3, "digits": 0.05, "symbols": 0.02, "marks": 0.25, "bars": 0.002, "cries": 0.01,
         "lines": 0.02, "distinct_words": 0.8, "periods": 0.12}
STATISTICS = (*USUAL, "word_length", "word_spread")
#: Words whose weight the usual shares have.
USUAL_WORDS = 20


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1) the log prior, mean, inverse Cholesky factor and log determinant."""

    prior: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(rows) + self.offset, -30, 30)))

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log density of class 1 over class 0, on a compressed scale."""
        logs = [p - d / 2 - (((rows - m) @ w.T) ** 2).sum(axis=1) / 2
                for p, m, w, d in zip(self.prior, self.means, self.whiteners, self.log_dets)]
        # Far from both classes the squared distances dwarf any evidence; keep sign and order.
        return np.arcsinh(logs[1] - logs[0])


def document_statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of transformed statistics per text, from the whole text."""
    texts = [t or b"" for t in texts]
    words = split_words(texts)
    lengths = (words.ends - words.starts).astype(float)
    usual = np.array(list(USUAL.values()))
    out = np.empty((len(texts), len(STATISTICS)))
    for i, text in enumerate(texts):
        a, b = words.bounds[i], words.bounds[i + 1]
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        upper, digits = counts[65:91].sum(), counts[48:58].sum()
        marks = counts[list(b",.;:!?'\"-()")].sum()
        symbols = counts[33:127].sum() - digits - upper - counts[97:123].sum() - marks
        seen = (upper, digits, symbols, marks, counts[ord("|")], counts[ord("!")] + counts[ord("?")],
                text.count(b"\n"), len(np.unique(words.hashes[a:b])), counts[ord(".")])
        out[i, :len(seen)] = np.log((np.array(seen) + usual * USUAL_WORDS) / (b - a + USUAL_WORDS))
        # A few words of usual length stand in for those that a short text lacks.
        own = np.concatenate([lengths[a:b], np.tile([2.0, 4.0, 6.0, 9.0], USUAL_WORDS // 4)])
        out[i, len(seen):] = np.log(own.mean()), np.log(own.std())
    return out


def fit_discriminant(labelled: DataFrame, label_col: str, text_col: str = "text",
                     shrinkage: float = 0.05) -> Discriminant:
    """Fit on all rows whose label is 0 or 1; their texts are read whole.

    Tasks send sums, not rows: per class the count, the means and the products of the
    statistics.  Each covariance is shrunk towards the pooled one and then its diagonal.
    A class without rows makes the score the other's prior.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label"))
    sums = _class_sums(rows)
    size = len(STATISTICS)
    count = np.array([sums[k][0] for k in (0, 1)])
    means = np.stack([sums[k][1:size + 1] / max(count[k], 1) for k in (0, 1)])
    scatter = np.stack([sums[k][size + 1:].reshape(size, size) - count[k] * np.outer(means[k], means[k])
                        for k in (0, 1)])
    pooled = scatter.sum(axis=0) / max(count.sum() - 2, 1) + 1e-4 * np.eye(size)
    whiteners, log_dets = [], []
    for k in (0, 1):
        weight = min(1.0, shrinkage + 2 * size / (count[k] + 2 * size))
        own = scatter[k] / max(count[k] - 1, 1)
        covariance = (1 - weight) * own + weight * pooled
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
        factor = np.linalg.cholesky(covariance + 1e-6 * np.eye(size))
        whiteners.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.log((count + 1) / (count.sum() + 2)), means, np.stack(whiteners),
                        np.array(log_dets))


def _class_sums(rows: DataFrame) -> dict[int, np.ndarray]:
    """Count, sums and products of the statistics per class, added up on the executors."""
    width = 1 + len(STATISTICS) * (len(STATISTICS) + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, width))
        for batch in small_batches(batches):
            stats = document_statistics(batch.column("text").to_pylist())
            labels = batch.column("label").to_numpy()
            for k in (0, 1):
                own = stats[labels == k]
                totals[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], width), pa.int32()), pa.array(np.tile(np.arange(width), 2), pa.int32()),
             pa.array(totals.ravel())], ["label", "place", "value"])

    sums = {0: np.zeros(width), 1: np.zeros(width)}
    for row in (rows.mapInArrow(add, "label int, place int, value double")
                .groupBy("label", "place").agg(F.sum("value").alias("value")).collect()):
        sums[row.label][row.place] = row.value
    return sums


def score_quality(docs: DataFrame, model: Discriminant, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality; null texts count as empty."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            slices = (list(texts[low:low + 256]) for low in range(0, len(texts), 256))
            yield pd.Series(np.concatenate([np.empty(0), *(model.score(document_statistics(t)) for t in slices)]))

    return docs.withColumn(score_col, score(F.col(text_col).cast("binary")))
