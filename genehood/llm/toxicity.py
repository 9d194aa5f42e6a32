"""Toxicity scores by weak supervision: many noisy voters, a label model, a linear classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.hashing import PUNCTUATION, small_batches, split_words

#: Common insults, whole words.
LEXICON = ("clown", "disgusting", "dumb", "idiot", "imbecile", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "worthless", "abruti", "connard", "salope", "arschloch", "dummkopf",
           "schlampe", "estúpido", "gilipollas", "imbécil", "puta")

_INSULT = "(?:" + "|".join(LEXICON) + ")"

#: Ways of insulting that a single word does not show; each votes when it occurs anywhere in a text.
#: The first ``WITH_INSULT`` hold a word of the lexicon, so texts without one need no search for them.
WITH_INSULT = 2
PATTERNS = tuple(re.compile(pattern.encode(), re.IGNORECASE) for pattern in (
    rf"\b(?:you|you're|tu|t'es|du|eres) (?:\w+ ){{0,3}}?{_INSULT}\b",  # said to someone
    rf"\b{_INSULT}\W+(?:\w+\W+)?{_INSULT}\b",  # several in a row
    r"\b(?:shut up|get lost|drop dead|go to hell|ta gueule|halt die klappe|c[aá]llate)\b",
    r"\b(?:id[*1!]ot|m[*0]r[*0]n|st[*]pid|l[*0]ser|f[*]+ck?\w*|sh[*!1]t\w*|b[*!1]tch\w*)(?!\w)",  # hidden letters
))

#: Bytes of the word beginnings that may vote; they catch inflected forms.
STEMS = (4, 5, 6, 7)

#: Correlation from which two voters count as repeating each other, as a word and its stem do.
REPEATS = 0.3

#: How likely a text is toxic if people labelled it so, and if they did not.
LABEL_ODDS = (0.98, 0.002)

#: Log odds that all votes on a text give together at most; weakly dependent voters overstate them.
MOST_EVIDENCE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the voting words and stems in order, the weights of these and of the patterns, and the offset."""

    voters: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        margin = votes(texts, self.voters) @ self.weights + self.offset
        return _probability(margin)


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@cache
def _lexicon() -> np.ndarray:
    """Hashes of the lexicon's words."""
    return np.unique(split_words([word.encode() for word in LEXICON]).hashes)


def votes(texts: list[bytes | None], voters: np.ndarray) -> np.ndarray:
    """Which voters (sorted hashes, then ``PATTERNS``) find their word, stem or pattern in each whole text."""
    cast = np.zeros((len(texts), len(voters) + len(PATTERNS)), np.float32)
    words = split_words(texts, PUNCTUATION, STEMS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    insulting = set(owner[np.isin(words.hashes, _lexicon())].tolist())
    for row, text in enumerate(texts):
        for turn, pattern in enumerate(PATTERNS):
            if turn >= WITH_INSULT or row in insulting:
                cast[row, len(voters) + turn] = pattern.search(text or b"") is not None
    for hashes in (words.hashes, *words.prefixes) if len(voters) else ():
        at = np.minimum(np.searchsorted(voters, hashes), len(voters) - 1)
        hit = voters[at] == hashes
        cast[owner[hit], at[hit]] = 1
    return cast


def fit_toxicity(labelled: DataFrame, label_col: str, text_col: str = "text", voters: int = 400,
                 max_rows: int = 20_000) -> ToxicityModel:
    """Learn from labelled rows (labels 0 and 1), a hash-ordered sample of at most ``max_rows``.

    Words and stems that toxic rows hold far more often than others join the lexicon and the
    patterns as voters.  A latent-class model then estimates from the votes alone how often
    each voter fires on either class and which voters fire together.  Only then do the labels
    enter, as one more voter of known accuracy, which gives every row its posterior label.  A
    linear classifier is trained on these posteriors.  Without labels of both kinds the lexicon
    and the patterns vote with fixed weights.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label"))
    total = rows.count()
    if total > max_rows:
        share = int((1 << 31) * 0.97 * max_rows / total)
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 31)) < share)
    known = _lexicon()
    chosen = np.unique(np.concatenate([known, _telling_stems(rows, voters)]))
    cast, labels = _cast_votes(rows, chosen)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(chosen, np.append(np.where(np.isin(chosen, known), 4.0, 0.0), [4.0] * len(PATTERNS)), -3.0)
    evidence = label_model(cast, share=float(labels.mean()))
    told = np.where(labels == 1, *(np.log(p / (1 - p)) for p in LABEL_ODDS))
    weights, offset = _fit_linear(cast, _probability(np.clip(evidence, -MOST_EVIDENCE, MOST_EVIDENCE) + told))
    return ToxicityModel(chosen, weights, offset)


def _telling_stems(rows: DataFrame, most: int) -> np.ndarray:
    """Hashes of words and stems whose presence most favours the toxic label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            texts = batch.column("text").to_pylist()
            words = split_words(texts, PUNCTUATION, STEMS)
            labels = batch.column("label").to_numpy()
            every, toxic = [], []
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                found = np.unique(np.concatenate([words.hashes[a:b], words.prefixes[:, a:b].ravel()]))
                (toxic if labels[i] else every).append(found)
            clean, clean_n = np.unique(np.concatenate([np.empty(0, np.uint64), *every]), return_counts=True)
            bad, bad_n = np.unique(np.concatenate([np.empty(0, np.uint64), *toxic]), return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([clean, bad]).view(np.int64)),
                pa.array(np.concatenate([clean_n, np.zeros(len(bad), np.int64)])),
                pa.array(np.concatenate([np.zeros(len(clean), np.int64), bad_n]))], ["stem", "clean", "toxic"])

    sizes = rows.groupBy("label").count().collect()
    n = {r.label: r["count"] for r in sizes}
    if len(n) < 2:
        return np.empty(0, np.uint64)
    odds = F.log((F.col("toxic") + 0.1) / n[1]) - F.log((F.col("clean") + 0.1) / n[0])
    best = (rows.mapInArrow(count, "stem long, clean long, toxic long").groupBy("stem")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where("toxic >= 3").select("stem", (odds * F.sqrt("toxic")).alias("weight"), odds.alias("odds"))
            .where("odds > 2").orderBy(F.desc("weight"), "stem").limit(most))
    return np.array([r.stem for r in best.collect()], np.int64).view(np.uint64)


def _cast_votes(rows: DataFrame, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sample's vote matrix, sent to the driver as bits, and its labels."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            bits = np.packbits(votes(batch.column("text").to_pylist(), voters) > 0, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in bits], pa.binary()),
                                              batch.column("label")], ["bits", "label"])

    found = rows.mapInArrow(pack, "bits binary, label int").toPandas()
    width = len(voters) + len(PATTERNS)
    bits = np.frombuffer(b"".join(map(bytes, found.bits)), np.uint8).reshape(len(found), -(-width // 8))
    return np.unpackbits(bits, axis=1, count=width).astype(np.float32), found.label.to_numpy()


def label_model(cast: np.ndarray, share: float, rounds: int = 20) -> np.ndarray:
    """Log odds that the votes (0 or 1) of each row give for the positive class.

    Expectation maximisation over two latent classes, the positive one holding about ``share``
    of the rows.  It starts from the rows with any vote and sees no labels.  A vote's evidence
    is divided by the votes it repeats: one plus its voter's correlations, inside the positive
    class and of at least ``REPEATS``, with the row's other votes.
    """
    posterior = np.where(cast.any(axis=1), 0.9, share / 10)
    for _ in range(rounds):
        rates = [(cast.T @ p + 0.05) / (p.sum() + 1) for p in (posterior, 1 - posterior)]
        spread = cast - rates[0]
        covariance = (spread * posterior[:, None]).T @ spread / (posterior.sum() + 1)
        deviation = np.sqrt(np.diag(covariance)) + 1e-3
        correlation = covariance / np.outer(deviation, deviation)
        correlation[correlation < REPEATS] = 0
        np.fill_diagonal(correlation, 0)
        fired = np.log(rates[0] / rates[1])
        silent = np.log((1 - rates[0]) / (1 - rates[1])) / (1 + correlation.sum(axis=1))
        evidence = (cast * fired / (1 + cast @ correlation)).sum(axis=1) + (1 - cast) @ silent
        updated = _probability(evidence + np.log(share / (1 - share)))
        if np.abs(updated - posterior).max() < 1e-4:
            break
        posterior = updated
    return evidence


def _fit_linear(cast: np.ndarray, targets: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps; votes count for toxicity or not at all."""
    design = np.concatenate([cast, np.ones((len(cast), 1), np.float32)], axis=1).astype(np.float64)
    ridge = np.full(design.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (targets - p) - ridge * weights
        curve = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step
        weights[:-1] = np.maximum(weights[:-1], 0)
        if np.abs(step).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; null texts count as empty."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            slices = (list(texts[low:low + 256]) for low in range(0, len(texts), 256))
            yield pd.Series(np.concatenate([np.empty(0), *map(model.score, slices)]))

    return docs.withColumn(score_col, score(F.col(text_col).cast("binary")))
