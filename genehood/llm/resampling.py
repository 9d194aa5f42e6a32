"""Draw the documents that most resemble a target collection, by hashed word runs.

Every document gets an importance weight: how much more common its words and word pairs are
in the target than in the corpus.  Adding Gumbel noise to the weights and taking the largest
sums draws documents without replacement, with chances that follow the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genehood.operators.ordered import number_rows
from genehood.session import materialize

#: Bytes of words: digits, lower-cased ASCII letters and all of non-ASCII characters.  Others part words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                   for b in range(256))

#: Longer words, in bytes, are summed one by one.
LONG_WORD = 48

#: Random keys compared in one pass of the selection.
PIVOTS = 15


def _crc_steps() -> np.ndarray:
    """What each value of the lowest byte adds to a CRC-32 when the next byte is taken in."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ 0xEDB88320, steps >> 1).astype(np.uint32)
    return steps


CRC_STEPS = _crc_steps()


def _continue_sums(sums: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 sums after the further bytes ``text[start:end]`` of each; equal to ``zlib.crc32(bytes, sum)``.

    All words advance together, byte by byte.  The few above ``LONG_WORD`` bytes are summed one by one.
    """
    lengths = ends - starts
    missing = (LONG_WORD - lengths.clip(max=LONG_WORD)).astype(np.uint8)  # small numbers sort fast
    order = np.argsort(missing, kind="stable")  # the longest first, so those still going on stay in front
    state, at = ~sums[order], starts[order]
    for n in np.bincount(missing, minlength=LONG_WORD + 1)[:LONG_WORD].cumsum()[::-1].tolist():
        if not n:
            break
        going = state[:n]
        byte = (going ^ text[at[:n]]).astype(np.uint8)
        going >>= 8
        going ^= CRC_STEPS[byte]
        at[:n] += 1
    done = np.empty_like(sums)
    done[order] = ~state
    for i in np.flatnonzero(lengths > LONG_WORD):
        done[i] = crc32(text[starts[i]:ends[i]], int(sums[i]))
    return done


def word_runs(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per UTF-8 text, and for each run of 1 to ``longest`` words, repeats included, its text and bucket.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    text = np.frombuffer(b" ".join(texts).translate(WORD_BYTES) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(text != 32, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    sums = _continue_sums(np.zeros(len(starts), np.uint32), text, starts, ends)
    owners, found = [owner], [sums]
    for length in range(1, longest):  # a longer run continues the checksum of the run before it
        sums = ~sums[:-1]
        sums = ~(CRC_STEPS[(sums ^ 32) & 255] ^ (sums >> 8))
        sums = _continue_sums(sums, text, starts[length:], ends[length:])
        whole = owner[length:] == owner[:-length]
        owners.append(owner[length:][whole])
        found.append(sums[whole])
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(found) % buckets


def _texts(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a column in parts of about a megabyte."""
    part, size = [], 0
    for text in column.cast(pa.binary()):
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size > 1 << 20:
            yield part
            part, size = [], 0
    if part:
        yield part


def bucket_counts(docs: DataFrame, longest: int = 2, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """How many word runs of all documents fall in each bucket.

    Each task adds up its own documents, so the result is as many numbers as there are buckets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _texts(batch.column(0)):
                total += np.bincount(word_runs(part, longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counts = docs.select(text_col).mapInArrow(count, "bucket long, n long")
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus.

    Every bucket counts once more than it occurs, so unseen ones stay finite.
    """
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int = 2) -> Column:
    """``n_words``, ``n_features`` and ``weight``, the mean gain of a text's word runs rounded down (0 without words)."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(column: pa.Array) -> pa.Array:
        columns = [np.zeros((3, 0), np.int64)]
        for part in _texts(column):
            n_words, owner, runs = word_runs(part, longest, len(gains))
            n_runs = np.bincount(owner, minlength=len(part))
            total = np.bincount(owner, gains[runs], len(part)).astype(np.int64)  # whole numbers below 2**53, so exact
            columns.append(np.stack([n_words, n_runs, total // np.maximum(n_runs, 1)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(columns, 1)],
                                          ["n_words", "n_features", "weight"])

    return weighed(text)


def smallest_keys(rows: DataFrame, key: Column, k: int) -> Column:
    """A condition that holds for the ``k`` rows with the smallest ``key``, which must differ from row to row.

    Each pass takes random keys of the range still open and counts exactly how many rows lie
    below, at and above each.  That narrows the range to the k-th key in a number of passes
    that grows with the logarithm of the table.  ``rows`` is read in every pass, so store it before.
    """
    if k <= 0:
        return F.lit(False)
    kind = rows.select(key.alias("key")).schema["key"].dataType
    as_key = lambda row: F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in kind])
    inside, turn = F.lit(True), 0
    while True:
        turn += 1
        drawn = (rows.where(inside).select(key.alias("key")).orderBy(F.xxhash64(F.lit(turn), "key")).limit(PIVOTS)
                     .orderBy("key").collect())
        pivots = [as_key(row.key) for row in drawn]
        if not pivots:  # fewer than k rows
            return F.lit(True)
        counts = rows.agg(*[F.count_if(key < p) for p in pivots], *[F.count_if(key == p) for p in pivots]).first()
        inside = F.lit(True)
        for pivot, below, at in zip(pivots, counts, counts[len(pivots):]):
            if below < k <= below + at:
                return key <= pivot
            if below >= k:
                inside = inside & (key < pivot)
                break
            inside = key > pivot


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             longest: int = 2, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    Returns ``id_col, n_features, weight, score, rank`` for every document; ``rank`` counts the
    drawn ones from the highest score and is null for the others.  ``score`` is ``weight`` plus
    noise that ``seed`` and the id fix, so a draw can be repeated.  Ties go to the smaller id,
    null ids first; rows that repeat an id count one by one.  Null texts are empty.  Other
    columns of ``docs`` are not read; :func:`drawn_documents` gives the drawn rows with them.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_col),
                         bucket_counts(target, longest, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))),
                                     256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = materialize(
        docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col), gains, longest).alias("w"))
            .select("id", "w.*", (F.col("w.weight") + noise).alias("score"))
            .withColumn("row", F.monotonically_increasing_id()))
    able = scored.where(F.col("n_words") >= least_words)
    key = F.struct((-F.col("score")).alias("score"), F.col("id"), F.col("row"))
    drawn = (F.col("n_words") >= least_words) & smallest_keys(able, key, able.count() * percent // 100)
    ranked = number_rows(scored.where(drawn), [F.col("score").desc(), "id", "row"], "rank")
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that :func:`resample` drew, with all their columns; null ids never match."""
    return docs.join(ranked.where("rank IS NOT NULL").select(id_col), id_col, "left_semi")
