"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genehood.session import materialize

#: Token ids kept per distinct white-space delimited string and worker, and the longest such string.
REMEMBERED, REMEMBERED_LENGTH = 600_000, 40

#: Rows of the table that tells how many pieces other tasks cut, up to which it is broadcast.
BROADCAST_COUNTS = 1_000_000


def tokenize_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every document and ``end_id``, cut into pieces of ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``, and for
    :func:`pack_pieces` the ``task`` that cut the piece and its ``turn`` among that task's pieces of its length.
    ``tokenizer`` is the path of a tokenizer file that every executor can read, whose tokens
    never span white space.  Null texts count as empty and give one piece with ``end_id``;
    null and repeated ids are kept as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, turns = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):  # bounds the words held at once
                part = batch.slice(low, 256)
                rows = []
                for row, ids in enumerate(encode_texts(part.column("text").to_pylist(), tokenizer)):
                    ids = np.append(ids, np.uint32(end_id))
                    rows += [(row, k, k * capacity, ids[k * capacity:(k + 1) * capacity])
                             for k in range(-(-len(ids) // capacity))]
                owner, piece, start, ids = zip(*rows)
                lengths = np.array([len(x) for x in ids])
                turn = np.empty(len(lengths), np.int64)
                for row, length in enumerate(lengths.tolist()):
                    turn[row] = turns[length]
                    turns[length] += 1
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], lengths.cumsum()]), pa.int32()),
                                             pa.array(np.concatenate(ids).view(np.int32))),
                    pa.array(np.full(len(turn), task, np.int32)), pa.array(turn)],
                    ["id", "piece", "start", "length", "ids", "task", "turn"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids array<int>, task int, turn long").withColumnRenamed("id", id_col)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Put ``ids_crc32``, of the ids as little-endian 32-bit numbers, in the place of ``ids``."""
    columns = {"ids_crc32" if c == "ids" else c: "long" if c == "ids" else pieces.schema[c].dataType.simpleString()
               for c in pieces.columns}

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            found = pa.array([crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([found if c == "ids_crc32" else batch.column(c) for c in columns], [*columns])

    return pieces.mapInArrow(sums, ", ".join(f"`{c}` {kind}" for c, kind in columns.items()))


def encode_texts(texts: list[str | None], tokenizer: str) -> Iterator[np.ndarray]:
    """Token ids per text; each distinct string between blanks is tokenised once per worker."""
    model, last, known = _tokenizer(tokenizer)
    split = [(text or "").replace("\n", " ").split(" ") for text in texts]
    if len(known) > REMEMBERED:
        known.clear()
    new = list(set().union(*split).difference(known))
    known.update(_encode_words(new, model, last))
    for words in split:
        yield np.frombuffer(b"".join([known[word] for word in words]), "<u4")
    for word in new:
        if len(word) > REMEMBERED_LENGTH:
            del known[word]


def _encode_words(words: list[str], model: Tokenizer, last: np.ndarray) -> Iterator[tuple[str, bytes]]:
    """Token ids of each word, as bytes.

    Words of letters only are encoded together, which takes half the time, and parted after
    each token that ends a word (``last`` tells which do).
    """
    letters = [word for word in words if word.isalpha()] if last.any() else []
    joined = [letters[low:low + 1000] for low in range(0, len(letters), 1000)]
    single = [word for word in words if not word.isalpha()] if last.any() else words
    for part, found in zip(joined, model.encode_batch_fast([" ".join(p) for p in joined], add_special_tokens=False)):
        ids = np.array(found.ids, "<u4")
        ends = (np.flatnonzero(last[ids]) + 1) * 4
        if len(ends) != len(part):  # lower-casing can turn a letter into a letter and a mark
            single += part
            continue
        data, start = ids.tobytes(), 0
        for word, end in zip(part, ends.tolist()):
            yield word, data[start:end]
            start = end
    for word, found in zip(single, model.encode_batch_fast(single, add_special_tokens=False)):
        yield word, np.array(found.ids, "<u4").tobytes()


@cache
def _tokenizer(path: str) -> tuple[Tokenizer, np.ndarray, dict[str, bytes]]:
    """The tokenizer, which of its tokens end a word, and the words encoded so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    model = Tokenizer.from_file(path)
    last = np.zeros(model.get_vocab_size(), bool)
    suffix = getattr(model.model, "end_of_word_suffix", None)
    if suffix:
        last[[i for token, i in model.get_vocab().items() if token.endswith(suffix)]] = True
    return model, last, {}


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces by their ``length`` (1 to ``capacity``), in the place of ``task`` and ``turn``.

    Where a piece goes depends on its length alone, so the sequences are planned from the
    number of pieces of each length: at most ``capacity`` numbers, whatever the table's size.
    Pieces of a length are numbered by ``task`` and ``turn`` and take the places planned for that
    length.  The pieces themselves are stored once and not shuffled, unless the tasks are so many
    that their counts don't fit a broadcast.
    """
    pieces = materialize(pieces)
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("__count"))
    before = materialize(counts.withColumn("__before", F.expr(
        "sum(__count) OVER (PARTITION BY length ORDER BY task) - __count")))
    totals = {r.length: r.total for r in
              before.groupBy("length").agg(F.sum("__count").alias("total")).collect()}
    places = _places(plan_sequences(totals, capacity))
    if before.count() <= BROADCAST_COUNTS:
        before = F.broadcast(before)
    ranked = pieces.join(before, ["task", "length"]).withColumn("__rank", F.col("turn") + F.col("__before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        lengths, firsts, sequences, times, offsets = places
        at = np.searchsorted(lengths * 2.0**40 + firsts, length.to_numpy() * 2.0**40 + rank.to_numpy(), "right") - 1
        turn = rank.to_numpy() - firsts[at]
        return pd.DataFrame({"sequence_id": sequences[at] + turn // times[at],
                             "offset": offsets[at] + turn % times[at] * length.to_numpy()})

    columns = [c for c in pieces.columns if c not in ("task", "turn")]
    return ranked.withColumn("__place", place("length", "__rank")).select(*columns, "__place.*")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Plan sequences as ``(how many alike, [(length, pieces of it), ...])``.

    Of pieces above a third of the capacity two fit at most: from the longest down, each is
    matched with the longest that still fits beside it.  The others, again from the longest
    down, go where they leave the smallest gap, and open a sequence only where none has room.
    """
    left = {length: n for length, n in counts.items() if n}
    large = sorted(length for length in left if 3 * length > capacity)
    groups: list[tuple[int, int, list[tuple[int, int]]]] = []
    while large:
        a = large[-1]
        k = bisect_right(large, capacity - a) - 1
        if k >= 0 and large[k] == a and left[a] == 1:
            k -= 1
        if k < 0:
            groups.append((capacity - a, left[a], [(a, 1)]))
            left[a] = 0
        elif large[k] == a:
            groups.append((capacity - 2 * a, left[a] // 2, [(a, 2)]))
            left[a] %= 2
        else:
            b = large[k]
            pairs = min(left[a], left[b])
            groups.append((capacity - a - b, pairs, [(a, 1), (b, 1)]))
            left[a] -= pairs
            left[b] -= pairs
            if not left[b]:
                large.pop(k)
        if not left[a]:
            large.pop()
    groups.sort(key=lambda group: group[0])
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        n = left[length]
        while n:
            k = bisect_left(groups, length, key=lambda group: group[0])
            gap, alike, content = groups.pop(k) if k < len(groups) else (capacity, n, [])
            each = gap // length
            full, rest = min(alike, n // each), 0
            if full < alike:
                rest = n - full * each
            for some, pieces in ((full, each), (int(rest > 0), rest), (alike - full - (rest > 0), 0)):
                if some and (pieces or content):
                    added = [(length, pieces)] if pieces else []
                    insort(groups, (gap - pieces * length, some, content + added), key=lambda group: group[0])
            n -= full * each + rest
    return [(alike, content) for _, alike, content in groups]


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> tuple[np.ndarray, ...]:
    """Per run of equal pieces: length, first rank, first sequence, pieces a sequence, offset."""
    runs, used, sequence = [], {}, 0
    for alike, content in plan:
        offset = 0
        for length, pieces in content:
            runs.append((length, used.get(length, 0), sequence, pieces, offset))
            used[length] = used.get(length, 0) + alike * pieces
            offset += length * pieces
        sequence += alike
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return tuple(table.T)
