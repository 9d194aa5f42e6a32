"""Importance resampling against a plain version.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from genehood.llm.resampling import drawn_documents, resample, smallest_keys, word_runs

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(run.encode()) % 10_000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs: list[tuple[int, str | None]], target: list[str | None], percent: int) -> dict[int, tuple]:
    all_docs, all_target = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    s, t = all_docs.total(), all_target.total()
    gain = lambda b: math.floor(1000 * math.log((all_target[b] + 1) * (s + 10_000) / ((all_docs[b] + 1) * (t + 10_000))))
    rows = []
    for id, text in docs:
        n_words, runs = features(text)
        weight = sum(map(gain, runs)) // len(runs) if runs else 0
        h = int(sha256(f"7:{id}".encode()).hexdigest()[:8], 16)
        rows.append((id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((row for row in rows if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: place for place, row in enumerate(able[:len(able) * percent // 100], 1)}
    return {row[0]: (*row[1:4], ranks.get(row[0])) for row in rows}


def test_resample_matches_plain_version(spark):
    pick = random.Random(3)
    vocabulary = ["Gene", "cluster", "été", "x1", "I", "ÄB", "long" * 20] + [f"w{i}" for i in range(200)]
    texts = [", ".join(pick.choices(vocabulary, k=pick.choice([5, 19, 20, 21, 60, 400]))) for _ in range(300)]
    docs = list(enumerate([None, "", "...", *texts, texts[7], texts[7]]))
    target = [" ".join(pick.choices(vocabulary[:40], k=30)) for _ in range(10)] + [None]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("weight", F.lit("a column of the input"))
    found = resample(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == plain_resample(docs, target, 25)


def test_resample_of_odd_tables(spark):
    texts = "doc_id long, text string"
    target = spark.createDataFrame([("a b",)], "text string")
    assert resample(spark.createDataFrame([], texts), target).count() == 0
    rows = [(None, "w " * 30), (None, "w " * 30), (5, "w " * 30), (5, "w " * 30), (6, "short")]
    docs = spark.createDataFrame(rows, texts)
    found = resample(docs, target.limit(0), percent=50).collect()
    assert len(found) == 5 and sorted(r.rank for r in found if r.rank) == [1, 2]
    by_id = resample(docs.where("doc_id = 5"), target, percent=50)
    assert drawn_documents(docs, by_id).columns == docs.columns


def test_smallest_keys_finds_every_place(spark):
    rows = spark.range(200).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("b"), "id")
    key = F.struct("a", "b", "id")
    ordered = [r.id for r in rows.orderBy("a", "b", "id").collect()]
    for k in (0, 1, 99, 200, 201):
        assert {r.id for r in rows.where(smallest_keys(rows, key, k)).collect()} == set(ordered[:k])


def test_word_runs_match_checksums_of_joined_words():
    texts = [b"", b"one", " A b9_c é".encode(), b"x" * 100 + b" y " + b"z" * 49, b"--"]
    n_words, owner, runs = word_runs(texts, 3, 10_000)
    assert n_words.tolist() == [0, 1, 4, 3, 0]
    words = "a b9 c é".split()
    want = [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(5 - n)]
    assert runs[owner == 2].tolist() == want
    assert runs[owner == 3][-1] == crc32(b"x" * 100 + b" y " + b"z" * 49) % 10_000
