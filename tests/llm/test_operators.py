"""Each corpus operator against brute force or an exact round trip, on small rows with odd cases.

All texts, labels and pages here are made up for the tests.
"""

import gzip
import os
import random
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from genehood.llm.labelled import labelled_sample
from genehood.llm import boilerplate, captures, packing, queries
from genehood.llm.boilerplate import drop_boilerplate_lines
from genehood.llm.components import connected_components
from genehood.llm.decontamination import benchmark_overlaps, drop_contaminated, short_items
from genehood.llm.licenses import evaluate, license_report
from genehood.llm.neighbours import build_index, search
from genehood.llm.packing import encode_texts, pack_pieces, plan_sequences, tokenize_documents
from genehood.llm.quality import fit_discriminant, score_quality
from genehood.llm.sharding import communication_matrix, shuffle_into_shards
from genehood.llm.similarity import drop_near_duplicates, linked_pairs, similar_documents
from genehood.llm.toxicity import fit_toxicity, label_model, score_toxicity
from genehood.session import fresh_dir

DOCS = "doc_id long, text string, source string"


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


def test_licenses(spark):
    rows = [(1, "Released under the MIT License. under the mit license", None), (2, None, None), (3, "", None),
            (4, "x\n// SPDX-License-Identifier: (MIT OR GPL-2.0) AND Apache-2.0\nmore", None)]
    found = {r.doc_id: r for r in license_report(spark.createDataFrame(rows, DOCS)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 5, "mit")
    assert (found[2].n_words, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)
    assert found[4].labels == "apache-2,gpl-2,mit" and found[4].score == 0.9


def test_license_expressions():
    assert evaluate("mit or gpl-2.0 and apache-2.0") == ({"mit", "gpl-2", "apache-2"}, 0.95)
    assert evaluate("gpl-2.0 with classpath-exception-2.0") == ({"gpl-2"}, 0.4)
    assert evaluate("((mit") == ({"mit"}, 0.95)
    assert evaluate("and or )") == (set(), 0.0)
    assert evaluate("see the license file")[0] == set()
    assert evaluate("mitten or misc or bsd-3-clause")[0] == {"bsd-3-clause"}
    assert evaluate("LicenseRef-Acme and MIT") == ({"licenseref-acme", "mit"}, 0.2)


def test_similar_documents_match_brute_force(spark):
    rows = [(0, None, None), (1, "", None), (2, "one two", None), (3, "ONE  two", None), (None, "one two", None)]
    for group in range(6):
        base = words(60, group)
        for copy in range(5):
            text = list(base)
            for at in random.Random(copy).sample(range(60), copy):
                text[at] = "changed"
            rows.append((len(rows), " ".join(text), None))
    sets = {}
    for id, text, _ in rows:
        seen = (text or "").lower().split()
        sets[id] = {tuple(seen[i:i + 4]) for i in range(max(len(seen) - 3, min(len(seen), 1)))}
    smallest = {id: id for id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    docs = spark.createDataFrame(rows, DOCS)
    found = similar_documents(docs, 85, 4).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest
    assert {r.doc_id: r.n_shingles for r in found} == {id: len(s) for id, s in sets.items()}
    assert similar_documents(docs.limit(0), 85, 4).count() == 0
    assert drop_near_duplicates(docs).columns == docs.columns


def test_pivot_regions_find_every_pair():
    random_sets = np.random.default_rng(1)
    sets = []
    for _ in range(60):
        base = random_sets.choice(10**6, 40, replace=False).astype(np.uint64)
        sets += [np.unique(np.concatenate([base[k:], base[:k] + np.uint64(10**7 * k)])) for k in range(7)]
    pairs = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))}
    assert {(max(p), min(p)) for p in linked_pairs(sets, 85).tolist()} == pairs


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(21)}) == 1 and len({found[i] for i in (30, 31, 32)}) == 1
    assert found[0] != found[30] and len(found) == 24


def test_classifiers_separate_held_out_rows(spark):
    rows = []
    for i in range(120):
        text = words(40, i)
        rows.append((i, " ".join(text) + ".", 1, 0))
        rows.append((1000 + i, " | ".join(w.upper() + "$$" for w in text), 0, 0))
        rows.append((2000 + i, " ".join([*text, "zorkish", "zorking"]) + ".", 1, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    learn, held = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0").union(
        spark.createDataFrame([(9999, None, None, None)], docs.schema))
    for scored, label in ((score_quality(held, fit_discriminant(learn, "quality")), "quality"),
                          (score_toxicity(held, fit_toxicity(learn, "toxic")), "toxic")):
        found = scored.collect()
        assert all(0 <= r.score <= 1 for r in found)
        assert np.mean([(r.score >= 0.5) == r[label] for r in found if r[label] is not None]) > 0.97
    assert score_toxicity(held, fit_toxicity(learn.limit(0), "toxic")).count() == held.count()


def test_archives_round_trip(spark):
    pages = [(3, "http://b.example.org/x?q=1", "same"), (1, "http://a.example.org/", "same"), (2, None, None),
             (4, "not a [url", "é\r\n\r\nWARC/1.1\t"), (5, "http://a.example.org/", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = fresh_dir(spark, "test-captures")
    index = captures.build_index(captures.write_archives(table, f"{folder}/a"), f"{folder}/i")
    found = {r.id: r for r in captures.read_captures(captures.find_captures(captures.url_keys(table), index)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 1)}
    assert bytes(found[4].payload).decode() == pages[3][2] and found[3].payload_bytes == 4
    one = spark.createDataFrame([(captures.url_key(pages[0][1]), 3), ("org,none)/", 7)], "key string, id long")
    assert [r.id for r in captures.find_captures(one, index).collect()] == [3]


def test_records_tell_what_their_payload_is():
    record = captures._record(1, "http://a.example.org/", b"whole page", None)
    damaged = captures.parse_record(gzip.compress(record.replace(b"whole page", b"page")))  # corrupted for the test
    intact = captures.parse_record(gzip.compress(captures._record(1, None, b"page", None)))
    assert (damaged["payload_bytes"], damaged["payload_digest"]) == (4, intact["payload_digest"])


def test_boilerplate_lines(spark):
    rows = [(i, f"menu\nown line {i} {' '.join(words(9, i))}\n\n menu ", "a") for i in range(10)]
    rows += [(20, None, None), (21, "menu\nsmall site", "b"), (22, "menu", "a")]
    found = {r.doc_id: r for r in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS), ratio=0.5,
                                                         dropped_col="dropped").collect()}
    assert found[3].text == rows[3][1].removeprefix("menu\n").removesuffix("\n menu ") and found[3].dropped == 2
    assert (found[20].text, found[21].text, found[22].text) == (None, "menu\nsmall site", "")


@pytest.mark.parametrize("width", [3, 16])
def test_neighbours_reach_recall(spark, width):
    vectors = np.random.default_rng(2).normal(size=(600, width)).astype(np.float32)
    vectors[50:80] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * width), (902, [float("nan")] * width)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in search(build_index(table), table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    exact = vectors.astype(float) @ vectors.astype(float).T
    right = 0
    for query, got in found.items():
        want = sorted((i for i in range(600) if i != query), key=lambda i: (-exact[query, i], i))[:10]
        assert [rank for rank, _ in sorted(got)] == list(range(1, 11))
        right += len(set(want) & {i for _, i in got})
    assert len(found) == 30 and right >= 0.9 * 300


@pytest.mark.parametrize("kind", ["one long vector", "tight groups", "unlike lengths"])
def test_neighbours_are_found_among_uneven_vectors(spark, kind):
    random_numbers = np.random.default_rng(4)
    vectors = random_numbers.normal(size=(1000, 24))
    if kind == "one long vector":
        vectors[3] *= 1e5
    elif kind == "tight groups":
        vectors = random_numbers.normal(size=(10, 24))[np.arange(1000) % 10] + 0.001 * vectors
    else:
        vectors *= np.exp(2 * random_numbers.normal(size=(1000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = search(build_index(table), table.where("vec_id % 20 = 0"), 20).collect()
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [
        (query, rank, vec) for query in range(0, 1000, 20) for rank, vec in enumerate(np.argsort(-exact[query])[:20].tolist(), 1)]


def test_neighbours_have_the_length_of_their_query(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, [3.0, 1.0]), (4, [0.1, 0.7]), (5, [1e30, 2e30]), (20, [5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(build_index(table), table.where("vec_id % 20 = 0"), 5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (0, 1, 5, 5e30), (0, 2, 3, 5.0), (0, 3, 4, 0.1 + 2 * 0.7), (20, 1, 2, 5.0)]
    assert search(build_index(table.limit(0)), table, 5).count() == 0


def test_votes_alone_tell_the_classes():
    """Made-up votes: twelve voters of unlike accuracy, one of them copied five times."""
    random_votes = np.random.default_rng(3)
    toxic = random_votes.random(4000) < 0.2
    right, wrong = random_votes.uniform(0.3, 0.8, 12), random_votes.uniform(0.0, 0.03, 12)
    cast = (random_votes.random((4000, 12)) < np.where(toxic[:, None], right, wrong)).astype(np.float32)
    cast = np.concatenate([cast, np.repeat(cast[:, :1], 5, axis=1)], axis=1)
    told = label_model(cast, 0.2) + np.log(0.2 / 0.8) > 0
    assert (told == toxic).mean() > 0.98


def test_insults_are_toxic_without_any_labels(spark):
    """Made-up texts."""
    model = fit_toxicity(spark.createDataFrame([], "text string, toxic int"), "toxic")
    texts = ["you are such an idiot", "What an id*ot, just shut up", "a calm day", "", None]
    scores = model.score([text and text.encode() for text in texts])
    assert (scores[:2] > 0.7).all() and (scores[2:] < 0.3).all()


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    texts = ["Don't İstanbul é\tx  y\n", "", " ".join(words(70, 1)), " ".join(words(9, 2))]
    whole = Tokenizer.from_file(path)
    assert [list(ids) for ids in encode_texts(texts, path)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    docs = spark.createDataFrame([*enumerate(texts), (7, None), (7, None)], "doc_id long, text string")
    pieces = pack_pieces(tokenize_documents(docs, path, capacity=32), 32).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for runs in sequences.values():
        assert [o for o, _ in sorted(runs)] == [sum(n for _, n in sorted(runs)[:k]) for k in range(len(runs))]
        assert sum(n for _, n in runs) <= 32
    joined = [i for p in sorted(pieces, key=lambda p: p.piece) if p.doc_id == 2 for i in p.ids]
    assert joined == [*whole.encode(texts[2], add_special_tokens=False).ids, 1]


def test_pipeline_ends_in_sequences_of_tokens(spark, scratch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {1: " ".join(words(30, 5)), 2: " ".join(words(4, 6))}
    pieces = corpus_pipeline.pack(spark, spark.createDataFrame([*texts.items()], "doc_id long, text string"), scratch)
    assert {p.doc_id: p.ids for p in pieces.collect()} == {
        i: [*whole.encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items()}


def test_checksums_are_those_of_packed_pieces(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, None, "a")], DOCS).write.parquet(f"{scratch}/documents.parquet")
    marked = lambda pieces: pack_pieces(pieces).withColumn("ids", F.concat("ids", F.array(F.lit(7))))
    monkeypatch.setattr(queries, "pack_pieces", marked)
    found = queries.pack_sequences(spark, scratch).collect()
    assert [(r.sequence_id, r.offset, r.ids_crc32) for r in found] == [(0, 0, crc32(np.array([1, 7], "<u4")))]


def test_plan_uses_every_piece_in_few_sequences():
    pick = random.Random(3)
    counts = {length: pick.randint(1, 50) for length in pick.sample(range(1, 1001), 300)}
    used = dict.fromkeys(counts, 0)
    for alike, content in (plan := plan_sequences(counts, 1000)):
        assert sum(length * n for length, n in content) <= 1000
        for length, n in content:
            used[length] += alike * n
    assert used == counts
    least = max(sum(a * n for a, n in counts.items()) / 1000, sum(n for a, n in counts.items() if a > 500))
    assert sum(alike for alike, _ in plan) <= 1.03 * least + 1


def test_shards_are_exact_and_uniform(spark):
    rows = spark.range(0, 1003, 1, 7).select(F.col("id"), F.lit(None).cast("int").alias("part"))
    found = shuffle_into_shards(rows, 10, seed=5).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.id for r in found) == list(range(1003))
    assert shuffle_into_shards(rows.limit(0), 10).count() == 0
    clashing = shuffle_into_shards(rows.select("id", F.lit(99).alias("Slot"), F.lit(99).alias("shard")), 10)
    assert clashing.columns == ["id", "shard", "slot"] and clashing.agg(F.max("shard")).first()[0] == 9
    sent = communication_matrix([2 * 10**9, 10**6], [10**9, 10**9 + 10**6], 1)
    assert sent.sum(axis=1).tolist() == [2 * 10**9, 10**6] and sent.sum(axis=0).tolist() == [10**9, 10**9 + 10**6]


def test_shards_hold_the_texts(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, "één", "a"), (2, None, "a")], DOCS).write.parquet(f"{scratch}/documents.parquet")
    marked = lambda rows, shards: shuffle_into_shards(rows, shards).withColumn("text", F.concat("text", F.lit("!")))
    monkeypatch.setattr(queries, "shuffle_into_shards", marked)
    found = {r.doc_id: (r.size, r.text_crc32) for r in queries.shard_documents(spark, scratch).collect()}
    assert found == {1: (14, crc32("één!".encode())), 2: (8, 0)}


def test_benchmark_overlaps_tolerate_replaced_words(spark):
    item = words(40, 99)
    changed = [("other" if i in (11, 30) else w) for i, w in enumerate(item)]
    rows = [(1, " ".join(words(200, 1) + item), None), (2, " ".join(changed + words(50, 2)).upper(), None),
            (3, " ".join(words(300, 3)), None), (4, None, None), (None, " ".join(item), None), (5, " ".join(item[:10]), None)]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(8, ", ".join(item)), (9, "too short"), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.matched_words) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(1, 8): (200, 40), (2, 8): (0, 38)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, None}


def test_benchmark_overlaps_use_every_place(spark):
    item = [("lengthy" if i < 8 else "w") + str(i) for i in range(59)]
    docs = spark.createDataFrame([(1, " ".join(["other"] * 20 + item[20:]), None)], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [r.matched_words for r in benchmark_overlaps(docs, benchmark).collect()] == [39]


def test_benchmark_overlaps_find_short_items(spark):
    rows = [(1, "Well: what is the capital of the old north?", None), (2, "what is the capital of the new north", None),
            (3, "", None), (4, "the old north", None)]
    benchmark = spark.createDataFrame([(1, "What is the capital of the old north"), (2, "")], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.matched_words) for r in found] == [(1, 1, 1, 8)]


def test_benchmark_overlaps_find_long_quotes(spark):
    item = words(300, 8)
    docs = spark.createDataFrame([(1, " ".join(item[60:230]), None), (2, " ".join(item[60:90]), None)], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [r.doc_id for r in benchmark_overlaps(docs, benchmark).collect()] == [1]


def test_labelled_sample_is_bounded_and_skips_unknown_labels(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'x' AS text", "'de' AS lang")
    labels = spark.range(1200).selectExpr("id AS doc_id", "CAST(IF(id % 10 = 0, NULL, id % 2) AS int) AS toxic")
    assert labelled_sample(docs, labels, "toxic").count() == 900
    assert 50 < labelled_sample(docs, labels, "toxic", max_rows=200).count() <= 200


def test_packing_numbers_pieces_alike_with_and_without_broadcast(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, " ".join(words(i % 7, i)) + "x" * (i % 3 * 100)) for i in range(200)],
                                 "doc_id long, text string").repartition(5)
    for limit in (10**6, 0):
        monkeypatch.setattr(packing, "BROADCAST_COUNTS", limit)
        pieces = pack_pieces(tokenize_documents(docs, path, capacity=64), 64)
        assert pieces.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
        used = [(p.sequence_id, p.offset + k) for p in pieces.collect() for k in range(p.length)]
        assert len(used) == len(set(used)) and max(place for _, place in used) < 64
    assert max(map(len, packing._tokenizer(path)[2]), default=0) <= packing.REMEMBERED_LENGTH


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_stub_pages_lose_the_frame_and_copies_keep_their_text(spark, scratch, monkeypatch, broadcast):
    monkeypatch.setattr(boilerplate, "BROADCAST_LINES", broadcast)
    frame, copy = "home page menu\n", "\n".join(" ".join(words(12, i)) for i in range(8))
    rows = [(i, f"{frame}{' '.join(words(40, i))}\ncontact", "a") for i in range(30)]
    rows += [(100 + i, f"{frame}contact", "a") for i in range(6)] + [(200 + i, f"{frame}{copy}", "a") for i in range(8)]
    rows += [(300, None, "a"), (301, "", None), (302, f"{frame}contact", None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in queries.clean_site_lines(spark, scratch).collect()}
    assert {(found[100 + i].text, found[100 + i].dropped_lines) for i in range(6)} == {("", 2)}
    assert {(found[200 + i].text, found[200 + i].dropped_lines) for i in range(8)} == {(copy, 1)}
    assert found[3].text == " ".join(words(40, 3)) and found[302].text == f"{frame}contact"
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{scratch}/documents.parquet/*.parquet')")
        assert {id: r.dropped_lines for id, r in found.items()} == dict(db.execute(boilerplate.BOILERPLATE_SQL).fetchall())


def test_short_items_are_left_out_and_listed(spark):
    docs = spark.createDataFrame([(1, "Paris is a city that many people like to see in spring", None)], DOCS)
    items = spark.createDataFrame([(1, "Paris"), (2, "many people like to see"), (3, "Is a city that many people like to see?"),
                                   (4, None)], "item_id long, text string")
    assert [r.item_id for r in benchmark_overlaps(docs, items).collect()] == [3]
    assert sorted(r.item_id for r in short_items(items).collect()) == [1, 2, 4]


def test_records_have_the_fields_of_their_type():
    needed = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Payload-Digest", "WARC-Target-URI"}
    for refers_to, more in ((None, set()), (3, {"WARC-Refers-To", "WARC-Profile"})):
        record = captures._record(8, "http://a.example.org/", b"text", refers_to, "2026-01-05T10:00:00Z", "run")
        head = record.partition(b"\r\n\r\n")[0].decode().split("\r\n")
        assert head[0] == "WARC/1.1" and needed | more | {"Content-Type"} == {line.split(": ")[0] for line in head[1:]}
        assert captures.parse_record(gzip.compress(record))["id"] == 8
