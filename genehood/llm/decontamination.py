"""Find benchmark items inside training documents, tolerating replaced words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genehood.session import materialize

#: Word positions a seed compares (1) or ignores (0).  A replaced word spoils only the seeds
#: that look at it, and the masks look at different positions.
MASKS = ("111010010111", "110110101011", "101101110011")

#: Seeds of the benchmark that are broadcast at most; with more, both sides are shuffled.
BROADCAST_SEEDS = 1_000_000

#: So many words of an item in a row are a leak however long the item is, if so many of them match.
STRETCH, STRETCH_MATCHED = 50, 40

#: 64-bit cells of the table that tells which word pairs start a benchmark seed.
CELLS = 8192


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", least_words: int = 8) -> DataFrame:
    """Documents holding at least ``coverage`` of a benchmark item's words in its order, or a long stretch of it.

    Returns ``id_col``, ``item_col``, ``n_words`` (of the item), ``matched_words``, ``first_word``
    (where the best aligned stretch would start in the document, from 0) and ``coverage``.

    Words are runs of letters and digits, lower-cased.  Seeds hash the words at a mask's
    positions; where document and item share a seed, the two are aligned there and compared
    word by word, so replaced words cost only themselves.  Alignments of one item, as an
    inserted word makes them, count together.  Items shorter than a mask are found where
    a document holds all their words in a row.  Those of fewer than ``least_words`` words also stand
    in ordinary text and are not searched; :func:`short_items` lists them.
    Null texts hold nothing; documents and items without an id are left out.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = materialize(benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("item_words")).distinct()
        .where(F.size("item_words") >= least_words))
    item_seeds = materialize(_item_seeds(items))
    known = _key_filter(item_seeds.select(F.explode("pairs").alias("key")))
    starting = lambda k: known(_pairs(k)[0]) | known(_pairs(k)[1])
    item_seeds = item_seeds.drop("pairs")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    words = docs.select("doc", _words(F.col("text")).alias("words"))
    seeds = (words.select("doc", "words", _places(starting).alias("places"))
             .select("doc", F.explode(F.arrays_zip(
                 F.flatten(F.array_repeat("places", len(MASKS))).alias("at"), _seeds().alias("seed"))).alias("s"))
             .select("doc", "s.*"))
    short = items.where(F.size("item_words").between(1, len(MASKS[0]) - 1))
    sizes = sorted(r.size for r in short.select(F.size("item_words").alias("size")).distinct().collect())
    if sizes:
        first = _key_filter(short.select(F.get("item_words", F.lit(0)).alias("key")))
        starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda k: first(F.get("words", k)))
        seeds = seeds.union(words.where(F.size("words") > 0).select("doc", "words", starts.alias("starts"))
                            .select("doc", F.explode(F.concat(*map(_runs, sizes))).alias("s")).select("doc", "s.*"))
    hits = seeds.join(item_seeds, "seed").select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"))
    aligned = materialize(hits.distinct())
    at = lambda words, k: F.get(F.col(words), k)
    matched = F.filter(F.sequence(F.lit(0), F.size("item_words") - 1),
                       lambda k: F.when(k + F.col("shift") >= 0, at("words", k + F.col("shift")) == at("item_words", k)))
    compared = (docs.join(aligned, "doc").select("doc", "item", "shift", _words(F.col("text")).alias("words"))
                .join(items, "item")
                .select("doc", "item", "shift", F.size("item_words").alias("n_words"), matched.alias("places")))
    found = compared.groupBy("doc", "item").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("places")))).alias("held"),
        F.max_by("shift", F.struct(F.size("places"), -F.col("shift"))).alias("first_word"))
    found = found.withColumn("matched_words", F.size("held"))
    share = F.col("matched_words") / F.col("n_words")
    starts = F.sequence(F.lit(0), F.size("held") - STRETCH_MATCHED)  # of so many matched places within a stretch
    near = F.exists(starts, lambda i: F.get("held", i + STRETCH_MATCHED - 1) - F.get("held", i) < STRETCH)
    stretch = F.when(F.size("held") >= STRETCH_MATCHED, near).otherwise(False)
    return found.where((share >= coverage) | stretch).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "n_words", "matched_words", "first_word",
        share.alias("coverage"))


def short_items(benchmark: DataFrame, least_words: int = 8, item_text_col: str = "text") -> DataFrame:
    """The items too short to tell a leak from ordinary text, which :func:`benchmark_overlaps` leaves out."""
    return benchmark.where(F.size(_words(F.col(item_text_col))) < least_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; those without an id stay."""
    found = benchmark_overlaps(docs, benchmark, coverage, id_col, text_col)
    return docs.join(found.select(id_col).distinct(), id_col, "left_anti")


def _split(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _words(text: Column) -> Column:
    """Hashes of the words of a text, in order."""
    return F.coalesce(F.transform(_split(text), lambda word: F.xxhash64(word)), F.array().cast("array<bigint>"))


def _pairs(k: Column) -> list[Column]:
    """Word ``k`` with the next word and with the one after; every mask compares one of these pairs."""
    return [F.get("words", k).bitwiseXOR(F.shiftright(F.get("words", k + step), step)) for step in (1, 2)]


def _key_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """Whether a number may be among the ``key`` column's.

    It looks the number up in a bit table of fixed size, which spares hashing most places; a
    larger benchmark fills the table and spares less, with the same result.
    """
    cell = lambda key: F.shiftright(key, 6).bitwiseAND(CELLS - 1)
    filled = keys.select(cell(F.col("key")).alias("cell"), F.expr("shiftleft(1L, cast(key & 63 AS int))").alias("bit"))
    table = [0] * CELLS
    for row in filled.groupBy("cell").agg(F.bit_or("bit").alias("bits")).collect():
        table[row.cell] = row.bits
    cells = F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")
    return lambda key: F.getbit(F.get(cells, cell(key).cast("int")), key.bitwiseAND(63).cast("int")) == 1


def _places(wanted: Callable[[Column], Column] | None = None) -> Column:
    """Places in ``words`` where a mask fits and, if given, ``wanted`` holds."""
    last = F.size("words") - len(MASKS[0])
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.filter(places, wanted) if wanted else places


def _seeds() -> Column:
    """Seeds of ``words`` for every mask at each of ``places``, mask after mask."""
    one_mask = lambda turn, mask: F.transform("places", lambda k: F.xxhash64(
        F.lit(turn), *[F.get("words", k + step) for step, used in enumerate(mask) if used == "1"]))
    return F.concat(*[one_mask(turn, mask) for turn, mask in enumerate(MASKS)])


def _runs(size: int) -> Column:
    """Place and seed of the runs of ``size`` words at each of ``starts``."""
    fitting = F.filter("starts", lambda k: k + size <= F.size("words"))
    return F.transform(fitting, lambda k: F.struct(
        k.alias("at"), F.xxhash64(F.slice("words", k + 1, F.lit(size))).alias("seed")))


def _item_seeds(items: DataFrame) -> DataFrame:
    """Seeds at every place of each item, with the word pairs that the place starts with.

    Items shorter than a mask have one seed, of all their words.
    """
    short = items.where(F.size("item_words").between(1, len(MASKS[0]) - 1)).select(
        "item", F.lit(0).alias("item_at"), F.array().cast("array<bigint>").alias("pairs"),
        F.xxhash64("item_words").alias("seed"))
    return short.union(items.select("item", F.col("item_words").alias("words"))
            .select("item", "words", F.explode(_places()).alias("item_at"))
            .select("item", "item_at", F.array(*_pairs(F.col("item_at"))).alias("pairs"),
                    F.array("item_at").alias("places"), "words")
            .select("item", "item_at", "pairs", F.explode(_seeds()).alias("seed")))
