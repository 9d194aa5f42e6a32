"""Find credentials in texts: by known forms, and by how badly a string compresses where a secret is named.

A random string repeats nothing around it.  Each candidate is compressed with the text beside
it and the corpus's common names as a dictionary.  Names, paths and placeholders shrink;
a string that costs as many bytes as it has letters is new, and reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms, with the part whose length counts and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

#: The kind of a span that only its novelty gives away.
NOVEL = "novel"
KINDS = (*FORMS, NOVEL)

#: Strings that may be secrets: long, and on the same line behind a word that announces one.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=~-])[A-Za-z0-9+/_.=~-]{20,}")
ANNOUNCED = re.compile(r"(key|token|secret|passw|pwd|auth|bearer|credential|private|cookie|session|signature)[^\n]*\Z",
                       re.ASCII | re.IGNORECASE)
ANNOUNCED_WITHIN = 64

#: Characters before and behind a candidate that its dictionary holds.
AROUND = 500

#: Least compressed bytes a character.
INCOMPRESSIBLE = 0.95

#: Whole names of letters, also between underscores, dots and dashes; never pieces of random strings.
NAME = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z]{5,20}(?![A-Za-z0-9+/=])")

#: Names counted in a task before it hands them on, which bounds its memory.
COUNTED = 200_000


def common_names(docs: DataFrame, size: int = 16_000, text_col: str = "text") -> bytes:
    """The names that fill most of the corpus, up to ``size`` bytes, the commonest last.

    All documents are counted; only the few names that fit are brought together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(NAME.findall(text.as_py() or ""))
                if len(seen) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys()), pa.array(seen.values())], ["name", "n"])
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["name", "n"])

    letters = F.sum("n") * F.length("name")
    rows = (docs.select(text_col).mapInArrow(count, "name string, n long").groupBy("name").agg(letters.alias("letters"))
                .orderBy(F.col("letters").desc(), "name").limit(size // 6).collect())
    return " ".join(row.name for row in reversed(rows)).encode()[-size:]


def novelty(text: str, start: int, end: int, names: bytes) -> float:
    """Compressed bytes a character of ``text[start:end]``, given the text around it and ``names``.

    Other copies of the string itself are taken out of the surroundings first.
    """
    found = text[start:end]
    around = (text[max(0, start - AROUND):start] + " " + text[end:end + AROUND]).replace(found, " ")
    known = zstandard.ZstdCompressionDict(names + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(dict_data=known, compression_params=zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=4, window_log=17, hash_log=14, chain_log=14, search_log=5,
        write_content_size=False))
    return (len(packer.compress(found.encode())) - len(packer.compress(b""))) / len(found)


def text_spans(text: str, names: bytes) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, novelty)`` of every secret in a text, by start, then in the order of ``KINDS``.

    Places count characters and the end is exclusive.  ``novelty`` is null for known forms.  A
    novel string must hold a letter and a digit, and no known form may overlap it.
    """
    found = [(m.start(), place, m.end(), None)
             for place, (form, part, least) in enumerate(FORMS.values())
             for m in form.finditer(text) if len(m[part]) >= least]
    known = sorted((start, end) for start, _, end, _ in found)
    at = 0
    reached = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reached = max(reached, known[at][1])
            at += 1
        if (reached <= m.start() and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
                and ANNOUNCED.search(text, max(0, m.start() - ANNOUNCED_WITHIN), m.start())):
            rate = novelty(text, m.start(), m.end(), names)
            if rate >= INCOMPRESSIBLE:
                found.append((m.start(), len(FORMS), m.end(), rate))
    return [(KINDS[place], start, end, rate) for start, place, end, rate in sorted(found, key=lambda span: span[:2])]


def secret_spans(text: Column, names: bytes) -> Column:
    """Secrets of each text as an array of ``kind, start, end, novelty``; null texts have none."""

    @F.arrow_udf("array<struct<kind string, start int, end int, novelty double>>")
    def spans(column: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())])
        return pa.array([[dict(zip(("kind", "start", "end", "novelty"), span)) for span in text_spans(text.as_py() or "", names)]
                         for text in column], pa.list_(kind))

    return spans(text)


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """All columns of ``docs`` with the secrets of each text in ``spans_col``, which replaces a column of that name.

    Whole texts are scanned.  Null and empty texts, and texts without secrets, get an empty array.
    """
    return docs.withColumn(spans_col, secret_spans(F.col(text_col), common_names(docs, text_col=text_col)))
