"""Find licence notices and identifier tags in documents and grade how free their reuse is."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notice phrases and the licence each one names.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further phrases, found in licence texts and headers.
MORE_NOTICES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license": "mpl-2",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "creative commons zero": "cc0-1",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution 4 0": "cc-by-4",
    "gnu free documentation license": "gfdl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "bsl",
    "sil open font license": "ofl",
    "open database license": "odbl",
    "python software foundation license": "psf",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}

#: What follows such a tag on its line is a licence expression.
TAGS = ("spdx-license-identifier:", "license-expression:")

#: How freely a text under the licence may be reused, from 0 to 1, by family.  An identifier
#: of no family here names no licence.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.95, "isc": 0.95, "bsd": 0.95, "apache": 0.9,
    "cc-by-sa": 0.6, "cc-by-nc": 0.1, "cc-by-nd": 0.1, "cc-by": 0.8, "mpl": 0.6, "lgpl": 0.5,
    "gpl": 0.4, "agpl": 0.3, "proprietary": 0.0,
    "0bsd": 1.0, "wtfpl": 1.0, "pddl": 1.0, "zlib": 0.95, "bsl": 0.95, "ncsa": 0.95, "psf": 0.9, "python": 0.9,
    "postgresql": 0.95, "x11": 0.95, "afl": 0.8, "artistic": 0.7, "ofl": 0.7, "epl": 0.6, "cddl": 0.6,
    "eupl": 0.5, "odbl": 0.5, "gfdl": 0.4, "busl": 0.1, "sspl": 0.1, "licenseref-": 0.2,
}
#: What an expression's unknown part leaves of the freedom.
UNKNOWN_FREEDOM = 0.2

_SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))
_TO_WORDS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}


def scan_licenses(docs: DataFrame, text_col: str = "text",
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Add a struct column ``license`` with what each whole text says about its licence.

    Fields: ``n_words``; ``spans``, the notices found as ``(first word, words, label)`` in
    order; ``expressions``, the tagged licence expressions as written; ``labels``, distinct
    and sorted; and ``freedom``, how freely the text may be reused (0 if it names no licence):
    an ``or`` takes its freest side, an ``and`` its strictest, ``with`` keeps its licence's
    grade, and separate notices all bind.  Words are runs of letters and digits, A-Z counting
    as a-z; every non-ASCII character belongs to a word.  Null texts count as empty.
    """
    phrases = {**BASE_NOTICES, **MORE_NOTICES, **(notices or {})}

    @F.pandas_udf("n_words long, spans array<struct<first:long,words:int,label:string>>, "
                  "expressions array<string>, labels array<string>, freedom double")
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder, tags = _automaton(tuple(phrases.items())), _tag_automaton()
        for texts in parts:
            yield pd.DataFrame([_scan(text or b"", finder, tags) for text in texts],
                               columns=["n_words", "spans", "expressions", "labels", "freedom"])

    return docs.withColumn("license", scan(F.col(text_col).cast("binary")))


@cache
def _automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for phrase, label in phrases:
        finder.add_word(f" {phrase} ", (len(phrase) + 1, len(phrase.split()), label))
    finder.make_automaton()
    return finder


@cache
def _tag_automaton() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for tag in TAGS:
        finder.add_word(tag, tag)
    finder.make_automaton()
    return finder


def _scan(text: bytes, finder: ahocorasick.Automaton, tags: ahocorasick.Automaton) -> tuple:
    lowered = text.lower()
    words = lowered.translate(_TO_WORDS).split()
    # Latin-1 keeps one character per byte, and all phrases are ASCII.
    line = f" {b' '.join(words).decode('latin-1')} "
    spans, at, passed = [], 0, 0
    for end, (length, count, label) in sorted(finder.iter(line), key=lambda m: m[0] - m[1][0]):
        start = end - length
        passed += line.count(" ", at, start)
        at = start
        spans.append({"first": passed, "words": count, "label": label})
    expressions = []
    if b"license" in lowered:
        source = lowered.decode("latin-1")
        for end, _ in tags.iter(source):
            stop = source.find("\n", end)
            expressions.append(source[end + 1:stop if stop >= 0 else len(source)].strip(" \t\r*/#->"))
    labels = {span["label"] for span in spans}
    grades = [freedom(label) for label in labels]
    for expression in expressions:
        found, grade = evaluate(expression)
        labels |= found
        grades += [grade] if found else []
    return len(words), spans, expressions, sorted(labels), min(grades, default=0.0)


def freedom(label: str) -> float:
    """Grade of a licence by the longest family name it starts with."""
    return max(((len(family), grade) for family, grade in FREEDOM.items() if _belongs(label, family)),
               default=(0, UNKNOWN_FREEDOM))[1]


def _belongs(label: str, family: str) -> bool:
    """Whether the label is the family's name, perhaps with a version or variant."""
    return label.startswith(family) and (family.endswith("-") or not label[len(family):][:1].isalpha())


def normal_label(identifier: str) -> str:
    """Short label of an identifier: ``apache-2.0`` and ``apache-2.0-only`` are ``apache-2``."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier)
    return re.sub(r"(-\d+)(\.\d+)*$", r"\1", label)


def evaluate(expression: str) -> tuple[set[str], float]:
    """Licences named by an and/or/with expression, and the freedom it leaves.

    Operators wait on a stack until one that binds no tighter arrives (with, and, or in
    falling order).  Reading stops where the expression does: at a word in place of an
    operator.  Words that name no known licence give no label.  Unbalanced brackets and missing
    operands are passed over.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":  # an exception adds permissions and is no licence
            values.append((left, a))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    after_value = False
    for token in _TOKEN.findall(expression.lower()):
        if token in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                apply()
            waiting.append(token)
            after_value = False
        elif token == "(":
            waiting.append(token)
            after_value = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if waiting:
                waiting.pop()
            after_value = True
        elif after_value:
            break
        else:
            label = normal_label(token.strip(".:"))
            known = any(_belongs(label, family) for family in FREEDOM)
            values.append(({label} if known else set(), freedom(label)))
            after_value = True
    while waiting:
        apply()
    return values[0] if values else (set(), 0.0)


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the counts and places of the base notices, all labels and the grade."""
    found = F.col("license")
    phrases = {label: len(phrase.split()) for phrase, label in BASE_NOTICES.items()}
    is_base = lambda span: F.coalesce(
        F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])[span["label"]] == span["words"],
        F.lit(False))
    base = F.filter(found["spans"], is_base)
    starts = F.transform(base, lambda span: span["first"])
    return scan_licenses(docs.select(id_col, text_col), text_col).select(
        id_col, found["n_words"].alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _joined(F.transform(base, lambda span: span["label"])).alias("base_labels"),
        _joined(found["labels"]).alias("labels"), found["freedom"].alias("score"),
        F.array_join(found["expressions"], "; ").alias("expressions"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
