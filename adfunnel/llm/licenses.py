"""License statements in whole texts: fixed phrases, and an exact set-similarity join with templates.

A template is found wherever a block of words about its length holds at least ``threshold`` of its
distinct words. Template words are ordered by how often they occur in all texts, rarest first; a
block can only reach the threshold if it holds one of the template's first few words in that
order, so only the neighbourhoods of those are compared. Nothing that qualifies is missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.text import word_list

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wordings of license statements, and their labels.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Released under the BSD License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free "
            "Software Foundation"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal"),
    ("reserved", "All rights reserved"),
]

FIELDS = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels "
          "array<string>, labels array<string>, score double, "
          "blocks array<struct<label:string,first_word:bigint,last_word:bigint,share:double>>")


def count_words(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of ``vocabulary`` (small) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(w for w in word_list(value.as_py()) if w in vocabulary)
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()),
                                          "n": pa.array(found.values(), pa.int64())})

    counted = docs.select(text).mapInArrow(count, "word binary, n bigint")
    return {bytes(word): n for word, n in counted.groupBy("word").agg(F.sum("n")).collect()}


def prefixes(templates: list[tuple[str, str]], frequency: dict[bytes, int], threshold: float
             ) -> dict[bytes, list[tuple[str, frozenset[bytes], int, int]]]:
    """For each word that some qualifying block must hold: label, words, words needed and block
    length of the templates it stands for."""
    out: dict[bytes, list[tuple[str, frozenset[bytes], int, int]]] = {}
    for label, wording in templates:
        listed = word_list(wording)
        distinct = sorted(set(listed), key=lambda w: (frequency.get(w, 0), w))
        need = math.ceil(threshold * len(distinct) - 1e-9)
        entry = (label, frozenset(distinct), need, math.ceil(len(listed) / threshold))
        for word in distinct[:len(distinct) - need + 1]:
            out.setdefault(word, []).append(entry)
    return out


def best_block(words: list[bytes], at: int, wanted: frozenset[bytes], need: int, length: int
               ) -> tuple[float, int, int] | None:
    """The block of at most ``length`` words around word ``at`` with the largest share of ``wanted``:
    that share, its first and its last word. Of equal blocks, the shortest; None if too few are near."""
    near = [(i, words[i]) for i in range(max(0, at - length + 1), min(len(words), at + length))
            if words[i] in wanted]
    if len(near) < need:
        return None
    blocks = []
    for start, _ in near:
        if start <= at < start + length:
            seen: dict[bytes, int] = {}
            for i, word in near:
                if start <= i < start + length:
                    seen.setdefault(word, i)
            blocks.append((len(seen) / len(wanted), start, max(seen.values())))
    return max(blocks, key=lambda x: (x[0], x[1] - x[2]))


def separate(blocks: set[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """``blocks`` (label, first word, last word, share) in text order, without those that overlap a better
    one of their label: one with a larger share, or else a longer or earlier one."""
    kept: list[tuple[str, int, int, float]] = []
    for block in sorted(blocks):
        if kept and kept[-1][0] == block[0] and block[1] <= kept[-1][2]:
            kept[-1] = max(kept[-1], block, key=lambda x: (x[3], x[2] - x[1], -x[1]))
        else:
            kept.append(block)
    return sorted(kept, key=lambda x: (x[1], x[2], x[0]))


def find_licenses(docs: DataFrame, text: str = "text", threshold: float = 0.9,
                  phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with the license statements of each text; columns of the added names are replaced.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places where a phrase
    stands, and the smallest and largest start (NULL if none); ``base_labels``: labels of those;
    ``labels``: these and the labels of all templates found; ``score``: 1 if a phrase stands, else
    the largest share of a template found, else 0; ``blocks``: where each template stands, with its
    ``label``, ``first_word``, ``last_word`` and the ``share`` of its words that the block holds.
    NULL is read as an empty text. Every row is judged by itself, so repeated rows give equal results,
    and time grows with a text's length; an empty table gives an empty one.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    listed = [(b" " + b" ".join(word_list(p)) + b" ", word_list(p)[0], label)
              for p, label in phrases.items()]
    vocabulary = {w for _, wording in templates for w in word_list(wording)}
    index = prefixes(templates, count_words(docs, vocabulary, text), threshold)
    telling = {*index, *(first for _, first, _ in listed)}

    def scan(value: str | None) -> dict:
        tokens = word_list(value)
        places, base, blocks = [], set(), set()
        if not telling.isdisjoint(tokens):
            joined = b" " + b" ".join(tokens) + b" "
            for phrase, _, label in listed:
                at, seen, word = joined.find(phrase), 0, 0
                while at >= 0:
                    word, seen = word + joined.count(b" ", seen, at), at
                    places.append(word)
                    base.add(label)
                    at = joined.find(phrase, at + 1)
            for at, token in enumerate(tokens):
                for label, wanted, need, length in index.get(token, ()):
                    block = best_block(tokens, at, wanted, need, length)
                    if block and block[0] * len(wanted) >= need - 1e-9:
                        blocks.add((label, *block[1:], block[0]))
        return {"n_words": len(tokens), "n_base": len(places), "first_word": min(places, default=None),
                "last_word": max(places, default=None), "base_labels": sorted(base),
                "labels": sorted(base | {x[0] for x in blocks}),
                "score": 1.0 if base else max((x[3] for x in blocks), default=0.0),
                "blocks": [dict(zip(("label", "first_word", "last_word", "share"), x)) for x in separate(blocks)]}

    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
                      ("labels", pa.list_(pa.string())), ("score", pa.float64()),
                      ("blocks", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                                     ("last_word", pa.int64()), ("share", pa.float64())])))])

    @F.arrow_udf(f"struct<{FIELDS.replace(' ', ':').replace(',:', ',')}>")
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan(x.as_py()) for x in texts], kind)

    kept = [c for c in docs.columns if c.lower() not in {f.name for f in kind}]
    return docs.withColumn("_scan", scanned(F.col(text))).select(*kept, "_scan.*")
