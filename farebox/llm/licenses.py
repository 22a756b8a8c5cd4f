"""License scan by an exact set-similarity join.

License notices are templates, sets of words; documents are cut into overlapping blocks of
words.  The join finds every block that holds a template to its threshold or more, without
comparing all blocks with all templates:

* words are ordered by how often they stand in all documents, rarest first;
* a block must hold one of a template's first words in that order (prefix filter);
* it must have enough distinct words (length filter);
* from the first word both share, enough words must follow in both (positional filter).

Templates that must stand word for word are looked for in the blocks so found.  Licenses of one
family share most of their notice, so a template may name a phrase that its block must hold
too, such as the version, and phrases that speak for another license.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.phrases import term_counts
from farebox.llm.texts import Texts, map_texts, text_counts, words
from farebox.sources.tables import table_path


@dataclass(frozen=True)
class Template:
    """A notice and its label; a `literal` one counts only where its words follow each other.

    A block that reaches the threshold counts only if it holds the phrase `deciding`, if any,
    and neither it nor the words around it hold one of the phrases `unless`.
    """

    label: str
    text: str
    literal: bool = False
    deciding: str = ""
    unless: tuple[str, ...] = ()


THRESHOLD = 0.8
# Words before and behind a block that may still belong to its notice.
NEAR = 10

# Phrases by which a notice forbids some use or change of a work.
RESTRICTED = ("noncommercial", "non commercial", "noderivatives", "no derivatives", "noderivs", "no derivs", "sharealike", "share alike")

# Short phrases that name a license, and the customary notices of common licenses.
TEMPLATES = (
    Template("mit", "under the mit license", literal=True),
    Template("apache-2", "apache license version 2", literal=True),
    Template("cc-by-nc", "cc by nc", literal=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("gpl-3", "this work is licensed under the gnu general public license version 3", deciding="general public license version 3"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", deciding="gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", deciding="mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", deciding="attribution 4 0", unless=RESTRICTED),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
)


@dataclass
class Ordered:
    """The templates' distinct words, rarest first; a template's set lists places in that order."""

    vocabulary: np.ndarray
    place: np.ndarray
    sets: list[np.ndarray]
    sequences: list[np.ndarray]
    needed: list[int]

    @staticmethod
    def of(templates: Sequence[Template], threshold: float, docs: DataFrame, text: str) -> Ordered:
        found = words(Texts.of([t.text for t in templates]))
        vocabulary, term = np.unique(found.hash, return_inverse=True)
        place = np.empty(len(vocabulary), np.int64)
        place[np.lexsort((vocabulary, term_counts(docs, text, vocabulary)))] = np.arange(len(vocabulary))
        sequences = [place[term[found.text == i]] for i in range(len(templates))]
        sets = [np.unique(s) for s in sequences]
        return Ordered(vocabulary, place, sets, sequences, [len(s) if t.literal else math.ceil(threshold * len(s)) for s, t in zip(sets, templates, strict=True)])


def joined(block: np.ndarray, place: np.ndarray, templates: Ordered) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(template, blocks, shared words) for all pairs that reach the template's threshold.

    `block` and `place` list each block's distinct template words, sorted by both.
    """
    size = len(templates.vocabulary)
    key = block * size + place
    first = np.searchsorted(block, block)
    length = np.searchsorted(block, block, side="right") - first
    position = np.arange(len(block)) - first
    by_place = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[by_place], np.arange(size + 1))
    found = []
    for template, (own, needed) in enumerate(zip(templates.sets, templates.needed, strict=True)):
        candidates = [np.zeros(0, np.int64)]
        for i, word in enumerate(own[: len(own) - needed + 1]):
            at = by_place[cuts[word] : cuts[word + 1]]
            at = at[length[at] >= needed]
            # Blocks that hold an earlier word of the template too are kept by that word.
            candidates.append(block[at[np.minimum(len(own) - i, length[at] - position[at]) >= needed]])
        blocks = np.unique(np.concatenate(candidates))
        asked = blocks[:, None] * size + own
        at = np.minimum(np.searchsorted(key, asked), max(len(key) - 1, 0))
        shared = (key[at] == asked).sum(axis=1) if len(key) else np.zeros(len(blocks), np.int64)
        found.append((template, blocks[shared >= needed], shared[shared >= needed]))
    return found


def holds(block: np.ndarray, phrase: str) -> bool:
    """Whether the words of a phrase follow each other in a block, given by the hashes of its words."""
    wanted = words(Texts.of([phrase])).hash
    starts = len(block) - len(wanted) + 1
    return starts > 0 and bool(np.all([block[k : k + starts] == word for k, word in enumerate(wanted)], axis=0).any())


FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("places", T.ArrayType(T.LongType())),
        T.StructField("literal_labels", T.ArrayType(T.StringType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("score", T.DoubleType()),
    ]
)


def _licenses(texts: Texts, templates: Sequence[Template], ordered: Ordered) -> list:
    found, n = words(texts), len(texts)
    places: list[list[int]] = [[] for _ in range(n)]
    literal: list[set[str]] = [set() for _ in range(n)]
    labels: list[set[str]] = [set() for _ in range(n)]
    score = np.zeros(n)
    if len(found) and len(ordered.vocabulary):
        first = np.searchsorted(found.text, np.arange(n + 1))
        # A block is two strides long, so any stretch of a stride's length lies whole in one.
        stride = max(len(s) for s in ordered.sequences)
        blocks = -(-np.diff(first) // stride)
        first_block = np.r_[0, np.cumsum(blocks)]
        at = np.minimum(np.searchsorted(ordered.vocabulary, found.hash), len(ordered.vocabulary) - 1)
        known = ordered.vocabulary[at] == found.hash
        place = np.where(known, ordered.place[at], -1)
        index = np.flatnonzero(known)
        text = found.text[index]
        block = first_block[text] + (index - first[text]) // stride
        size, second = len(ordered.vocabulary), block > first_block[text]
        pairs = block * size + place[index]
        pairs = np.unique(np.r_[pairs, pairs[second] - size])
        owner = np.repeat(np.arange(n), blocks)
        start = first[owner] + (np.arange(len(owner)) - first_block[owner]) * stride
        for t, held, shared in joined(pairs // size, pairs % size, ordered):
            template, sequence = templates[t], ordered.sequences[t]
            if template.deciding or template.unless:
                meant = np.zeros(len(held), bool)
                for i, block in enumerate(held.tolist()):
                    lowest, highest = first[owner[block]], first[owner[block] + 1]
                    a, b = start[block], min(start[block] + 2 * stride, highest)
                    around = found.hash[max(a - NEAR, lowest) : min(b + NEAR, highest)]
                    meant[i] = holds(found.hash[a:b], template.deciding) and not any(holds(around, phrase) for phrase in template.unless)
                held, shared = held[meant], shared[meant]
            own = found.text[start[held]] if len(held) else held
            if template.literal and len(held):
                place_at = np.unique(start[held][:, None] + np.arange(2 * stride))
                place_at = place_at[place_at + len(sequence) <= len(found)]
                place_at = place_at[found.text[place_at] == found.text[place_at + len(sequence) - 1]]
                for k, word in enumerate(sequence):
                    place_at = place_at[place[place_at + k] == word]
                own, shared = found.text[place_at], np.full(len(place_at), len(ordered.sets[t]))
                for i, p in zip(own.tolist(), (place_at - first[own]).tolist(), strict=True):
                    places[i].append(p)
                    literal[i].add(template.label)
            for i in own.tolist():
                labels[i].add(template.label)
            np.maximum.at(score, own, shared / len(ordered.sets[t]))
    return [text_counts(found.text, n), [sorted(p) for p in places], [sorted(x) for x in literal], [sorted(x) for x in labels], score]


def find_licenses(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", templates: Sequence[Template] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """License notices in whole texts.

    Returns `document` (a struct of the columns `keep`), `n_words`, `places` (first words of
    literal phrases, from 0), `literal_labels`, `labels` and `score`, the largest share of a
    template's words found in one block.  Null and empty texts have no words and score 0.
    """
    ordered = Ordered.of(templates, threshold, docs, text)
    return map_texts(docs, text, keep, FOUND, lambda texts: _licenses(texts, templates, ordered))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in each document, with the number and range of the phrases' places."""
    found = find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select(
        "document.doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("literal_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
