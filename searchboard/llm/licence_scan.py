"""Finding licence notices: a trained paragraph classifier, confirmed by templates.

Paragraphs are lines of text, read in overlapping windows of ``2 * STRETCH``
words, so that a notice counts as much inside a long line as on its own. A
softmax regression on hashed word unigrams and bigrams gives each window a
probability for every licence family and for ``unknown``. It is trained on
variants of the templates below, alone and between ordinary words, against
ordinary windows: a few made-up sentences that use the same words, and pieces
of a bounded sample of the corpus. A temperature fitted on held-back examples
calibrates the probabilities.

Where a family beats ``unknown``, the words there are compared with its
templates. A notice is reported where at least ``LEAST_LIKENESS`` of a
template's word pairs stand together, and as large a part of those that no other
family uses: the LGPL's opening isn't taken for the GPL's. A line can hold
several notices, of one family or of several; each is reported once.

Texts are read whole, in tasks without any shuffle. Null, blank and one-word
paragraphs never match; repeated rows and paragraphs are reported each time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchboard.llm.text_blocks import blocks, mixed

FEATURE_BITS = 18
STRETCH = 20
SAMPLE_DOCUMENTS = 200
SAMPLE_PIECES = 3_000
PIECE_CHARACTERS = 240
VARIANTS = 24
LEAST_LIKENESS = 0.5
LEAST_PAIRS = 2
UNKNOWN = "unknown"

#: Usual short notices and opening sentences of common licences.
TEMPLATES = {
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Released under the GNU AGPL version 3 or later.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "This software is distributed under the 3-clause BSD license.",
    ),
    "CC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU GPL version 2 or later.",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Released under the GNU LGPL version 2.1 or later.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "reserved": (
        "All rights reserved.",
        "Copyright 2020 by the authors. All rights reserved.",
    ),
}
#: Made up for training: sentences that share words with the notices and state no licence.
ORDINARY = (
    "He lost his driving license last year.", "The general public was not allowed into the building.",
    "This work is under way and will be released in spring.", "The new version was released under a different name.",
    "Permission to build was granted by the city.", "Students of MIT visited the project in May.",
    "The restaurant has no license to sell wine.", "A free copy of the program is available at the door.",
    "The terms of the contract are subject to change.", "Apache helicopters were seen over the source of the river.",
    "Software license costs rose in the second year.", "The film was released in public squares.",
)


#: A word, as the tasks below cut them from bytes: everything in ASCII but letters, digits and ``_`` separates.
WORD = re.compile(r"[0-9A-Za-z_\x80-\U0010FFFF]+")


def _features(words: np.ndarray, paragraph: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and group of each word and of each pair of words in a row within a paragraph."""
    same = paragraph[1:] == paragraph[:-1]
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[same]
    place = np.concatenate((words, pairs)) >> np.uint64(64 - FEATURE_BITS)
    return place.astype(np.int64), np.concatenate((group, group[1:][same]))


def _text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    block_words, block_rows, start = [], [], 0
    for block in blocks(iter([pa.record_batch([pa.array([" ".join(WORD.findall(t)) for t in texts], pa.string())], ["text"])])):
        words, row = block.words()
        block_words.append(words)
        block_rows.append(row + start)
        start += len(block.offsets) - 1
    row = np.concatenate(block_rows)
    return _features(np.concatenate(block_words), row, row)


def _stretches(paragraph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word's stretch of up to ``STRETCH`` words, and the paragraph of each stretch."""
    new = (np.arange(len(paragraph)) - np.searchsorted(paragraph, paragraph)) % STRETCH == 0
    return np.cumsum(new) - 1, paragraph[new]


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    """Neighbouring words in lower case; numbers are left out, as versions and years vary."""
    words = [w.lower() for w in words if not w.isdigit()]
    return list(zip(words, words[1:]))


def _template_pairs() -> dict[str, list[tuple[set, set]]]:
    """For each family's templates: all word pairs, and those that occur in no other family's."""
    pairs = {f: [set(_pairs(WORD.findall(t))) for t in ts] for f, ts in TEMPLATES.items()}
    others = {f: set().union(*(t for g, ts in pairs.items() if g != f for t in ts)) for f in pairs}
    return {f: [(t, t - others[f]) for t in ts] for f, ts in pairs.items()}


def notices(text: str, templates: list[tuple[set, set]]) -> list[tuple[int, int, float]]:
    """(start, end, likeness) of the places in ``text`` that state a family's notice; they don't overlap."""
    words = [m for m in WORD.finditer(text) if not m[0].isdigit()]
    pairs = _pairs([m[0] for m in words])
    matches = []
    for template, own in templates:
        found = np.array([p in template for p in pairs], bool)
        named = np.array([p in own for p in pairs], bool)
        for first in np.flatnonzero(found):
            here = slice(first, first + len(template))
            n = int(np.count_nonzero(found[here]))
            if n >= max(LEAST_PAIRS, LEAST_LIKENESS * len(template)) and np.count_nonzero(named[here]) >= LEAST_LIKENESS * len(own):
                last = int(first + np.flatnonzero(found[here])[-1]) + 1
                matches.append((-n, int(first), last, min(1.0, n / len(template))))
    taken, kept = np.zeros(len(words), bool), []
    for _, first, last, likeness in sorted(matches):
        if not taken[first : last + 1].any():
            taken[first : last + 1] = True
            # A version or year and the full stop after the last word belong to the notice.
            kept.append((words[first].start(), words[last + 1].start() if last + 1 < len(words) else len(text), likeness))
    return sorted(kept)


@dataclass
class Model:
    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def chances(self, place: np.ndarray, stretch: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """Probability of each family for every stretch, read together with the next where ``joined``."""
        n = len(joined)
        sums = np.stack([np.bincount(stretch, weights=w, minlength=n) for w in (None, *(w[place] for w in self.weights))], axis=1)
        sums[:-1] += np.where(joined[:-1, None], sums[1:], 0)
        values = (sums[:, 1:] / np.sqrt(np.maximum(sums[:, :1], 1)) + self.bias) / self.temperature
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)


def trained(documents: DataFrame, steps: int = 300) -> Model:
    """Fit on template variants and on up to ``SAMPLE_PIECES`` pieces of the corpus that match no template."""
    texts = documents.where("text IS NOT NULL").select("doc_id", F.xxhash64("doc_id").alias("place"))
    ids = texts.orderBy("place", "doc_id").limit(SAMPLE_DOCUMENTS).select("doc_id")
    lines = documents.join(F.broadcast(ids), "doc_id", "left_semi").select(F.explode(F.split("text", "\n")).alias("line"))
    start = F.pmod(F.xxhash64("line"), F.greatest(F.length("line") - PIECE_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    pieces = lines.select(F.substring("line", start, F.lit(PIECE_CHARACTERS)).alias("piece"))
    known = _template_pairs()
    corpus = [r["piece"] for r in pieces.orderBy(F.xxhash64("piece"), "piece").limit(SAMPLE_PIECES).collect()]
    corpus = [t for t in corpus if not any(notices(t, ts) for ts in known.values())]
    families = [UNKNOWN, *TEMPLATES]
    chance = np.random.default_rng(7)
    examples = [(t, 0) for t in (*ORDINARY * VARIANTS, *corpus)]
    around = [WORD.findall(t) for t in (*ORDINARY, *corpus)]
    for family, templates in enumerate(TEMPLATES.values(), 1):
        for template in templates:
            for variant in range(VARIANTS):
                words = [w for w in template.split() if chance.random() > 0.1] or [template]
                if variant % 2:
                    before, after = (around[int(chance.integers(len(around)))][: int(chance.integers(STRETCH))] for _ in range(2))
                    words = [*before, *words, *after]
                examples.append((" ".join(words), family))
    held_back = chance.random(len(examples)) < 0.2
    names = np.array([y for _, y in examples])
    place, row = _text_features([t for t, _ in examples])
    used, column = np.unique(place, return_inverse=True)
    share = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(examples)), 1))[row]
    target = np.eye(len(families))[names]
    balance = np.where(held_back, 0, 1 / np.bincount(names)[names])[:, None]
    weights, bias = np.zeros((len(used), len(families))), np.zeros(len(families))

    def values() -> np.ndarray:
        return np.stack([np.bincount(row, weights=w[column] * share, minlength=len(examples)) for w in weights.T], axis=1) + bias

    def softmax(v: np.ndarray) -> np.ndarray:
        v = np.exp(v - v.max(axis=1, keepdims=True))
        return v / v.sum(axis=1, keepdims=True)

    for _ in range(steps):
        wrong = balance * (softmax(values()) - target)
        weights -= 2 * (np.stack([np.bincount(column, weights=w[row] * share, minlength=len(used)) for w in wrong.T], axis=1) + 1e-4 * weights)
        bias -= 0.5 * wrong.sum(axis=0)
    last = values()[held_back]
    temperatures = np.geomspace(0.1, 10, 41)
    losses = [-np.log(softmax(last / t)[np.arange(len(last)), names[held_back]] + 1e-12).mean() for t in temperatures]
    full = np.zeros((len(families), 1 << FEATURE_BITS), np.float32)
    full[:, used] = weights.T
    return Model(families, full, bias, float(temperatures[int(np.argmin(losses))]))


def scanned(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, paragraph, family, probability, likeness, notice, position) for each licence notice.

    Paragraphs count from 0; ``position`` is the notice's first character in its paragraph, from 0.
    """
    templates = _template_pairs()
    blanks = np.arange(256, dtype=np.uint8)
    blanks[[c for c in range(128) if not (chr(c).isalnum() or chr(c) in "_\n")]] = 0x20

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            original, block.data = block.data, blanks[block.data]
            starts = np.union1d(block.offsets[:-1], np.flatnonzero(original == 0x0A) + 1)
            rows, block.offsets = block.offsets, np.append(starts[starts < len(original)], len(original))
            words, paragraph = block.words()
            stretch, line = _stretches(paragraph)
            chances = model.chances(*_features(words, paragraph, stretch), np.append(line[1:] == line[:-1], False)[: len(line)])
            found, row_read, lines = [], -1, []
            for p in np.unique(line[(chances[:, 1:] > chances[:, :1]).any(axis=1)]):
                row = int(np.searchsorted(rows, block.offsets[p], side="right")) - 1
                if row != row_read:
                    row_read, lines = row, block.rows.column(1)[row].as_py().split("\n")
                    first_line = int(np.searchsorted(block.offsets, rows[row]))
                number = int(p) - first_line
                places = [m.start() for m in WORD.finditer(lines[number])][::STRETCH] + [len(lines[number])]
                at = int(np.searchsorted(line, p))
                here = chances[at : at + len(places) - 1]
                for family, name in enumerate(model.families[1:], 1):
                    likely = np.flatnonzero(here[:, family] > here[:, 0])
                    for near in np.split(likely, np.flatnonzero(np.diff(likely) > 2) + 1) if len(likely) else ():
                        a, b = places[near[0]], places[min(near[-1] + 2, len(places) - 1)]
                        for start, end, likeness in notices(lines[number][a:b], templates[name]):
                            found.append((row, number, name, float(here[near, family].max()), likeness, lines[number][a + start : a + end].strip(), a + start))
            columns = list(zip(*found)) or [[]] * 7
            ids = block.rows.column(0).take(pa.array(columns[0], pa.int64()))
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string(), pa.int64())
            names = ["doc_id", "paragraph", "family", "probability", "likeness", "notice", "position"]
            yield pa.record_batch([ids, *(pa.array(c, t) for c, t in zip(columns[1:], kinds))], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, paragraph long, family string, probability double, likeness double, notice string, position long")
