"""License notices in texts, found by MinHash bands and confirmed by their shingles.

A notice can stand anywhere in a long text, so texts are cut into overlapping
windows about as long as the notices.  The smallest shingle hashes of a window
under several hash functions form bands; a window meets a template where a band
agrees.  The number of bands follows from the similarity that the best window of
a notice is sure to have.  Each meeting is then checked exactly: the share of
the template's shingles that the text around the window holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.words import ALPHANUMERIC, mix, slices, split_words, window_hashes
from corpusframe.sources.tables import read_table

SHINGLE_WORDS = 5
#: Share of a template's shingles that a text must hold.
CONTAINED = 0.8
#: Highest chance that all bands miss a notice that holds just that share.
MISSED = 1e-4
#: Hash functions of one band; templates are so few that one is selective enough.
ROWS = 1

#: Names and wording of notices as authors put them into texts.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "Apache-text": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License",
    # The GPL headers differ in few words, so only the part around these words is asked for.
    "GPL-text": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL-text": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL-text": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "ISC-text": "distribute this software for any purpose with or without fee is hereby granted, provided that the above "
                "copyright notice and this permission notice appear in all copies",
    "All-rights-reserved": "All rights reserved",
}


def bands_needed(contained: float = CONTAINED, missed: float = MISSED, rows: int = ROWS) -> int:
    """Bands that miss a notice with the stated chance at most.

    A window of the template's length starts at every shingle, so one of them
    covers the notice; it shares ``contained`` of the template's shingles and has
    as many of its own, which bounds the similarity from below.
    """
    similarity = contained / (2 - contained)
    return ceil(log(missed) / log(1 - similarity ** rows))


def _bands(shingles: np.ndarray, length: int, count: int) -> Iterator[np.ndarray]:
    """For each band, the key of every window of ``length`` shingles."""
    for band in range(count):
        key = None
        for row in range(ROWS):
            least = mix(shingles + np.uint64((band * ROWS + row) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            covered = 1
            while covered < length:  # minima over twice the span, then over the exact length
                step = min(covered, length - covered)
                least = np.minimum(least[:-step], least[step:])
                covered += step
            key = least if key is None else mix(key) + least
        yield key


def _shingles(texts: pa.Array) -> tuple:
    """The words, their shingle hashes, and the hashes of shorter windows by length."""
    words = split_words(texts, ALPHANUMERIC)
    windows = dict(window_hashes(words, SHINGLE_WORDS))
    return words, windows.pop(SHINGLE_WORDS, words.hashes[:0]), windows


def _scan(templates: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, filed, wanted, brief = bands_needed(), defaultdict(lambda: defaultdict(set)), {}, []
        for name, text in templates.items():
            _, hashes, shorter = _shingles(pa.array([text]))
            if not len(hashes):  # one shingle, the whole word sequence
                brief.append((name, max(shorter), shorter[max(shorter)][0]))
                continue
            wanted[name] = np.unique(hashes)
            for band, keys in enumerate(_bands(hashes, len(hashes), count)):
                filed[len(hashes)][band, int(keys[0])].add(name)
        for batch in batches:
            for begin, texts in slices(batch.column(1)):
                words, hashes, shorter = _shingles(texts)
                found = [set() for _ in range(len(texts))]
                for name, length, key in brief:
                    at = np.flatnonzero(shorter.get(length, hashes[:0]) == key)
                    rows = np.searchsorted(words.first, at, side="right") - 1
                    for row in np.unique(rows[at + length <= words.first[rows + 1]]):
                        found[row].add(name)
                for length, keys_filed in filed.items():
                    if not len(hashes):
                        continue
                    # Filled up, so that a window also starts at the last shingles of the slice.
                    filled = np.append(hashes, np.zeros(length - 1, dtype=np.uint64))
                    for band, keys in enumerate(_bands(filled, length, count)):
                        known = [k for b, k in keys_filed if b == band]
                        for i in np.flatnonzero(np.isin(keys, np.array(known, dtype=np.uint64))):
                            row = int(np.searchsorted(words.first, i, side="right")) - 1
                            end = min(i + 2 * length, words.first[row + 1] - SHINGLE_WORDS + 1)
                            near = hashes[max(words.first[row], i - length):max(end, 0)]
                            for name in keys_filed[band, int(keys[i])] - found[row]:
                                if np.isin(wanted[name], near).mean() >= CONTAINED:
                                    found[row].add(name)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array(map(sorted, found), pa.list_(pa.string()))],
                    ["id", "licenses"])
    return run


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id column and ``licenses``, the sorted names of the notices in each text.

    Words are runs of ASCII letters, digits and non-ASCII characters in lower
    case, so punctuation and line breaks inside a notice do not matter.
    Templates of one to four words must occur whole.  Null and empty texts hold no notice.
    """
    if not all(len(split_words(pa.array([t]), ALPHANUMERIC).start) for t in templates.values()):
        raise ValueError("templates need words")
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(_scan(templates), f"id {chosen.dtypes[0][1]}, licenses array<string>").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in each of the ``documents``."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
