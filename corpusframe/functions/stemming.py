"""Vectorized stemming and counting of tokens.

Each Arrow batch is reduced to its distinct tokens first, so the stemmer runs once
per distinct token of the batch, and no token becomes a Python object of its own; a
per-process memo carries stems across batches.  There is no shuffle and no join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusframe.functions.porter import stem
from corpusframe.functions.text_rules import word_tokens

_MEMO: dict[str, str] = {}
_MEMO_LIMIT = 2_000_000
#: Stems of the tokens of a word.
_WORD_MEMO: dict[str, tuple[str, ...]] = {}
_WORD_MEMO_LIMIT = 500_000


def stem_values(tokens: pa.Array) -> pa.Array:
    """Porter stem of every token (null stays null)."""
    distinct = tokens.dictionary_encode()
    if len(_MEMO) > _MEMO_LIMIT:
        _MEMO.clear()
    stems = []
    for tok in distinct.dictionary.to_pylist():
        s = _MEMO.get(tok)
        if s is None:
            s = stem(tok)
            _MEMO[tok] = s
        stems.append(s)
    return pa.array(stems, pa.string()).take(distinct.indices)


def list_lengths(arrays: pa.Array) -> np.ndarray:
    """Number of elements of every list, 0 for null."""
    return pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def as_lists(lengths: np.ndarray, values: pa.Array, nulls: pa.Array | None = None) -> pa.ListArray:
    """Consecutive ``values`` as lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values, mask=nulls)


@F.arrow_udf(T.StringType())
def _stem_udf(tokens: pa.Array) -> pa.Array:
    return stem_values(tokens)


#: Marked so that the optimizer does not copy the stemmer into filters and run it twice.
_STEM = _stem_udf.asNondeterministic()


def stem_tokens(token: Column) -> Column:
    """Porter stem of every token in a column (null stays null)."""
    return _STEM(token)


def stems_of_texts(texts: pa.Array) -> pa.ListArray:
    """The stems of all tokens of every text, in order; null has none.

    Tokens never reach past white space, so each distinct word is tokenized and
    stemmed once, and texts are put together from the stems of their words.
    """
    words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    distinct = words.flatten().dictionary_encode()
    if len(_WORD_MEMO) > _WORD_MEMO_LIMIT:
        _WORD_MEMO.clear()
    stems, sizes = [], []
    for word in distinct.dictionary.to_pylist():
        found = _WORD_MEMO.get(word)
        if found is None:
            found = _WORD_MEMO[word] = tuple(stem(token) for token in word_tokens(word))
        stems += found
        sizes.append(len(found))
    sizes, at = np.array(sizes, np.int64), distinct.indices.to_numpy()
    counts = sizes[at]
    ends = np.append(0, np.cumsum(counts))
    places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], counts)
    lengths = np.diff(ends[np.append(0, np.cumsum(list_lengths(words)))])
    return as_lists(lengths, pa.array(stems, pa.string()).take(pa.array(places)))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _text_stems_udf(texts: pa.Array) -> pa.Array:
    return stems_of_texts(texts)


def text_stems(text: Column) -> Column:
    """``ARRAY<STRING>``: the Porter stems of a text's tokens, stripped of ASCII punctuation."""
    return _text_stems_udf(F.make_valid_utf8(text))


@F.arrow_udf(T.ArrayType(T.StructType().add("term", T.StringType()).add("tf", T.LongType())))
def _count_udf(arrays: pa.Array) -> pa.Array:
    distinct = arrays.flatten().dictionary_encode()
    terms, size = distinct.dictionary, max(1, len(distinct.dictionary))
    row = np.repeat(np.arange(len(arrays)), list_lengths(arrays))
    found, tf = np.unique(row * size + distinct.indices.to_numpy(), return_counts=True)
    pairs = pa.StructArray.from_arrays([terms.take(pa.array(found % size)), pa.array(tf, pa.int64())], ["term", "tf"])
    return as_lists(np.bincount(found // size, minlength=len(arrays)), pairs)


def count_values(terms: Column) -> Column:
    """``ARRAY<STRUCT<term, tf>>``: each distinct element of an array column, which holds no null element, with its count."""
    return _count_udf(terms)
