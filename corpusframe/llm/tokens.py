"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

White space never lies inside a token, so a text's ids are those of its words.
Frequent words of the corpus are encoded once and compiled into a transducer
(:mod:`corpusframe.llm.lexicon`) that every task memory-maps; all other words
are merged exactly, pair by pair.  The lexicon thus decides speed, not results.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.graph import stored
from corpusframe.llm.lexicon import Lexicon, compile_lexicon
from corpusframe.llm.words import slices
from corpusframe.sources.tables import read_table

#: Frequent words to compile.
LEXICON_WORDS = 50_000
#: Encoded words and parts of words after which a task forgets; the longest word to compile.
REMEMBERED, LISTED_LENGTH = 800_000, 64
_NONE = np.int64(1) << 40
_SEPARATORS = re.compile("[\x1c-\x1f]")
VOCABULARY_FILE = "word_bpe_49k.json"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """The parts of a ``tokenizers`` file that encoding needs.

    The file must hold a byte-level BPE model that composes characters (NFC),
    unites white space, lowers case and marks word ends.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    splits = [s["type"] for s in (parts["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if steps != ["NFC", "Replace", "Lowercase"] or splits != ["Split", "ByteLevel"] or parts["decoder"]:
        raise ValueError(f"{path} is not a lower-casing byte-level vocabulary with word ends")
    model = parts["model"]
    return {
        "pattern": parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        "ids": model["vocab"], "merges": [tuple(m) for m in model["merges"]], "end": model["end_of_word_suffix"],
        "special": {t["content"]: t["id"] for t in parts["added_tokens"]},
    }


class Codec:
    """Encodes and decodes texts."""

    def __init__(self, vocabulary: dict, lexicon: Lexicon | None = None) -> None:
        ids, end = vocabulary["ids"], vocabulary["end"]
        letters = _byte_letters()
        self._inner, self._last = (np.array([ids[c + mark] for c in letters]) for mark in ("", end))
        pairs = np.array([(ids[a] << 32 | ids[b], ids[a + b]) for a, b in vocabulary["merges"]])
        rank = np.argsort(pairs[:, 0])
        self._pairs, self._ranks, self._joined = pairs[rank, 0], rank, pairs[:, 1]
        self._find_pieces = regex.compile(vocabulary["pattern"]).findall
        self._special = vocabulary["special"]
        self._split_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split
        self._tokens = {i: t for t, i in [*ids.items(), *self._special.items()]}
        self._lexicon = lexicon
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of merges of neighbours; ``_NONE`` where there is none."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at], _NONE)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of non-empty pieces, merged side by side.

        Each step joins the pair of lowest rank in every piece, all its
        occurrences from left to right, until no piece has a pair to join.
        """
        sizes = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        piece, ids, ends = np.repeat(np.arange(len(pieces)), sizes), self._inner[data], np.cumsum(sizes) - 1
        ids[ends] = self._last[data[ends]]
        ranks = np.append(self._rank(ids[:-1], ids[1:]), _NONE)
        ranks[ends] = _NONE
        done = []
        while len(ids):
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            least = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(ids))))
            if len(over := np.flatnonzero(least == _NONE)):
                done.append((piece[over], ids[over]))
                going = least != _NONE
                piece, ids, ranks, least = piece[going], ids[going], ranks[going], least[going]
                if not len(ids):
                    break
            joins = ranks == least
            follows = joins & np.append(False, joins[:-1])
            if follows.any():  # as in "aaa", where every other pair is free
                place = np.arange(len(ids))
                joins &= (place - np.maximum.accumulate(np.where(joins & ~follows, place, 0))) % 2 == 0
            ids[joins] = self._joined[ranks[joins]]
            kept = ~np.append(False, joins[:-1])
            last = np.append(piece[1:] != piece[:-1], True)
            last[:-1] |= joins[:-1] & last[1:]
            piece, ids, ranks, joins, last = piece[kept], ids[kept], ranks[kept], joins[kept], last[kept]
            changed = np.flatnonzero((joins | np.append(joins[1:], False)) & ~last)
            ranks[joins & last] = _NONE
            ranks[changed] = self._rank(ids[changed], ids[changed + 1])
        order = np.argsort(np.concatenate([d[0] for d in done]), kind="stable")
        piece = np.concatenate([d[0] for d in done])[order]
        flat = np.concatenate([d[1] for d in done])[order].astype("<u4").tobytes()
        ends = (np.searchsorted(piece, np.arange(len(pieces) + 1)) * 4).tolist()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids, as little-endian unsigned 32-bit integers, of at least these words without white space."""
        if len(self._words) + len(self._pieces) > REMEMBERED:
            self._words.clear()
            self._pieces.clear()
        unseen = {}
        for word in words - self._words.keys():
            ids = self._lexicon.get(word.encode()) if self._lexicon else None
            if ids is None:
                plain = word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")
                unseen[word] = self._find_pieces(plain.lower())
            else:
                self._words[word] = ids
        if pieces := list({p for found in unseen.values() for p in found} - self._pieces.keys()):
            self._pieces.update(zip(pieces, self._merge([p.encode() for p in pieces])))
        for word, found in unseen.items():
            self._words[word] = b"".join([self._pieces[p] for p in found])
        return self._words

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self._split_special(text) if "<|" in text else [text] for text in texts]
        parts = [[(p,) if p in self._special else _words(p) for p in row] for row in split]
        words = self.learn({w for row in parts for part in row if isinstance(part, list) for w in part})
        return [b"".join([b"".join(map(words.__getitem__, part)) if isinstance(part, list)
                          else self._special[part[0]].to_bytes(4, "little") for part in row]) for row in parts]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces."""
        return " ".join(map(self._tokens.__getitem__, memoryview(ids).cast("I")))


def _words(text: str) -> list[str]:
    # str.split also parts words at four control characters that are no white space here.
    return text.split() if not _SEPARATORS.search(text) else [w for w in regex.split(r"\s+", text) if w]


def default_vocabulary() -> str:
    """The word-end BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def frequent_words(docs: DataFrame, text_col: str = "text", count: int = LEXICON_WORDS, between: str = r"\s+") -> list[str]:
    """The most frequent words of all texts, split at a pattern, ``count`` at most.

    Words of equal frequency are taken or left together.  So the frequencies
    alone settle the cut, and only the chosen words reach the driver.
    """
    words = docs.select(F.explode(F.split(text_col, between)).alias("word")).groupBy("word").count()
    words = stored(words.filter(F.length("word").between(1, LISTED_LENGTH)), "word_counts")
    least, room = None, count
    for row in words.groupBy("count").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("count")).limit(count).collect():
        room -= row["n"]
        if room < 0:
            break
        least = row["count"]
    if least is None:
        return []
    return [r["word"] for r in words.filter(F.col("count") >= least).orderBy(F.desc("count"), "word").collect()]


def ship_lexicon(spark: SparkSession, codec: Codec, words: list[str]) -> str:
    """Compile the words and send the file to all executors; returns its name there."""
    folder = tempfile.mkdtemp(prefix="lexicon-", dir=SparkFiles.getRootDirectory())
    path = f"{folder}/{os.path.basename(folder)}.bin"
    ids = codec.learn(set(words))
    compile_lexicon([(w.encode(), ids[w]) for w in words], path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _per_text(docs: DataFrame, id_col: str, text_col: str, vocabulary_path: str, fields: dict, row) -> DataFrame:
    """One row per document: its id and the ``fields`` that ``row(codec, ids)`` gives."""
    spark = docs.sparkSession
    vocabulary = read_vocabulary(vocabulary_path)
    name = ship_lexicon(spark, Codec(vocabulary), frequent_words(docs, text_col))
    shared = spark.sparkContext.broadcast(vocabulary)  # one vocabulary file, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value, Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for begin, texts in slices(batch.column(1)):
                rows = [row(codec, ids) for ids in codec.encode(texts.to_pylist())]
                columns = [pa.array(values, fields[field][1]) for field, values in zip(fields, zip(*rows))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), *columns], ["id", *fields])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join([f"id {dict(chosen.dtypes)['id']}", *(f"{field} {kind}" for field, (kind, _) in fields.items())])
    return chosen.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: the id column and ``token_ids``, one row per input row.

    Null, empty and blank texts have no ids.  Strings of special tokens in a
    text become those tokens.  Characters that Unicode 17 added count as symbols
    or letters as the installed ``regex`` package has them.
    """
    return _per_text(docs, id_col, text_col, vocabulary_path, {"token_ids": ("array<int>", pa.list_(pa.int32()))},
                     lambda codec, ids: (memoryview(ids).cast("i").tolist(),))


def _digests(codec: Codec, ids: bytes) -> tuple[int, str, str]:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    Digests let two encoders be compared over a corpus without moving its ids.
    The vocabulary defaults to the word-end BPE file in ``$TOKENIZER_DIR``.
    """
    return _per_text(
        read_table(spark, tables_dir, "documents"), "doc_id", "text", vocabulary_path or default_vocabulary(),
        {"n_tokens": ("long", pa.int64()), "ids_sha256": ("string", pa.string()), "decoded_sha256": ("string", pa.string())},
        _digests)
