"""Credentials in texts: fixed patterns, and values that would be hard to guess.

Some secrets have a known form.  Others are just strings after words like
``pwd:`` or ``auth =``, where placeholders such as ``changeme1234`` stand too.
There, the cheapest way to guess the value decides: dynamic programming splits
it into words of the corpus, dates, repeats, keyboard walks and spans that only
brute force finds, and the value counts as a secret if even that way is long.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusframe.llm.tokens import frequent_words
from corpusframe.llm.words import slices
from corpusframe.sources.tables import read_table

#: Words a guesser would try, most frequent first.
GUESSED_WORDS = 20_000
#: A value is a secret if guessing it takes 10 to this power attempts.
GUESS_COST = 10.0
LONGEST_PART = 24

_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Aligned settings have long gaps; giving nothing back keeps the search linear.
_GAP = r"\s{0,3}+[ \t]*+"
_CONTEXT = rf"""(?:passw(?:or)?d|passphrase|pass|pwd|secret|token|auth|credentials?|key)["']?{_GAP}[:=]{_GAP}["']?([^\s"'<>]{{6,}})"""
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
KINDS = ("assign", "access", "hex", "guess")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive); the secret itself begins at ``value``."""

    kind: str
    start: int
    end: int
    value: int


def _neighbour_keys() -> frozenset[str]:
    pairs = {a + b for row in _KEY_ROWS for a, b in zip(row, row[1:])}
    pairs |= {a + b for upper, lower in zip(_KEY_ROWS, _KEY_ROWS[1:]) for a, b in zip(upper, lower)}
    return frozenset(pairs | {p[::-1] for p in pairs})


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Logarithm to base 10 of the attempts of the cheapest way to guess ``value``.

    ``ranks`` gives the place of known words, from 1.  Every part also costs the
    choice of its kind.
    """
    low, neighbours, choice = value.lower(), _neighbour_keys(), log10(5)
    best = [0.0] * (len(value) + 1)
    for end in range(1, len(value) + 1):
        c = value[end - 1]
        letters = 10 if c.isdigit() else 26 if c.isalpha() else 33
        best[end] = best[end - 1] + log10(letters)
        walk = repeat = True
        for start in range(end - 2, max(-1, end - 1 - LONGEST_PART), -1):
            part = low[start:end]
            walk = walk and part[:2] in neighbours
            repeat = repeat and part[0] == part[1]
            costs = []
            if part in ranks:
                costs.append(log10(ranks[part] + 1) + (part != value[start:end]))
            if len(part) in (4, 6, 8) and part.isdecimal() and part.isascii() and _is_date(part):
                costs.append(log10(366 * 130))
            if len(part) > 2 and repeat:
                costs.append(log10(95 * len(part)))
            if len(part) > 2 and walk:
                costs.append(log10(40 * len(part)) + len(part) / 4)
            if costs:
                best[end] = min(best[end], best[start] + min(costs) + choice)
    return best[-1]


def _is_date(digits: str) -> bool:
    """Whether digits can be a year, or a day, month and year in some order."""
    if len(digits) == 4:
        return "1900" <= digits <= "2029"
    year = len(digits) - 4
    orders = ((digits[year:year + 2], digits[year + 2:]), (digits[:2], digits[2:4]), (digits[2:4], digits[:2]))
    return any("01" <= month <= "12" and "01" <= day <= "31" for month, day in orders)


class SecretFinder:
    """Finds the spans of one text after another."""

    def __init__(self, words: list[str]) -> None:
        self._ranks = {w: i for i, w in enumerate(words, 1)}
        flags = re.ASCII | re.IGNORECASE
        self._assigned, self._context = re.compile(_ASSIGNED, flags), re.compile(_CONTEXT, flags)
        # Runs that are long enough; a shorter run holds no match.
        self._access, self._hex = re.compile("AKIA[A-Z0-9]{14,}"), re.compile("[0-9a-f]{16,}")

    def find(self, text: str) -> list[Span]:
        """All spans by start, then in the order of ``KINDS``."""
        found = [Span("access", *m.span(), m.start()) for m in self._access.finditer(text)]
        found += [Span("hex", *m.span(), m.start()) for m in self._hex.finditer(text)]
        if ":" in text or "=" in text:
            found += [Span("assign", *m.span(), m.start(2)) for m in self._assigned.finditer(text) if len(m[2]) >= 12]
            known = sorted((s.start, s.end) for s in found)
            for m in self._context.finditer(text):
                a, b = m.span(1)
                if not any(x < b and a < y for x, y in known) and guess_cost(m[1], self._ranks) >= GUESS_COST:
                    found.append(Span("guess", a, b, a))
        return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _per_text(docs: DataFrame, text_col: str, keep: list[str], fields: dict, row) -> DataFrame:
    """The ``keep`` columns and the ``fields`` that ``row(text, spans)`` gives, for every row."""
    # Bounded: GUESSED_WORDS words of at most 64 characters.
    words = docs.sparkSession.sparkContext.broadcast(
        frequent_words(docs.select(F.lower(text_col).alias("text")), "text", GUESSED_WORDS, r"[^\p{L}]+"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(words.value)
        for batch in batches:
            for begin, texts in slices(batch.column(0)):
                rows = [row(text, finder.find(text or "")) for text in batch.column(0).slice(begin, len(texts)).to_pylist()]
                columns = [pa.array(values, fields[f][1]) for f, values in zip(fields, zip(*rows))]
                kept = [c.slice(begin, len(texts)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*columns, *kept], [*fields, *(f"kept{i}" for i in range(len(kept)))])

    chosen = docs.select(F.col(text_col).alias("text"), *(F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(keep)))
    schema = ", ".join([*(f"{f} {kind}" for f, (kind, _) in fields.items()), *(f"{n} {t}" for n, t in chosen.dtypes[1:])])
    return chosen.mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mark``.

    Null and empty texts stay as they are, and so do the words that introduce a secret.
    """
    def row(text: str | None, spans: list[Span]) -> tuple[str | None]:
        if not spans:
            return (text,)
        out, at = [], 0
        for value, end in sorted((s.value, s.end) for s in spans):
            if value >= at:
                out += [text[at:value], mark]
            at = max(at, end)
        return ("".join(out) + text[at:],)

    others = [c for c in docs.columns if c != text_col]
    redacted = _per_text(docs, text_col, others, {"redacted": ("string", pa.string())}, row)
    names = {text_col: "redacted"} | {c: f"kept{i}" for i, c in enumerate(others)}
    return redacted.select(*(F.col(names[c]).alias(c) for c in docs.columns))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _summary(text: str | None, spans: list[Span]) -> tuple:
    base = [s for s in spans if s.kind != "guess"]
    counts = (sum(s.kind == kind for s in base) for kind in KINDS[:3])
    return (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each of the ``documents`` holds secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the fixed patterns, and
    ``base_sha256`` digests their spans.  ``spans`` lists these and the values
    found by guess cost, as ``kind:start:end`` in code points.
    """
    fields = {f"n_{k}": ("long", pa.int64()) for k in KINDS[:3]}
    fields |= {"base_sha256": ("string", pa.string()), "spans": ("string", pa.string())}
    found = _per_text(read_table(spark, tables_dir, "documents"), "text", ["doc_id"], fields, _summary)
    return found.select(F.col("kept0").alias("doc_id"), *fields)
