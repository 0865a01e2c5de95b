"""Joins of a large fact table to a per-key lookup table.

A lookup (one row per key, such as a term's IDF) can still be joined to a
fact table in which one key holds a large share of rows: the empty term or a
frequent word appears in most documents.  A plain shuffle join sends all rows
of that key to one task.  ``salted_lookup`` spreads every key of the fact
table over ``salts`` buckets and replicates each lookup row once per bucket,
so a hot key is split ``salts`` ways at the price of ``salts`` copies of the
(much smaller) lookup table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_col: str,
    salts: int = DEFAULT_SALTS,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``keys``, spreading each key by ``spread_col``."""
    if salts <= 1:
        return facts.join(lookup, keys, how)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_col)), F.lit(salts)))
    salted_lookup_rows = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    return salted_facts.join(salted_lookup_rows, [*keys, "_salt"], how).drop("_salt")
