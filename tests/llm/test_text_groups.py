"""Near-duplicates, benchmark passages, shards and samples, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corpusframe.llm.decontamination import find_benchmark_passages
from corpusframe.llm.near_dedup import near_duplicates
from corpusframe.llm.quality import resample
from corpusframe.llm.sharding import balanced_shards


def _near_copies() -> list[tuple]:
    """Invented texts: groups of copies with zero to nine changed words, and odd rows."""
    rng, rows = random.Random(5), []
    for group in range(6):
        words = [f"w{rng.randrange(900)}" for _ in range((3, 7, 40, 90, 200, 700)[group])]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(10)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(900)}"
            rows.append((len(rows), "  ".join(copy), "kept"))
    return rows + [(900, None, None), (901, "", None), (902, " \n", None), (903, "One", "a"), (904, "one", "b"), (None, "one", "c")]


def test_near_duplicates_match_all_pairs(spark):
    rows = _near_copies()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in range(len(group)):
        before = dict(group)
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    assert len(found) == len(rows)
    for row in found:
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == group.get(row["doc_id"])
        assert row["kept"] == (None if row["doc_id"] is None else row["doc_id"] == row["component_id"])
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, x string"), percent=50)


@pytest.mark.parametrize("max_windows", [500_000, 7])
def test_benchmark_passages(spark, max_windows):
    rng = random.Random(2)
    words = [f"q{i}" for i in range(40)]
    items = [(1, " ".join(words[:25])), (2, "Solo, item"), (3, None), (4, "..."), (2, " ".join(words[25:37]))]
    docs = [(1, "a " + ", ".join(words[3:17]).upper() + " b"), (2, "the solo item and solo Item"), (3, None), (4, ""),
            (5, " ".join(words[3:12])), (6, " ".join(rng.choice(words) for _ in range(5000))), (7, " ".join(words))]
    found = {r["id"]: r for r in find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        max_windows=max_windows).collect()}
    spans = {i: [(s["from"], s["to"]) for s in r["spans"]] for i, r in found.items()}
    assert spans == {1: [(1, 15)], 2: [(1, 3), (4, 6)], 3: [], 4: [], 5: [], 6: [], 7: [(0, 37)]} or spans[7] == [(0, 25), (25, 37)]
    assert found[7]["items"] == ["1", "2"] and found[1]["n_words"] == 16 and found[3]["n_words"] == 0


def test_shards_are_even_and_keep_links(spark):
    docs = [(i, i // 5) for i in range(1000)] + [(i, -1) for i in range(1000, 1500)] + [(None, None), (7, 1)]
    rows = balanced_shards(spark.createDataFrame(docs, "id long, link long"), 4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sum(sizes.values()) == len(docs) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    parted = {link for link in range(200) if len({r["shard"] for r in rows if r["link"] == link}) > 1}
    assert len(parted) <= 3


def test_sample_prefers_texts_like_the_good_ones(spark):
    docs = [(i, f"calm words number {i} in a row" if i % 2 else f"zz xx qq {i} vv kk") for i in range(400)] + [(None, None)]
    rows = resample(spark.createDataFrame(docs, "doc_id long, text string"),
                    spark.createDataFrame([(i,) for i in range(1, 200, 2)], "doc_id long"), share=0.5).collect()
    kept = [r["doc_id"] for r in rows if r["kept"]]
    assert len(rows) == 401 and len(kept) == 200
    assert sum(i is not None and i % 2 for i in kept) > 180
