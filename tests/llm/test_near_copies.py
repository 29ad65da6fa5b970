"""Near copies by shared word runs, against a comparison of all texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from journeylens.llm import minhash_dedup
from journeylens.llm.queries import document_near_copies


def _components(rows, words, percent):
    sets = []
    for _, text in rows:
        parts = (text or "").lower().split()
        sets.append({tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in set(group)}
    return [(key, len(s), lowest[g]) for (key, _), s, g in zip(rows, sets, group)]


def _made_up_texts():
    """Copies with more and more changes, a phrase that a third of all texts open with, and short texts."""
    pick = random.Random(5)
    word = lambda: f"w{pick.randrange(400)}"
    rows = [None, "", " \t", "one", "One", "one two", "ONE  two", "one two three", "x" * 9000]
    base = [word() for _ in range(150)]
    for i in range(150):
        copy = list(base)
        for _ in range(i % 30):
            copy[pick.randrange(150)] = word()
        rows.append(" ".join(copy[: 150 - i % 7 * 8]))
    rows += ["the same phrase opens all of these texts " + " ".join(word() for _ in range(pick.randrange(3, 80))) for _ in range(150)]
    return rows + rows[60:70]


@pytest.mark.parametrize("words", [2, 5])
def test_components_equal_brute_force(spark, words):
    rows = list(enumerate(_made_up_texts(), start=100)) + [(None, "only here, without a key"), (None, "one"), (3, "the same key"), (3, "the same key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set", F.lit("old")).repartition(7)
    found = minhash_dedup.near_copies(docs, words=words).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _components(rows, words, 80)))


def test_blocks_of_large_groups_are_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 2000)
    rows = list(enumerate(_made_up_texts()))
    found = minhash_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _components(rows, 2, 80)))


def _retained(sets):
    sets = [np.unique(values) for values in sets]
    hashes, edges = minhash_dedup.retained(np.concatenate(sets), np.append(0, np.cumsum([len(values) for values in sets])))
    return np.split(hashes, edges[1:-1])


@pytest.mark.parametrize("size", [20, 60, 400])
def test_one_common_shingle_brings_no_texts_together(size):
    draw = np.random.default_rng(size)
    common = np.uint64(1 << 20)
    lists = _retained([np.append(draw.integers(1 << 63, size=size, dtype=np.uint64), common) for _ in range(400)])
    assert np.unique(np.concatenate(lists), return_counts=True)[1].max() <= 4


@pytest.mark.parametrize("size", [4, 30, 240, 256, 300, 320, 900])
def test_similar_texts_of_any_length_share_a_list(size):
    draw = np.random.default_rng(size)
    for _ in range(50):
        longer = draw.integers(1 << 63, size=size + size // 4, dtype=np.uint64)
        one, other = _retained([longer[:size], longer])
        assert len(np.intersect1d(one, other))


def test_no_rows(spark):
    assert minhash_dedup.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_document_of_each_group_is_kept(spark, sf0001):
    found = document_near_copies(spark, sf0001).toPandas()
    assert found["doc_id"].is_unique and found["kept"].sum() == found["component_id"].nunique() < len(found)
