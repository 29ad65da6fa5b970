"""The corpus jobs over whole tables against plain Python versions of what they return."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F

from journeylens.llm import queries, toxicity
from journeylens.llm.textarrays import span_hashes
from tests.llm.test_text_operators import PATTERN

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def table(spark, sf0001):
    return {r.doc_id: r for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}


@pytest.fixture(scope="module")
def texts(table):
    return {i: r.text or "" for i, r in table.items()}


def lower_a_z(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def top_grams(parts, size=400):
    """The most frequent letter n-grams, equal counts by code point, a break between words being the least."""
    counts = Counter()
    for text in parts:
        lowered = "".join(c if c.isalpha() else " " for c in text.lower())
        for word in lowered.split():
            padded = f"\x01{word}\x01"
            counts.update(word)
            counts.update(padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1))
    return sorted(counts, key=lambda g: (-counts[g], [*map(ord, g), 0, 0][:3]))[:size]


def test_languages_equal_a_plain_version(spark, sf0001, table, texts):
    learned = {}
    for i, row in table.items():
        if row.lang is not None and row.text is not None and not held_out(i):
            learned.setdefault(row.lang, []).append(row.text)
    profiles = {lang: {g: n for n, g in enumerate(top_grams(parts))} for lang, parts in sorted(learned.items())}
    rows = queries.document_languages(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for row in rows:
        grams = top_grams([texts[row.doc_id]])
        apart = {lang: sum(abs(p[g] - n) if g in p else 400 for n, g in enumerate(grams)) / len(grams) for lang, p in profiles.items()} if grams else {}
        nearest = min(apart, key=apart.get, default="und")
        assert (row.lang_pred, row.score) == (nearest, pytest.approx(1 - apart[nearest] / 400 if grams else 0)), row.doc_id
        assert row.held_out == held_out(row.doc_id)
    asked = [r for r in rows if r.held_out and table[r.doc_id].lang is not None and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == table[r.doc_id].lang for r in asked]) > 0.95


def test_token_counts_and_limits(spark, sf0001, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {i: (len(t.encode()), len(library.encode(t))) for i, t in texts.items()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, sf0001).collect()}
    assert got == {i: (size, n, n > 4096) for i, (size, n) in want.items()}


def test_digests_of_token_ids(spark, sf0001, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.document_token_ids(spark, sf0001).collect()}
    ids = {i: library.encode_ordinary(t) for i, t in texts.items()}
    assert got == {i: (len(ids[i]), sha256(",".join(map(str, ids[i]))), sha256(t)) for i, t in texts.items()}


def test_places_of_license_names(spark, sf0001, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = 0
    for row in queries.document_licenses(spark, sf0001).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_a_z(texts[row.doc_id]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        labels = {label for _, label in places}
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
        found += bool(places)
    assert found > 0


def test_digests_of_what_is_left_without_repeats(spark, sf0001, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words, gone = BLANKS.findall(texts[i]), set()
        for at in range(len(words) - 19):
            window = " ".join(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), sha256(" ".join(w for n, w in enumerate(words) if n not in gone)))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.document_repeated_passages(spark, sf0001).collect()} == want


def test_fingerprints_in_hexadecimal(spark, sf0001, texts):
    want = {}
    for i, text in texts.items():
        words = BLANKS.findall(lower_a_z(text))
        runs = Counter(" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))) if words else Counter()
        hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in runs], np.uint64)
        set_bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(int).T @ np.array([*runs.values()], int)
        want[i] = f"{sum(1 << b for b in range(64) if 2 * set_bits[b] > runs.total()):016x}"
    assert {r.doc_id: r.fingerprint for r in queries.document_near_duplicates(spark, sf0001).collect()} == want


def test_shards_hold_equal_bytes(spark, sf0001, texts):
    rows = queries.document_shards(spark, sf0001).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    shards = [[r for r in rows if r.shard == s] for s in range(8)]
    assert sum(map(len, shards)) == len(texts) and all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in shards)
    loads, largest = [sum(r.size for r in shard) for shard in shards], max(r.size for r in rows)
    assert max(loads) - min(loads) <= 2 * largest + 0.04 * np.mean(loads)


def test_nearest_embeddings_equal_brute_force(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).select("vec_id", "embedding").collect()
    whole = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding is not None and None not in r.embedding}
    steps = {i: np.floor(256 * v).astype(np.int64) for i, v in whole.items() if np.isfinite(v).all()}
    want = set()
    for q in (i for i in steps if i % 50 == 0):
        order = sorted((-int(steps[q] @ v), i) for i, v in steps.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_embeddings(spark, sf0001).collect()} == want


def test_severity_follows_from_weights_and_thresholds_and_holds_for_new_texts(spark, data_root):
    # some thousand labels: a few hundred don't show the telling words of every language
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    new = F.col("doc_id") % 2 == 1
    model = toxicity.learn_severity(docs, labels.where(~new))
    weights = dict(zip(model.features.tolist(), model.weights))

    def hashed(part):
        data = np.frombuffer(part, np.uint8)
        return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])

    rows = toxicity.grade_severity(docs.where(new).select("doc_id", "text"), model).collect()
    for row in rows[:60]:
        counts = Counter()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", lower_a_z(row.text or "").encode()):
            counts.update([hashed(word), *(hashed(word[:n]) ^ n for n in toxicity.BEGINNINGS if len(word) > n)])
        total = sum(weights.get(feature, 0) * np.log1p(n) for feature, n in counts.items())
        chances = 1 / (1 + np.exp(model.thresholds - total))
        assert (row.severity, row.grade) == (pytest.approx(chances.sum(), abs=1e-9), (chances > 0.5).sum())
    known = {r.doc_id: bool(r.toxic) for r in labels.where(new).collect() if r.toxic is not None}
    asked = [(r.toxic, known[r.doc_id]) for r in rows if r.doc_id in known]
    assert len(asked) > 1000 and np.mean([a == b for a, b in asked]) > 0.95
    assert np.mean([a for a, b in asked if b]) > 0.8
