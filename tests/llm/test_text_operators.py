"""Corpus operators against the tokenizer libraries and brute-force versions, odd rows included."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash

from journeylens.llm import byte_bpe, decontamination, language_id, license_scan, sharding, simhash_dedup, substring_dedup, token_counts, topk_search, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PASSAGE = " ".join(f"word{i}" for i in range(25))
TEXTS = [
    None, "", "   ", "don't  stop\n\n now 'reading", "漢字 é ß 😀 ▁ \x00 <s>", "a" * 3000, "the " * 700,
    f"First {PASSAGE} end", f"{PASSAGE} Second", f"{PASSAGE} Second", "x y", "x  Y",
]


@pytest.fixture(scope="module")
def docs(spark):
    # "n_tokens" clashes with a column that operators add
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    rows = token_counts.count_tokens(docs, _file("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(docs.limit(0), _file("piece_bpe_32k.model")).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(docs):
    path = _file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_every_code_point_is_split_as_in_the_library(spark):
    path = _file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}a1{c}1 {c}" for c in points[i : i + 4096]) for i in range(0, len(points), 4096)]
    # most planes hold no characters; one text stands for each of those
    texts = texts[:64] + texts[64::16]
    rows = byte_bpe.encode_texts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(8), path).collect()
    assert len(rows) == len(texts) and all(r.token_ids == library.encode_ordinary(r.text) for r in rows)


def test_repeats_equal_brute_force(docs):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    rows = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.text or "").split() for r in rows} == want
    assert all(r.n_words - r.n_removed == len(want[r.doc_id]) for r in rows)


def test_near_duplicates_equal_brute_force(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "A b", "a  B"] + [" ".join(words[:i] + ["other"] * (i % 3) + words[i:]) for i in range(40)]
    prints = []
    for text in texts:
        parts = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 3]), 42) for i in range(max(1, len(parts) - 2))] if parts else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    rows = simhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}


def test_languages_are_told_apart_and_blank_texts_are_not(spark):
    # made-up sentences in two languages
    rows = [(i, t, lang) for i in range(20) for t, lang in ((f"the cat and the dog {i}", "en"), (f"der Hund und die Katze {i}", "de"))]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dog"), (2, "und der Hund"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify_language(asked, profiles).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_changed_questions_are_found_if_their_slots_correspond(spark):
    item = "Each morning old Tom sells 3 apples to Anna before Tom walks 12 miles home again"
    fits = item.replace("Tom", "Bob").replace("3", "8")
    mixed = item.replace("Tom", "Bob", 1)
    docs = spark.createDataFrame([(1, f"Well. {item}."), (2, fits), (3, mixed), (4, "Nothing here"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r.changed for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {1: False, 2: True}


def test_long_quotes_and_short_items_are_found(spark):
    # made-up items: one of 250 words with a row of figures in it, and a short one
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(250)]
    words[110], words[115], words[130] = "Tom", "7", "Tom"
    words[200:220] = [str(i) for i in range(100, 120)]
    quote, other = " ".join(words[100:125]), " ".join(str(i) for i in range(500, 520))
    texts = [
        f"so it said {quote} and no more", f"so {quote.replace('7', '9')} and", " ".join(words[20:30]), " ".join(words).replace("Tom", "Bob", 1),
        "Asked for the capital of France, he left", "the capital of Spain", other, "of France the capital",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "Capital of France?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1): False, (1, 1): True, (3, 1): True, (4, 2): False}


def test_rows_of_figures_are_no_leak(spark):
    # made-up questions and tables
    pick = np.random.default_rng(2)
    median = "What is the median of 3, 7, 8, 12, 15, 21, 30, 44, 51 and 60?"
    table = " ".join(f"{month} {' '.join(str(n) for n in pick.integers(1, 99, 12))}" for month in ("January", "February", "March"))
    figures = " ".join(str(n) for n in range(40, 60))
    texts = [
        f"Rainfall in mm. {table}", " ".join(str(n) for n in pick.integers(1, 99, 3000)), "So: what is the median of 4, 9, 10, 13, 20, 22, 31, 40, 52 and 61? Tell me",
        f"He asked: {median}", f"These are {figures} in order", "Yes, it rained all day on the hills", "yes!", "17",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, median), (2, figures), (3, "Yes"), (4, "42")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.changed, r.mentioned) for r in decontamination.find_leaks(docs, items).collect()}
    whole = {pair for pair, (_, mentioned) in found.items() if not mentioned}
    assert whole == {(2, 1), (3, 1), (4, 2), (6, 3)} and found[2, 1][0] and not found[3, 1][0]
    assert {d for d, i in found if i == 3} == {5, 6}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items).collect()) == [0, 1, 5, 7]


def test_licenses(spark):
    texts = [None, "!MIT license, the mit-License", "GNU General Public License", "licence", "Permission is hereby granted, free of charge, to all"]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in rows}
    assert got == {0: (0, 0, None, None, ""), 1: (5, 2, 0, 3, "mit"), 2: (4, 1, 1, 1, "gpl"), 3: (1, 0, None, None, ""), 4: (9, 0, None, None, "mit")}


def test_rare_words_outside_a_notice_are_neither_shuffled_nor_sorted(spark):
    # made-up texts: many words that stand in key phrases, but no notice
    docs = spark.createDataFrame([(i, "license public mit software free charge " * 50) for i in range(20)], "doc_id long, text string")
    found = license_scan.scan_licenses(docs)
    assert {(r.n_words, r.labels) for r in found.collect()} == {(300, "")}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_short_creative_commons_notices(spark):
    # made-up notices
    texts = ["Notes. Licensed under CC BY-NC 4.0.", "Released under the CC BY license", "(CC-BY-SA)", "cc by-nd", "Photo: CC BY 2.5", "Send me a cc by mail"]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score, r.n_base, r.base_labels) for r in rows} == {i: ("cc", 1.0, 0, "") if i < 5 else ("", 0.0, 0, "") for i in range(6)}


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "same text" if i % 3 == 0 else "x" * (i % 50)) for i in range(3000)] + [(None, None)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == len(rows) and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in out.groupby("shard")["slot"])


def test_top_k_equals_brute_force(spark):
    values = np.random.default_rng(1).integers(-5, 6, (300, 8))
    values[200:] = values[0]  # ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(999, None)], "id long, vector array<long>")
    want = set()
    for q in range(0, 300, 50):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-int(values[q] @ values[i]), i))[:5]
        want |= {(q, rank + 1, i, int(values[q] @ values[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in topk_search.top_k(table, table.where("id % 50 = 0 and id < 300")).collect()} == want


def test_search_stops_before_all_candidates_are_scored(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet")).select("vec_id", "embedding").sort("vec_id").toPandas()
    vectors, ids = np.floor(np.stack(table["embedding"]).astype(float) * 256), table["vec_id"].to_numpy()
    asked = ids % 50 == 0
    left = topk_search.able_to_qualify(vectors[asked], ids[asked], vectors, ids, 5)
    assert len(left) == asked.sum() and max(map(len, left)) < len(ids) and np.mean([len(some) for some in left]) < len(ids) / 4


def test_toxic_texts_get_higher_severity(spark):
    # invented insults mark the texts labelled toxic
    rows = [(i, f"plain text number {i} " + "you blorkhead " * (i % 4 if i % 2 else 0), int(bool(i % 2))) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_severity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "a plain text"), (2, "blorkhead " * 3), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.grade_severity(asked, model).collect()}
    assert got[2].toxic and not (got[1].toxic or got[3].toxic or got[4].toxic)
    assert got[2].severity > got[1].severity


@pytest.mark.parametrize("crowd", [1 << 14, 3])
def test_repeats_of_all_lengths_equal_brute_force(spark, crowd):
    """Passages in very many texts, with other words around them, loops and repeated rows; ``crowd`` 3 lengthens most prefixes."""
    draw = random.Random(5)
    shared = [[f"p{n}w{i}" for i in range(19 + n)] for n in range(12)]
    texts = []
    for n in range(150):
        words = [draw.choice("abcdefgh") for _ in range(draw.randrange(30))]
        words += shared[n % 12][: draw.randrange(18, 32)] + [str(draw.random()) for _ in range(n % 5)] + shared[-1]
        texts.append(" ".join(words))
    texts += ["x " * 70, "x y " * 40, texts[3], texts[3]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in substring_dedup.remove_repeats(docs, crowd=crowd).collect()} == want
