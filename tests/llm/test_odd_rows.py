"""Every corpus operator on rows that break habits: no key, no text, repeats, very long texts, clashing names, no rows at all."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from journeylens.llm import byte_bpe, decontamination, language_id, license_scan, sharding, simhash_dedup, substring_dedup, token_counts, topk_search, toxicity

# Names that operators give to columns of their own.
CLASHING = ("lang_pred", "score", "n_tokens", "token_ids", "n_words", "n_removed", "fingerprint", "component_id", "labels", "severity", "size", "shard", "slot", "id", "node")
LONG = " ".join(f"w{i % 977}" for i in range(60_000))
ROWS = [(None, None), (None, "no key here"), (1, ""), (1, ""), (2, "the same text"), (2, "the same text"), (3, None), (4, LONG), (5, LONG), (6, "\x00   ß")]


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    return docs.withColumns({name: F.lit("old") for name in CLASHING})


def _ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _languages(docs):
    # made-up sentences teach two languages
    taught = docs.sparkSession.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
    return language_id.identify_language(docs, language_id.learn_profiles(taught))


def _severity(docs):
    rows = [(i, "plain words" if i % 2 else "you blorkhead", 1 - i % 2) for i in range(200)]  # an invented insult
    taught = docs.sparkSession.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.grade_severity(docs, toxicity.learn_severity(taught.select("doc_id", "text"), taught.select("doc_id", "toxic")))


ONE_ROW_EACH = {
    "languages": _languages,
    "token counts": lambda docs: token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "byte-level BPE": lambda docs: byte_bpe.decode_ids(byte_bpe.encode_texts(docs, _ranks()), _ranks()),
    "licences": license_scan.scan_licenses,
    "near duplicates": simhash_dedup.near_duplicates,
    "repeated passages": substring_dedup.remove_repeats,
    "severity": _severity,
    "shards": sharding.assign_shards,
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_odd_rows_each_get_a_result(odd, name):
    found = ONE_ROW_EACH[name](odd)
    keys = sorted(str(r.doc_id) for r in found.collect())
    assert keys == sorted(str(key) for key, _ in ROWS)
    assert len({c.lower() for c in found.columns}) == len(found.columns)


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_empty_tables_give_empty_results(odd, name):
    assert ONE_ROW_EACH[name](odd.where("false")).collect() == []


def test_leaks_among_odd_rows(spark, odd):
    question = "Each morning old Tom sells 3 apples to Anna before Tom walks 12 miles home again"
    items = spark.createDataFrame([(1, question), (1, question), (None, None)], "item_id long, text string")
    assert decontamination.find_leaks(odd, items).count() == 0
    assert decontamination.find_leaks(odd, items.where("false")).count() == 0
    assert decontamination.drop_leaks(odd, items).count() == len(ROWS)
    assert decontamination.drop_leaks(odd.where("false"), items).count() == 0


def test_search_without_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    one = spark.createDataFrame([(1, [1, 2])], none.schema)
    assert topk_search.top_k(none, none).count() == topk_search.top_k(one, one).count() == 0


def test_near_copies_go_by_text_where_keys_repeat(spark):
    texts = ["one text of some words", "quite another thing to say"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (2, texts[1]), (None, texts[1]), (None, "only here without a key"), (None, None)]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    want = [(1, texts[0]), (2, texts[1]), (None, "only here without a key"), (None, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_one_passage_stays_where_keys_repeat(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(key, f"{name}{key} {passage}") for key in (7, None) for name in "abcdefgh"]
    for some in (rows[:8], rows[8:], rows):
        left = substring_dedup.remove_repeats(spark.createDataFrame(some, "doc_id long, text string")).collect()
        assert sorted(r.n_removed for r in left) == [0] + [60] * (len(some) - 1)
        assert next(r.doc_id for r in left if not r.n_removed) == some[0][0]


def test_search_leaves_out_all_rows_with_the_query_id(spark):
    rows = [(0, [9, i]) for i in range(40)] + [(i, [1, i]) for i in range(1, 30)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    asked = spark.createDataFrame([(0, [1, 1])], table.schema)
    assert [r.vec_id for r in topk_search.top_k(table, asked, k=3).collect()] == [29, 28, 27]
