"""The stages of the corpus pipeline, one by one and as a whole, on made-up documents with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "Each morning old Tom sells 3 apples to Anna before Tom walks 12 miles home again"
PASSAGE = " ".join(f"shared{i} word" for i in range(15))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # made-up sentences in two languages teach them
    known = [(i, f"the cat {i} and the dog of number {i * 7} ran to the house", "en") for i in range(20)]
    known += [(i + 20, f"der Hund {i} und die Katze mit Nummer {i * 7} lief zum Haus", "de") for i in range(20)]
    odd = [
        (50, f"the first with {PASSAGE} and the end", "en"), (51, f"and the other one has {PASSAGE} in the middle of it", "en"),
        (52, f"He read: {QUESTION}.", "en"), (53, "the one text that comes twice and the same", "en"), (54, "the one text that comes twice and the same", None),
        (55, None, "en"), (56, "", None), (57, "12 + 30 !", None), (None, "the text without a key and with the words", "en"),
    ]
    rows = [(key, text, lang, "made up", len(text or "")) for key, text, lang in known + odd]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_drop_what_they_are_for(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns({name: F.lit("old") for name in ("score", "n_words", "share")})
    keys = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    everything = keys(docs)
    gone = {
        corpus_pipeline.keep_known_languages: {55, 56, 57},
        corpus_pipeline.drop_benchmark_leaks: {52},
    }
    for stage, missing in gone.items():
        left = stage(spark, docs, base)
        assert everything - keys(left) == missing and left.columns == docs.columns
        assert stage(spark, docs.where("false"), base).count() == 0
    left = corpus_pipeline.drop_near_copies(spark, docs, base)
    assert 53 in keys(left) and 54 not in keys(left) and left.columns == docs.columns
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, base)
    texts = {r.doc_id: r for r in cut.collect()}
    assert PASSAGE in texts[50].text and PASSAGE not in texts[51].text and texts[51].n_chars == len(texts[51].text)


def test_pipeline_encodes_what_is_left(spark, base):
    done = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    assert all(r.exact and r.n_tokens == len(r.token_ids) > 0 for r in done.values())
    assert {50, 51, 53} <= done.keys() and not {52, 54, 55, 56, 57} & done.keys()
