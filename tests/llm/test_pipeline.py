"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docketry.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# Fake credential, for testing only.
SECRET = "password=made-up-for-the-test"


def _make_corpus():
    rows = [
        (i, " ".join(generate_words(i, 80)), ("a", "b", None)[i % 3])
        for i in range(150)
    ]
    rows += [
        (i, " ".join(f"{word}###" for word in generate_words(i, 80)), "a")
        for i in range(150, 180)
    ]
    rows += [(200 + i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(300, rows[0][1].upper(), "b"), (301, f"{rows[1][1]} more", "a"), rows[2]]
    return [
        *rows,
        (302, " ".join([*generate_words(302, 80), SECRET]), None),
        (None, " ".join(generate_words(303, 30_000)), "c"),
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the input rows and each stage's output rows, keyed by stage name."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    spark.range(180).selectExpr(
        "id AS doc_id", "int(id < 150) AS quality"
    ).write.parquet(f"{data_dir}/labels.parquet")
    docs = with_conflicting_columns(
        make_documents(spark, _make_corpus()),
        "kept",
        "copies",
        "secrets",
        "node",
        "token_ids",
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()
    return results


def _ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(results):
    assert all(
        rows[0].__fields__ == results["input"][0].__fields__
        for rows in list(results.values())[:-1]
    )
    assert all(
        row.kept == row.copies == row.secrets == "clash"
        for row in results["source_mix"]
    )


def test_filters_low_quality_documents_then_deduplicates(results):
    assert _ids(results["quality_rules"]) == Counter(
        [*range(150), 2, 300, 301, 302, None]
    )
    assert _ids(results["near_duplicates"]) == Counter([*range(150), 302, None])


def test_redacts_only_the_secret(results):
    before = {row.doc_id: row.text for row in results["near_duplicates"]}
    after = {row.doc_id: row.text for row in results["secret_scans"]}
    assert after == before | {302: before[302].replace(SECRET, "password=[REDACTED]")}
    assert all(row.n_chars == len(row.text) for row in results["secret_scans"])


def test_mix_upsamples_higher_weight_sources(results):
    source_counts = Counter(row.source for row in results["source_mix"])
    assert source_counts["b"] == pytest.approx(2 * source_counts["a"], abs=3)
    assert source_counts[None] == pytest.approx(source_counts["a"], abs=2)


def test_encodes_every_mixed_row(results, byte_tokenizer):
    texts = {row.doc_id: row.text for row in results["source_mix"]}
    assert _ids(results["bpe_encoding"]) == _ids(results["source_mix"])
    for row in results["bpe_encoding"]:
        assert (
            row.decodes_to_text
            and row.token_ids == byte_tokenizer[1].encode(texts[row.doc_id]).ids
        )


@pytest.fixture
def unlabelled(spark, tmp_path):
    """Return a data directory containing an empty labels table."""
    spark.createDataFrame([], "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_long_texts_and_duplicates(
    spark, unlabelled, byte_tokenizer, name, stage
):
    edge_case_rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    long_row = (None, " ".join([*generate_words(0, 60_000), SECRET]), None)
    rows = [*edge_case_rows, long_row] * 2
    docs = with_conflicting_columns(
        make_documents(spark, rows), "n_tokens", "stays", "bitmap", "draw"
    )
    result = stage(spark, docs, unlabelled)
    if name == "bpe_encoding":
        encoded = [
            (doc_id, byte_tokenizer[1].encode(text or "").ids)
            for doc_id, text, _ in rows
        ]
        assert_same_rows(
            result, [(doc_id, None, ids, len(ids), True) for doc_id, ids in encoded]
        )
        return
    expected = {
        "quality_rules": [long_row] * 2,
        "near_duplicates": [*edge_case_rows, long_row],
        "secret_scans": [
            *edge_case_rows,
            (None, long_row[1].replace(SECRET, "password=[REDACTED]"), None),
        ]
        * 2,
        "source_mix": rows,
    }
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text", "source"), expected[name])


def test_empty_tables(spark, unlabelled):
    make_documents(spark, []).write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled).collect() == []
