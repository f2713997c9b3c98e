"""Tests that every operator treats malformed UTF-8 sequences as the replacement character U+FFFD."""

import pytest

from docketry.llm import (
    bpe,
    mixing,
    near_duplicates,
    packing,
    quality,
    secret_scans,
    token_counts,
)
from docketry.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from docketry.llm.randomness import RandomnessModel, generate_labelled_samples
from docketry.llm.repeated_passages import remove_repeated_passages
from docketry.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import make_documents, generate_words
from tests.support.compare import assert_same_rows

PASSAGE = " ".join(generate_words(1, 80)).encode()

# Synthetic stray, overlong, surrogate and truncated byte sequences. The password is fake.
MALFORMED_TEXTS = [
    b"\x80\xbf " + PASSAGE + b" \xff\xfe",
    b"\xed\xa0\x80 \xc0\xaf " + PASSAGE + b" \xe2\x82",
    b"\xed\xa0\x80\xf0\x9f password=madeup-12345 \xf0 ## end",
    b"caf\xe9",
    b"caf\xe8",
    b"\xf0",
]


def _run_packing(docs, folder):
    packing.pack_documents(
        docs, folder, resolve_tokenizer_path(BYTE_TOKENIZER), row_length=64
    )
    return packing.unpack_documents(docs.sparkSession, folder).selectExpr(
        "doc_id", "hex(token_ids)"
    )


def _run_token_round_trip(docs, folder):
    encoded = bpe.encode_and_decode(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), as_bytes=True
    )
    return encoded.selectExpr("doc_id", "hex(token_ids)", "decoded")


def _run_redaction(docs, folder):
    redacted = secret_scans.redact_secrets(
        docs.filter("doc_id = 2"), RandomnessModel.fit(generate_labelled_samples(docs))
    )
    return redacted.selectExpr("hex(text)")


def _run_passage_dedup(docs, folder):
    deduplicated = remove_repeated_passages(docs)
    return deduplicated.selectExpr(
        "doc_id",
        "n_repeated_words",
        "to_json(removed_spans)",
        "if(n_removed_words > 0, text, '')",
    )


OPERATORS = {
    "quality": lambda docs, folder: quality.evaluate_quality(docs, []).drop("text"),
    "token_counts": lambda docs, folder: token_counts.count_tokens(
        docs, resolve_tokenizer_path(PIECE_TOKENIZER)
    ).drop("text"),
    "near_duplicates": lambda docs, folder: near_duplicates.find_near_duplicate_groups(
        docs
    ),
    "repeated_passages": _run_passage_dedup,
    "sampling_weights": lambda docs, folder: docs.selectExpr(
        "doc_id", mixing.PROSE_RATIO_EXPR
    ),
    "packing": _run_packing,
    "secret_scans": _run_redaction,
    "bpe": _run_token_round_trip,
}


@pytest.fixture
def corrupted(spark):
    raw = spark.createDataFrame(
        list(enumerate(MALFORMED_TEXTS)), "doc_id BIGINT, text BINARY"
    )
    return raw.selectExpr("doc_id", "CAST(text AS STRING) AS text")


@pytest.mark.parametrize("name", OPERATORS)
def test_treats_malformed_bytes_as_replacement_characters(
    spark, corrupted, tmp_path, name
):
    sanitized = make_documents(
        spark,
        [(i, text.decode(errors="replace")) for i, text in enumerate(MALFORMED_TEXTS)],
    ).drop("source")
    expected = OPERATORS[name](sanitized, str(tmp_path / "mended")).collect()
    assert_same_rows(OPERATORS[name](corrupted, str(tmp_path / "corrupted")), expected)


def test_passage_dedup_preserves_bytes_when_nothing_is_removed(corrupted):
    unchanged = (
        remove_repeated_passages(corrupted)
        .filter("n_removed_words = 0")
        .selectExpr("doc_id", "lower(hex(text))")
    )
    assert_same_rows(
        unchanged, [(i, text.hex()) for i, text in enumerate(MALFORMED_TEXTS) if i != 1]
    )
