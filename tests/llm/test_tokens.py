"""Tests for token counting, encoding and decoding against the reference tokenizer libraries."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from docketry.llm import bpe, queries
from docketry.llm.token_counts import VectorizedBpeMerger, count_tokens
from docketry.llm.vocabularies import load_vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    plan_of,
    generate_words,
    load_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

FRAGMENTS = (
    "' 's 've 'll s t re the a é 日本 😀 1 22 ! = ▁ <s> <unk> <| <|endoftext|>".split()
)
SPACES = [" ", "  ", "\n", "\t", "\r", "\xa0", " ", "\x1c"]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS + SPACES), st.text(max_size=3)), max_size=12
).map("".join)
LONG_RUNS = [
    " " * 5000,
    "a" * 70_001,
    "=" * 3000,
    "ab" * 999,
    "\n" * 777 + "x",
    "".join(generate_words(1, 3000)),
    "語" * 900,
]


@pytest.fixture(scope="module")
def piece_tokenizer():
    path = resolve_tokenizer_path(queries.PIECE_TOKENIZER)
    return path, SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def agree(piece_tokenizer, byte_tokenizer):
    """Return a function asserting that all three encoders match the reference tokenizers and decoding round-trips."""
    vocabulary = load_vocabulary(byte_tokenizer[0])
    piece_encoder = VectorizedBpeMerger(load_vocabulary(piece_tokenizer[0]))
    byte_encoder = VectorizedBpeMerger(vocabulary)
    codec = bpe.Codec(vocabulary)

    def assert_matches_reference(texts):
        batch = pa.array(texts, pa.string())
        expected_ids = [
            encoding.ids
            for encoding in byte_tokenizer[1].encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert piece_encoder.encode(batch).to_pylist() == piece_tokenizer[1].encode(
            texts
        )
        assert byte_encoder.encode(batch).to_pylist() == expected_ids
        assert codec.encode(batch).to_pylist() == expected_ids
        assert codec.decode(codec.encode(batch, as_bytes=True)).to_pylist() == texts

    return assert_matches_reference


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=10))
def test_encoding_matches_reference_for_arbitrary_batches(agree, texts):
    agree(texts)


def test_encoding_matches_reference_for_random_fragments_and_long_pre_tokens(agree):
    rng = random.Random(0)
    agree(
        [
            "".join(rng.choices(FRAGMENTS + SPACES, k=rng.randrange(12)))
            for _ in range(20_000)
        ]
    )
    agree(LONG_RUNS)


def test_encoding_matches_reference_for_every_vocabulary_token(agree, byte_tokenizer):
    agree(
        byte_tokenizer[1].decode_batch(
            [[token_id, token_id * 7 % 50_000] for token_id in range(50_000)]
        )
    )


def test_rejects_vocabulary_with_unsupported_pipeline_steps():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_handles_edge_case_long_and_duplicate_rows(
    spark, piece_tokenizer, byte_tokenizer
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 60_000)), "a<|endoftext|> b"]
        ),
        (None, "x"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "N_TOKENS", "token_ids", "decoded", "coded"
    )
    counts_df = count_tokens(docs_df, piece_tokenizer[0]).select(
        "doc_id", "n_tokens", "coded"
    )
    assert_same_rows(
        counts_df,
        [(i, len(piece_tokenizer[1].encode(text or "")), "clash") for i, text in rows],
    )

    path, tokenizer = byte_tokenizer
    expected = [
        (i, tuple(tokenizer.encode(text or "").ids), text or "") for i, text in rows
    ]
    for round_trip_df in (
        bpe.encode_and_decode(docs_df, path),
        bpe.decode_ids(bpe.encode_texts(docs_df, path), path),
    ):
        assert_same_rows(
            [
                (row.doc_id, tuple(row.token_ids), row.decoded)
                for row in round_trip_df.collect()
            ],
            expected,
        )


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert count_tokens(make_documents(spark, []), byte_tokenizer[0]).collect() == []
    assert (
        bpe.encode_and_decode(make_documents(spark, []), byte_tokenizer[0]).collect()
        == []
    )


def test_decoding_matches_reference_for_arbitrary_ids(spark, byte_tokenizer):
    path, tokenizer = byte_tokenizer
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(limit) for _ in range(9)]
        for limit in (256, 60_000)
        for _ in range(200)
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(id_lists), (-1, None), (-2, [64, None, -5])],
        "i INT, token_ids ARRAY<LONG>",
    )
    expected = [
        *enumerate(tokenizer.decode_batch(id_lists, skip_special_tokens=False)),
        (-1, ""),
        (-2, "a"),
    ]
    assert_same_rows(bpe.decode_ids(ids_df, path).select("i", "decoded"), expected)


def test_sample_token_counts_match_reference(spark, samples, piece_tokenizer):
    counts = {
        i: (len(text.encode()), len(piece_tokenizer[1].encode(text)))
        for i, text in load_texts(samples).items()
    }
    expected = [
        (i, n_bytes, n_tokens, n_tokens > 4096)
        for i, (n_bytes, n_tokens) in counts.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, samples), expected)


def test_sample_digests_match_reference_and_use_one_python_udf_pass(
    spark, samples, byte_tokenizer
):
    def compute_count_and_digests(text):
        ids = byte_tokenizer[1].encode(text).ids
        return len(ids), *(
            hashlib.sha256(x).hexdigest()
            for x in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )

    encoded_df = queries.encoded_documents(spark, samples)
    assert plan_of(encoded_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        encoded_df,
        [
            (i, *compute_count_and_digests(text))
            for i, text in load_texts(samples).items()
        ],
    )
