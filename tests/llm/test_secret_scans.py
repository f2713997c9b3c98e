"""Tests for secret detection against a Python regex reference, and for the randomness model on unseen strings."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest
from pyspark import sql

from docketry.llm import queries
from docketry.llm.randomness import RandomnessModel, generate_labelled_samples
from docketry.llm.secret_scans import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    plan_of,
    load_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

# Each entry is (kind, regex, capture group holding the secret, minimum secret length).
PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

# All credentials in this file are made up for the tests.
HEX_TOKEN = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE00000"
HIGH_ENTROPY_TOKEN = "q7Zp0XvK3mWj9RfYb2Lc"


def _expected_base_spans(text, whole_matches=False):
    spans = [
        (
            match.start(0 if whole_matches else group),
            pattern_index,
            kind,
            match.end(group),
        )
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


@pytest.fixture(scope="module")
def model(spark, samples):
    return RandomnessModel.fit(
        generate_labelled_samples(queries.read_table(spark, samples, "documents"))
    )


def test_base_spans_match_reference_for_edge_case_long_and_duplicate_rows(spark, model):
    rng = random.Random(0)
    parts = "ToKen secret api_key apikey paſſword = : ' \" short 😀 é AKIA".split()
    parts += [" ", "\n", HEX_TOKEN, HEX_TOKEN[1:], FAKE_ACCESS_KEY]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(1500)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "token=secret: abcdefghij",
                f"é {HEX_TOKEN} " * 30_000,
                *texts,
            ]
        ),
        (None, HEX_TOKEN),
        (0, None),
    ]
    scanned_rows = find_secrets(
        with_conflicting_columns(
            make_documents(spark, rows), "secrets", "lengths", "span"
        ),
        model,
    ).collect()
    regex_spans = [
        (row.doc_id, tuple(tuple(x) for x in row.secrets if x.kind != "random"))
        for row in scanned_rows
    ]
    assert_same_rows(
        regex_spans, [(doc_id, _expected_base_spans(text)) for doc_id, text in rows]
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789abcdef",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in range(20, 31)
        for _ in range(20)
    ]
    modules = (sql.functions, sql.DataFrame, sql.types, pytest)
    names = [name for module in modules for name in dir(module) if len(name) >= 16]
    names += ["-" * 40, "x" * 30, "4000123412341234", "internationalisation"]
    scanned_df = find_secrets(
        make_documents(
            spark, [*((1, key) for key in keys), *((0, name) for name in names)]
        ),
        model,
    )
    detection_rates = dict(
        scanned_df.groupBy("doc_id")
        .agg(sql.functions.expr("avg(size(secrets))"))
        .collect()
    )
    assert len(names) > 100 and detection_rates[0] < 0.02 and detection_rates[1] > 0.97


def test_training_labels_determine_detections(spark):
    samples = [
        ("ab" * 20, True),
        ("cd" * 20, False),
        (None, True),
        ("cdcd", None),
        ("é", False),
    ]
    model = RandomnessModel.fit(
        spark.createDataFrame(samples, "token STRING, is_random BOOLEAN")
    )
    scanned_df = find_secrets(
        make_documents(spark, [(1, f"{'cd' * 8} {'ab' * 8}")]), model
    )
    assert scanned_df.first().secrets == [("random", 17, 33)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    expected_by_text = {
        f'😀 token = "{HEX_TOKEN}"\ufeff and {HIGH_ENTROPY_TOKEN}.': '😀 token = "[REDACTED]"\ufeff and [REDACTED].',
        f"{FAKE_ACCESS_KEY} password: a.{HEX_TOKEN}.b": "[REDACTED] password: [REDACTED]",
        f"é {HEX_TOKEN}" * 20_000: "é [REDACTED]" * 20_000,
    } | dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS))
    docs_df = with_conflicting_columns(
        make_documents(spark, list(enumerate(expected_by_text))), "secrets", "wide"
    )
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"), enumerate(expected_by_text.values())
    )


def _fit_markov_model(tokens):
    """Fit a character bigram model and return its transition probability function.

    Each probability is the mean of a class-level estimate and a character-level estimate smoothed by it.
    """
    char_classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    )
    bigram_counts = Counter(bigram for token in tokens for bigram in pairwise(token))

    def count_transitions(prev_chars, next_chars="".join(char_classes)):
        return sum(
            bigram_counts[prev_char, next_char]
            for prev_char in prev_chars
            for next_char in next_chars
        )

    @cache
    def transition_prob(prev_char, next_char):
        prev_class, next_class = (
            next(members for members in char_classes if char in members)
            for char in (prev_char, next_char)
        )
        class_prob = (
            (count_transitions(prev_class, next_class) + 1)
            / (count_transitions(prev_class) + 4)
            / len(next_class)
        )
        return (
            class_prob
            + (count_transitions(prev_char, next_char) + class_prob)
            / (count_transitions(prev_char) + 1)
        ) / 2

    return transition_prob


def test_random_spans_match_reference_likelihood_ratio(spark, samples, model):
    labelled_rows = generate_labelled_samples(
        queries.read_table(spark, samples, "documents")
    ).collect()
    markov_models = [
        _fit_markov_model(
            token for is_random, token in labelled_rows if is_random is label
        )
        for label in (True, False)
    ]

    def find_random_spans(text):
        for token in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
            ratios = (
                markov_models[0](*bigram) / markov_models[1](*bigram)
                for bigram in pairwise(token[0])
            )
            if sum(round(100 * math.log2(ratio)) for ratio in ratios) >= 1200:
                yield "random", *token.span()

    rng = random.Random(0)
    parts = [
        *string.ascii_letters,
        *string.digits,
        "_",
        " ",
        "😀",
        *["user", "Name"] * 9,
    ]
    texts = [
        *load_texts(samples).values(),
        *("".join(rng.choices(parts, k=40)) for _ in range(1000)),
    ]
    spans_df = find_secrets(
        make_documents(spark, list(enumerate(texts))), model
    ).selectExpr("doc_id", "inline(secrets)")
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_random_spans(text)
    ]
    assert_same_rows(spans_df.filter("kind = 'random'"), expected)
    assert 100 < len(expected) < 1000


@pytest.mark.parametrize(
    "prose", ["Это ключ от сервера", "これはサーバーの鍵です", None]
)
def test_flags_keys_but_not_identifiers_regardless_of_corpus_script(
    spark, model, prose
):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        for _ in range(200)
    ]
    names = [
        "2024-01-15T10-30-00Z",
        "convertUTF8ToUTF16LE",
        "backup_20240115T103000Z",
        "XMLHttpRequestUpload",
    ]
    docs_df = make_documents(
        spark,
        [
            (i, f"{prose or 'The key is'}: {token}.")
            for i, token in enumerate(keys + names)
        ],
    )
    scanned_df = find_secrets(
        docs_df,
        RandomnessModel.fit(generate_labelled_samples(docs_df)) if prose else model,
    )
    assert_same_rows(
        scanned_df.filter("size(secrets) > 0").select("doc_id"),
        [(i,) for i in range(len(keys))],
    )


def test_fit_supports_empty_corpus_and_rejects_single_class_samples(spark):
    samples = generate_labelled_samples(make_documents(spark, []))
    model = RandomnessModel.fit(samples)
    assert find_secrets(make_documents(spark, []), model).collect() == []
    assert find_secrets(
        make_documents(spark, [(1, HIGH_ENTROPY_TOKEN)]), model
    ).first().secrets == [("random", 0, 20)]
    with pytest.raises(ValueError, match="both random and ordinary"):
        RandomnessModel.fit(samples.filter("is_random"))


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, samples, model):
    plan = plan_of(
        redact_secrets(queries.read_table(spark, samples, "documents"), model)
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rng = random.Random(2)
    parts = [
        "ToKen=",
        "secret : '",
        'api_key":"',
        "to\u212aen=",
        "paſſwd=",
        "short",
        "AKIA",
        HEX_TOKEN,
        HEX_TOKEN[1:],
        FAKE_ACCESS_KEY,
    ]
    parts += " \n\r\t\x00\x85\ufeff\u2028😀İ="
    texts = [
        f'😀 Token = "{HEX_TOKEN}" passwd=short',
        None,
        "",
        "secret=abcdefgh token=a " * 300,
    ]
    texts += ["".join(rng.choices(parts, k=14)) for _ in range(500)]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()
    for row, text in zip(rows, texts, strict=True):
        spans = _expected_base_spans(text, whole_matches=True)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(":".join(map(str, x)) for x in spans).encode()
            ).hexdigest()
        )


def test_sample_data_matches_reference(spark, samples):
    texts = load_texts(samples)
    rows = queries.document_secrets(spark, samples).collect()
    assert len(rows) == len(texts) and any("random:" in row.spans for row in rows)
    for row in rows:
        spans = _expected_base_spans(texts[row.doc_id], whole_matches=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random:")
        ] == formatted_spans
