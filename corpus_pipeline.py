"""From raw documents to a mixed, encoded training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage but the last preserves
its input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import bpe, mixing, near_duplicates, quality, secret_scans
from docketry.llm.queries import (
    BYTE_TOKENIZER,
    SOURCE_WEIGHTS,
    read_documents,
    read_table,
)
from docketry.llm.randomness import RandomnessModel, generate_labelled_samples
from docketry.llm.vocabularies import resolve_tokenizer_path
from docketry.session import build_session
from docketry.workspace import IterationTable, scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from ``labels``.

    Null and empty texts fail as too short. Long texts are not truncated. Duplicate rows are all kept or all dropped.
    """
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id (nulls last) in each near-duplicate cluster.

    Null and empty texts are kept and never clustered. Long texts are not truncated. Duplicate rows collapse to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, and recompute ``n_chars`` if it exists as an integer column.

    All rows are kept, including duplicates. Null and empty texts are unchanged. Long texts are scanned in full.
    """
    redacted = secret_scans.redact_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs))
    )
    dtype = dict(docs.dtypes).get("n_chars")
    return (
        redacted.withColumn("n_chars", F.length("text").cast(dtype))
        if dtype in ("int", "bigint")
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Upsampled copies keep their id.

    A null source counts as its own source. Null and empty texts have zero weight, long texts are never split, and
    duplicate rows are counted separately.
    """
    return mixing.mix_documents(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and check that its token ids decode back to the original text.

    Null and empty texts produce no tokens. Long texts are not truncated. Duplicate rows each produce an output row.
    """
    encoded = bpe.encode_and_decode(
        docs.select("doc_id", "source", "text"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return encoded.selectExpr(
        "doc_id",
        "source",
        "token_ids",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "decoded = coalesce(text, '') AS decodes_to_text",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_documents(spark, sf_dir)
    corpus = IterationTable("corpus")
    for _, stage in STAGES:
        docs = corpus.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    with build_session() as spark, scratch_space(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
