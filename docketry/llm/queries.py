"""Queries that run each operator with production settings on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.sql import with_columns_once
from docketry.llm import (
    bpe,
    mixing,
    near_duplicates,
    packing,
    quality,
    search,
    secret_scans,
    sharding,
    token_counts,
)
from docketry.llm.licenses import scan_licenses
from docketry.llm.periodic_runs import collapse_runs, most_repeated_run
from docketry.llm.randomness import RandomnessModel, generate_labelled_samples
from docketry.llm.repeated_passages import remove_repeated_passages
from docketry.llm.vocabularies import resolve_tokenizer_path
from docketry.paths import ClusterPath
from docketry.workspace import new_folder_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARD_COUNT = 24
SOURCE_WEIGHTS = (1, 2, 3)
NUM_NEIGHBOURS = 20

_SMALLEST_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few splits for all cores, since the cost per byte is high."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        ClusterPath(spark, f"{data_dir}/documents.parquet").size()
        < num_cores * _SMALLEST_SPLIT_BYTES
    )
    return docs.repartition(num_cores) if is_small else docs


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result under the base rules and those learned from ``labels``."""
    docs = _texts(spark, data_dir)
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return token_counts.count_tokens(
        _texts(spark, data_dir), resolve_tokenizer_path(PIECE_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the retained document."""
    return near_duplicates.find_near_duplicate_groups(_texts(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(_texts(spark, data_dir))


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shards with equal row counts and list their records. Each size includes 8 bytes of framing."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, output_dir or new_folder_path(spark, "shards"), SHARD_COUNT
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix the same size as the corpus."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack documents into context-length sequences and return each one's location and a hash of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = output_dir or new_folder_path(spark, "packed")
    packing.pack_documents(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER), CONTEXT_TOKENS
    )
    unpacked_df = packing.unpack_documents(spark, output_dir)
    return unpacked_df.selectExpr(
        "doc_id", "n_tokens", "sha2(token_ids, 256) AS ids_sha256", "shard", "segments"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top matches for each embedding whose id is divisible by 20, with components quantized to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search.top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, NUM_NEIGHBOURS, steps=64
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of the full matches of the base patterns."""
    docs = _texts(spark, data_dir)

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    pattern_matches = (
        f"filter(secrets, found -> found.kind <> '{secret_scans.RANDOM_KIND}')"
    )
    return secret_scans.find_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs)), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(secrets, found -> found.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in secret_scans.BASE_SECRET_PATTERNS
        ),
        f"sha2({format_spans(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _texts(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER), as_bytes=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and hashes of its runs and collapsed text."""
    serialized_runs = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    return with_columns_once(
        collapse_runs(docs.select("doc_id", "text")), best=most_repeated_run("runs")
    ).selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "best.*",
        "1000 * best.length DIV best.period AS exponent_milli",
        f"sha2({serialized_runs}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's fixed license phrase matches and its labels after template matching."""
    return scan_licenses(_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS BIGINT) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
