"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them and full shingle sets verify them.

Identical texts collapse into one *node*, identified by SHA-256. The smallest node in an LSH bucket is its *pivot*, and
buckets that share a pivot form a *neighbourhood*, so every candidate pair is in at least one neighbourhood and few are
in many. Only members' texts are fetched, and :mod:`docketry.llm.neighbourhoods` links them without materializing pairs.

Spark estimates table size from compressed files, which is unreliable for texts and exploded arrays. Joins against such
tables use a sort-merge hint; otherwise Spark would collect hundreds of megabytes on the driver to broadcast them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.llm.batches import sliced_udf
from docketry.llm.minhash import SIGNATURE_SCHEMA, MinHash
from docketry.llm.neighbourhoods import NearDuplicateLinker, renamed
from docketry.llm.rows import pack_rows, build_row_key, unpack_rows, sanitize_utf8
from docketry.llm.sieves import split_by_bloom_filter
from docketry.llm.staging import stage_table
from docketry.operators.joins import lookup

BLOCK_BYTES = 2**20

# Fixed overhead added to each member's text size, so that the number of members per block is also bounded.
_MEMBER_BYTES = 4096
_DIGEST_EXPR = "coalesce(unhex(sha2(CAST(text AS STRING), 256)), X'') AS digest"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    Texts are compared in full as sets of word shingles, after ASCII lowercasing. ``component_id`` is the smallest id in
    the connected component, and rows with that id are kept. Null texts and texts without words have no shingles and
    match nothing. Duplicate rows get identical results. A row with a null id is matched as usual, but is kept only if
    every id in its component is null. Extra columns are ignored, and empty input produces no rows.

    ``block_bytes`` limits the amount of text per tile and does not affect the result.
    """
    docs = docs.select("doc_id", "text")
    nodes = _cluster_texts(docs, minhash, block_bytes)
    component_ids = nodes.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    labelled_nodes = lookup(
        nodes.select("digest", "n_shingles", "component"),
        component_ids,
        ["component"],
        "left",
    )
    return lookup(
        docs.selectExpr("doc_id", _DIGEST_EXPR), labelled_nodes, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, first_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, with ties broken by row hash. Rows without words are dropped only if they are
    exact duplicates. Texts that occur once and are kept skip the shuffle.
    """
    nodes = _cluster_texts(docs, minhash, block_bytes)
    representatives = nodes.groupBy("component").agg(F.min("key").alias("first"))
    decisions = lookup(nodes, representatives, ["component"], "left").selectExpr(
        "key", "copies", "key = first AS stays"
    )
    decisions = stage_table(decisions, "kept-documents")
    candidates, unique = split_by_bloom_filter(
        pack_rows(docs, key=build_row_key(docs)),
        decisions.filter("copies > 1 OR NOT stays"),
        "key.text",
    )
    is_blank = r"coalesce(row.text, '') RLIKE '^[\\x20\\x09-\\x0D]*+\\z'"
    flagged = candidates.dropDuplicates(["key"]).join(
        decisions.hint("merge"), "key", "left"
    )
    return unpack_rows(unique).union(
        unpack_rows(flagged.filter(f"stays OR {is_blank}"))
    )


def _cluster_texts(docs: DataFrame, minhash: MinHash, block_bytes: int) -> DataFrame:
    """Return each distinct text's ``digest``, min ``doc_id`` and ``key``, ``copies``, ``n_shingles`` and ``component``."""
    nodes = stage_table(_compute_signatures(docs, minhash), "signatures")
    members = stage_table(_build_lsh_buckets(nodes), "neighbourhoods")
    candidates, _ = split_by_bloom_filter(
        docs.select(build_row_key(docs).alias("key"), "text"), members, "key"
    )
    texts = candidates.dropDuplicates(["key"]).join(
        members.select("key", "node").distinct().hint("merge"), "key"
    )
    texts = stage_table(
        texts.selectExpr("node", f"{sanitize_utf8('text')} AS text"), "candidate-texts"
    )
    singletons = nodes.selectExpr(
        "digest", "doc_id", "key", "copies", "n_shingles", "node AS component"
    )
    return reduce(
        renamed,
        NearDuplicateLinker(texts, minhash, block_bytes).mergers(members.drop("key")),
        singletons,
    )


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    signatures = docs.select(
        build_row_key(docs).alias("key"),
        sliced_udf(minhash.sign, SIGNATURE_SCHEMA)(F.expr(sanitize_utf8("text"))).alias(
            "signature"
        ),
        *to_columns(
            "doc_id", _DIGEST_EXPR, f"octet_length(text) + {_MEMBER_BYTES} AS weight"
        ),
    )
    distinct_texts = signatures.groupBy("digest").agg(
        *to_columns(
            "min(doc_id) doc_id",
            "min(key) key",
            "count(*) copies",
            "max(weight) weight",
            "first(signature) first",
        )
    )
    # Node ids only need to be unique, and they are stable once the table is written.
    return distinct_texts.selectExpr(
        "* EXCEPT (first)", "first.*", "monotonically_increasing_id() AS node"
    )


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    buckets = nodes.filter("n_shingles > 0").selectExpr(
        "node", "explode(bands) AS bucket"
    )
    pivots = (
        buckets.groupBy("bucket")
        .agg(*to_columns("min(node) AS pivot", "count(*) AS size"))
        .filter("size > 1")
    )
    members = (
        lookup(buckets, pivots.hint("merge"), ["bucket"])
        .select("pivot", "node")
        .distinct()
    )
    return lookup(
        members,
        nodes.select("node", "key", "weight", "n_shingles", "sketch"),
        ["node"],
        "left",
    )
