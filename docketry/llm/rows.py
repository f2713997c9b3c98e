"""Helpers for isolating input columns from an operator's own columns and joining results back to input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

from docketry.functions.sql import literal
from docketry.operators.joins import lookup

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
MAX_ID = 2**63 - 1

# Fields are nullable to match the schema read back from Parquet: a cast in a join condition would add a shuffle.
KEY_TYPE = "STRUCT<id: BIGINT, text: BIGINT, rest: BIGINT>"

_MAX_DECISIONS_PER_TASK = 10_000


def sanitize_utf8(text_expr: str) -> str:
    """Build SQL that replaces malformed UTF-8 sequences with U+FFFD, so Spark and Python see the same characters."""
    return f"make_valid_utf8(CAST({text_expr} AS STRING))"


def words(text_expr: str) -> str:
    """Build SQL that splits ``text_expr`` into words on ASCII whitespace. Null yields an empty array."""
    # Splitting on a single literal character bypasses the regex engine, which is slow at extracting many matches.
    return rf"array_remove(split(regexp_replace(coalesce({text_expr}, ''), '[\\x09-\\x0D]', ' '), ' '), '')"


def deterministic_uniform(*exprs: str) -> str:
    """Build SQL for a pseudorandom value in (0, 1) that depends only on ``exprs``, so task retries reproduce it."""
    return f"(shiftrightunsigned(xxhash64({', '.join(exprs)}), 12) + 0.5D) / {2**52}"


def bounded_sample(rows: DataFrame, limit: int, uniform_expr: str) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest ``uniform_expr``, a :func:`deterministic_uniform` expression.

    Rows are filtered before sorting, so only about twice ``limit`` rows leave their tasks.
    """
    fraction = (2 * limit + 100) / max(rows.count(), 1)
    return (
        rows.filter(F.expr(uniform_expr) < fraction)
        .orderBy(F.expr(uniform_expr))
        .limit(limit)
    )


def pack_rows(rows: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add the given ``columns``."""
    aliased_cols = (
        (F.expr(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    )
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows` and append ``result_cols``, replacing any with the same name."""
    replaced_names = {name.lower() for name in result_cols}
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in retained_names), *result_cols
    )


def build_row_key(docs: DataFrame) -> Column:
    """Build a struct key that is equal only for identical rows. It sorts by ``doc_id``, nulls last, then text hash."""
    non_text_fields = (field for field in docs.schema if field.name != "text")
    hashes = (
        _null_safe_hash(F.col(f"`{field.name.replace('`', '``')}`"), field.dataType)
        for field in non_text_fields
    )
    return F.struct(
        F.expr(f"coalesce(CAST(doc_id AS BIGINT), {MAX_ID})").alias("id"),
        F.expr("xxhash64(text, text IS NULL)").alias("text"),
        F.xxhash64(*hashes).alias("rest"),
    ).cast(KEY_TYPE)


def join_decisions(keyed_df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each decision to its ``row`` from :func:`pack_rows` on the ``key`` from :func:`build_row_key`.

    Rows are normally shuffled once. If a key is skewed enough for its decisions to overload a task, the join uses a
    separate shuffle whose partitions Spark can split. ``decisions`` is read twice.
    """
    deduped_df = keyed_df.select("row", "key").dropDuplicates(["key"])
    is_balanced = (
        decisions.groupBy("key")
        .count()
        .filter(f"count > {_MAX_DECISIONS_PER_TASK}")
        .isEmpty()
    )
    return (
        decisions.join(deduped_df, "key")
        if is_balanced
        else lookup(decisions, deduped_df.hint("merge"), ["key"])
    )


def _null_safe_hash(value: Column, data_type: DataType) -> Column:
    """Hash a value including null positions and element boundaries, which Spark's hash and string casts lose."""
    match data_type:
        case ArrayType():
            hash_inputs = [
                F.transform(
                    value,
                    lambda element: _null_safe_hash(element, data_type.elementType),
                )
            ]
        case MapType():
            keys_and_values = (
                (F.map_keys(value), data_type.keyType),
                (F.map_values(value), data_type.valueType),
            )
            hash_inputs = [
                _null_safe_hash(array_col, ArrayType(element_type))
                for array_col, element_type in keys_and_values
            ]
        case StructType():
            hash_inputs = [
                _null_safe_hash(value[field.name], field.dataType)
                for field in data_type
            ]
        case TimestampType():
            hash_inputs = [value]
        case _:
            hash_inputs = [value.cast("string")]
    return F.xxhash64(value.isNull(), *hash_inputs)
