"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

MAX_IN_LIST_IDS = 10_000
NUM_SALT_BUCKETS = 32

_OWN_KEY = "_own_key"
_SALT = "_salt"


def lookup(
    rows: DataFrame, facts: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``facts`` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark broadcasts ``facts`` if it is small enough. Otherwise it shuffles both sides, but splits a skewed partition
    only if no adjacent operator shares the join's partitioning. After a plain join on ``doc_id``, a group-by on
    ``(doc_id, page_no)`` does share it, so a single task runs both steps for the largest document.
    To avoid this, the join uses a derived key: the bitwise complement of a numeric id, or any other key plus its hash.

    If every row has a match, use a ``left`` join, which prevents Spark from broadcasting ``rows`` instead.
    """
    if [facts.schema[name].dataType for name in on] == [LongType()]:
        derived_key, shared_keys = F.expr(f"~{on[0]}"), []
        facts = facts.withColumn(_OWN_KEY, derived_key).drop(*on)
    else:
        derived_key = F.expr(f"hash({', '.join(on)})")
        shared_keys = on
        facts = facts.withColumn(_OWN_KEY, derived_key)
    return (
        rows.withColumn(_OWN_KEY, derived_key)
        .join(facts, [*shared_keys, _OWN_KEY], how)
        .drop(_OWN_KEY)
    )


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle join with ``rows`` salted by ``salt_columns`` and ``facts`` replicated ``NUM_SALT_BUCKETS`` times.

    Use this when ``facts`` is too large to broadcast but much smaller than ``rows``. AQE splits hot keys further.
    """
    salted = rows.selectExpr(
        "*", f"pmod(hash({', '.join(salt_columns)}), {NUM_SALT_BUCKETS}) AS {_SALT}"
    )
    replicated = facts.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS {_SALT}"
    )
    return salted.join(replicated.hint("merge"), [*on, _SALT], how).drop(_SALT)


def filter_by_ids(
    rows: DataFrame, ids_df: DataFrame, id_column: str, max_ids: int = MAX_IN_LIST_IDS
) -> DataFrame:
    """Return the ``rows`` whose numeric id is in ``ids_df``, to select a few runs from a large Parquet table.

    Up to ``max_ids`` ids are pushed down as a filter so the scan skips other row groups; larger sets use a semi join.
    """
    predicate = build_id_filter(ids_df, id_column, max_ids)
    return (
        rows.filter(predicate)
        if predicate
        else lookup(rows, ids_df.select(id_column).distinct(), [id_column], "left_semi")
    )


def build_id_filter(
    ids_df: DataFrame, id_column: str, max_ids: int = MAX_IN_LIST_IDS
) -> str | None:
    """Build a SQL predicate matching the numeric ids in ``ids_df``, or return None if there are over ``max_ids``."""
    id_literals = [
        f"{row[0]:d}" for row in ids_df.select(id_column).distinct().take(max_ids + 1)
    ]
    if len(id_literals) > max_ids:
        return None
    return f"{id_column} IN ({', '.join(id_literals)})" if id_literals else "false"
