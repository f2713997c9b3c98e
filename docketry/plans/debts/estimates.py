"""Approximate distinct counts and quantiles from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.money import AMOUNT_TYPE
from docketry.functions.sql import to_columns
from docketry.operators.snapshots import latest_rows

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_LOG2_REGISTERS = 15
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Amounts below this limit have at most 15 digits, so they round-trip through a double without losing precision.
_EXACT_DOUBLE_LIMIT = 10**13


def approx_distinct_claims(snapshot_rows: DataFrame) -> DataFrame:
    """Estimate the number of distinct claim numbers per court and month, per court, and overall.

    The rows are scanned once; the higher rollup levels merge the monthly sketches.
    """
    # Hash first, because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(claim_no), {_LOG2_REGISTERS}) AS sketch"
    return (
        snapshot_rows.filter("claim_no IS NOT NULL")
        .groupBy("court", F.expr("trunc(snapshot_date, 'MONTH') AS month_start"))
        .agg(*to_columns("count(*) AS row_count", sketch))
        .rollup("court", "month_start")
        .agg(
            *to_columns(
                "array('MONTH', 'COURT', 'TOTAL')[bit_count(grouping_id())] AS rollup_level",
                "sum(row_count) AS row_count",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_claims",
            )
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def approx_amount_quantiles(snapshot_rows: DataFrame) -> DataFrame:
    """Estimate quantiles of the currently queued amounts per court and priority, without interpolation."""
    group_cols = ("court", "is_preferred")
    amounts = (
        latest_rows(snapshot_rows)
        .filter("amount IS NOT NULL")
        .selectExpr(
            "court",
            "preferred IS TRUE AS is_preferred",
            "amount",
            "CAST(amount AS DOUBLE) AS as_double",
        )
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    sketch = f"percentile_approx(as_double, array({fractions}), {_RANK_ACCURACY}) AS quantiles"
    quantiles = (
        amounts.groupBy(*group_cols)
        .agg(*to_columns("count(*) AS row_count", sketch))
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array{PERCENTILES}, quantiles)) AS (percent_point, as_double)",
        )
    )
    # The sketch stores doubles, so look up the exact value of the rare amounts that exceed double precision.
    # The filter lets this second scan skip nearly all of the data.
    large_amounts = (
        amounts.filter(
            f"amount >= {_EXACT_DOUBLE_LIMIT}.00 OR amount <= -{_EXACT_DOUBLE_LIMIT}.00"
        )
        .groupBy(*group_cols, "as_double")
        .agg(F.expr("min(amount) AS amount"))
    )
    return quantiles.join(large_amounts, [*group_cols, "as_double"], "left").selectExpr(
        *group_cols,
        "percent_point",
        "row_count",
        f"coalesce(amount, try_cast(as_double AS {AMOUNT_TYPE})) AS amount",
    )
