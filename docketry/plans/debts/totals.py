"""Debt aggregations by court, debtor, nature, age and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import identifiers, money, text
from docketry.functions.sql import to_columns, case_when
from docketry.operators.joins import lookup
from docketry.operators.snapshots import (
    PARTITION_BY_ENTITY,
    ENTITY,
    SNAPSHOT_KEY,
    latest_rows,
    only_latest,
)

UNKNOWN = "UNKNOWN"
MAX_CARRY_DAYS = 365

# Maps each age band to its exclusive upper bound in days.
AGE_BANDS = {"UNDER_1Y": 365, "1Y_TO_3Y": 1095, "3Y_TO_10Y": 3650}
OLDEST_BAND = "OVER_10Y"


def debt_rollup(saved_rows: DataFrame) -> DataFrame:
    """Aggregate current debt by court, entity and nature, with subtotals and a grand total."""
    latest_dates = saved_rows.groupBy(*ENTITY).agg(
        F.expr("max(snapshot_date) AS snapshot_date")
    )
    # Pre-aggregate all snapshots so that only the totals, not the individual rows, are joined to the latest dates.
    snapshot_totals = saved_rows.groupBy(*SNAPSHOT_KEY, "nature").agg(
        *to_columns(
            "count(*) AS row_count",
            "count_if(amount IS NULL) AS unpriced_rows",
            "sum(amount) AS total_amount",
            "sum(amount) FILTER (WHERE preferred) AS preferred_amount",
        )
    )
    return (
        lookup(snapshot_totals, latest_dates, SNAPSHOT_KEY, "left_semi")
        .withColumn("nature", F.expr(text.normalize_category("nature", UNKNOWN)))
        .rollup(*ENTITY, "nature")
        .agg(
            *to_columns(
                "array('NATURE', 'ENTITY', 'COURT', 'TOTAL')[bit_count(grouping_id())] AS rollup_level",
                "sum(row_count) AS row_count",
                "sum(unpriced_rows) AS unpriced_rows",
                f"{money.total('total_amount')} AS total_amount",
                f"{money.total('preferred_amount')} AS preferred_amount",
            )
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def claim_aging(saved_rows: DataFrame) -> DataFrame:
    """Aggregate each entity's current debt into bands by days since filing, with each band's exact median age."""
    age_band_expr = case_when(
        {
            UNKNOWN: "age IS NULL",
            **{name: f"age < {days}" for name, days in AGE_BANDS.items()},
        },
        OLDEST_BAND,
    )
    # The exact median uses a count per distinct age. These counts are partially aggregated before the shuffle,
    # and their cardinality is bounded by the date range.
    band_totals = (
        saved_rows.selectExpr(
            "*",
            "if(filed_on <= snapshot_date, datediff(snapshot_date, filed_on), NULL) AS age",
        )
        .groupBy(*SNAPSHOT_KEY, F.expr(f"{age_band_expr} AS age_band"))
        .agg(
            *to_columns(
                "count(*) AS row_count",
                f"{money.total('amount')} AS total_amount",
                "CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY age) AS INT) AS median_age_days",
            )
        )
    )
    return only_latest(band_totals).drop("snapshot_date")


def month_end_debt(
    saved_rows: DataFrame, max_carry_days: int = MAX_CARRY_DAYS
) -> DataFrame:
    """Return each court's month-end debt, forward-filling each entity's last snapshot for up to ``max_carry_days``."""
    month_ends_expr = f"transform(sequence(0, {max_carry_days // 28}), i -> last_day(add_months(snapshot_date, i)))"
    return (
        saved_rows.groupBy(*SNAPSHOT_KEY)
        .agg(*to_columns("count(*) AS row_count", "sum(amount) AS amount"))
        .selectExpr(
            "*",
            f"lead(snapshot_date) OVER ({PARTITION_BY_ENTITY} ORDER BY snapshot_date) AS next_date",
        )
        .selectExpr("*", f"explode({month_ends_expr}) AS month_end")
        .filter(
            f"datediff(month_end, snapshot_date) <= {max_carry_days:d} AND (next_date <= month_end) IS NOT TRUE"
        )
        .filter(
            F.col("month_end")
            <= saved_rows.selectExpr("last_day(max(snapshot_date))").scalar()
        )
        .groupBy("court", "month_end")
        .agg(
            *to_columns(
                "count(*) AS entity_count",
                "count_if(last_day(snapshot_date) < month_end) AS carried_entities",
                "sum(row_count) AS row_count",
                f"{money.total('amount')} AS total_amount",
                "max(datediff(month_end, snapshot_date)) AS oldest_days",
            )
        )
    )


def duplicate_claims(saved_rows: DataFrame) -> DataFrame:
    """Find duplicate claim numbers in the latest snapshots, within a queue or across debtors, comparing digits only."""
    return (
        latest_rows(saved_rows)
        .filter("claim_no RLIKE '[0-9]'")
        .groupBy(
            F.expr(f"{identifiers.extract_digits('claim_no')} AS claim_digits"), *ENTITY
        )
        .agg(
            *to_columns(
                "count(*) AS row_count",
                "sum(amount) AS total_amount",
                "max(amount) AS largest_amount",
            )
        )
        .groupBy("claim_digits")
        .agg(
            *to_columns(
                "sum(row_count) AS row_count",
                "count(*) AS entity_count",
                f"CAST(sum(total_amount) AS {money.TOTAL_TYPE}) AS total_amount",
                "max(largest_amount) AS largest_amount",
                "min(struct(court AS first_court, entity_code AS first_entity_code)) AS first_entity",
            )
        )
        .filter("row_count > 1")
        .selectExpr("* EXCEPT (first_entity)", "first_entity.*")
    )
