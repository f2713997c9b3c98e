"""Reports that depend on court-specific columns and are therefore built from that court's raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.courts import tjsp
from docketry.functions import money
from docketry.functions.sql import to_columns
from docketry.plans.extraction.dispatch import filter_to_latest_runs


def payment_progress(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum paid and outstanding amounts per budget year in each São Paulo debtor's latest list. Year 0 means unknown."""
    totals_per_run = listing.groupBy(
        "doc_id", F.expr(f"{tjsp.BUDGET_YEAR} AS budget_year")
    ).agg(
        *to_columns(
            "count(*) AS row_count",
            "count_if(valor_pago > 0) AS rows_with_payment",
            f"{money.total('valor_pago')} AS total_paid",
            f"{money.total('saldo')} AS total_saldo",
        )
    )
    return filter_to_latest_runs(totals_per_run, runs).selectExpr(
        "entity_code",
        "budget_year",
        "* EXCEPT (entity_code, budget_year)",
        f"{money.ratio('total_paid', 'total_paid + total_saldo')} AS paid_share",
    )


def value_uplift(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the ratio of current to original value in Mato Grosso do Sul's latest lists, by entry year and nature.

    Blank amounts are parsed as zero, so the sums include only rows where both amounts are positive.
    """
    group_cols = ("ano_lancamento", "natureza")
    priced_filter = "FILTER (WHERE valor_original > 0 AND valor_atual > 0)"
    totals_per_run = listing.groupBy("doc_id", *group_cols).agg(
        *to_columns(
            "count(*) AS row_count",
            f"count(*) {priced_filter} AS priced_rows",
            f"sum(valor_original) {priced_filter} AS total_original",
            f"sum(valor_atual) {priced_filter} AS total_current",
        )
    )
    return (
        filter_to_latest_runs(totals_per_run, runs)
        .groupBy(*group_cols)
        .agg(
            *to_columns(
                "sum(row_count) AS row_count",
                "sum(priced_rows) AS priced_rows",
                f"{money.total('total_original')} AS total_original",
                f"{money.total('total_current')} AS total_current",
            )
        )
        .selectExpr(
            "*", f"{money.ratio('total_current', 'total_original')} AS uplift_ratio"
        )
    )
