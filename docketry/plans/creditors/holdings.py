"""Aggregations of the amounts owed, by creditor class and by creditor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import identifiers, money
from docketry.functions.sql import with_columns_once, to_columns
from docketry.plans.extraction.dispatch import filter_to_latest_runs

_AMOUNT_COMPONENTS = ("fgts_corrente", "fgts_rescisorio", "iliquido", "liquido")
_AMOUNT = money.parse_currency_amount("valor_total")
_TAX_ID = identifiers.parse_tax_id("cpf_cnpj")


def creditor_class_totals(creditors: DataFrame) -> DataFrame:
    """Sum each reorganisation's debt by creditor class, and count the rows that fail to parse or reconcile.

    A row with any unparseable amount, such as one in another currency, is excluded from all sums.
    """
    amount_exprs = {
        f"{name}_value": money.parse_dash_as_zero(name)
        for name in ("valor_total", *_AMOUNT_COMPONENTS)
    }
    imbalance = " - ".join(amount_exprs)
    sum_exprs = {
        "total_amount": "valor_total_value",
        "fgts_amount": "fgts_corrente_value + fgts_rescisorio_value",
        "iliquido_amount": "iliquido_value",
        "liquido_amount": "liquido_value",
    }
    return (
        with_columns_once(creditors, **amount_exprs)
        .selectExpr(
            "process_id",
            "upper(classe) AS creditor_class",
            *amount_exprs,
            f"{imbalance} AS imbalance",
        )
        .groupBy("process_id", "creditor_class")
        .agg(
            *to_columns(
                "count(*) AS row_count",
                "count_if(imbalance IS NULL) AS unreadable_rows",
                "count_if(imbalance <> 0) AS unbalanced_rows",
                *(
                    f"{money.total(f'if(imbalance IS NULL, NULL, {expr})')} AS {name}"
                    for name, expr in sum_exprs.items()
                ),
            )
        )
    )


def creditor_exposure(creditors: DataFrame) -> DataFrame:
    """Sum the amount owed to each tax id across all reorganisations, labelled with its most frequent creditor name."""
    identified_creditors = (
        with_columns_once(creditors, tax_id=_TAX_ID)
        .filter("tax_id IS NOT NULL")
        .selectExpr(
            "tax_id", "process_id", "upper(nome) AS name", f"{_AMOUNT} AS amount"
        )
    )
    # Grouping sets compute per-process and per-name subtotals in one pass; each has a null in the other column.
    subtotals = identified_creditors.groupingSets(
        [["tax_id", "process_id"], ["tax_id", "name"]], "tax_id", "process_id", "name"
    ).agg(*to_columns("count(*) AS row_count", f"{money.total('amount')} AS amount"))
    per_process_filter = "FILTER (WHERE process_id IS NOT NULL)"
    return subtotals.groupBy("tax_id").agg(
        *to_columns(
            f"if(length(tax_id) = {identifiers.PERSON_ID_DIGITS}, 'PERSON', 'COMPANY') AS creditor_kind",
            "min_by(name, struct(-row_count, name)) FILTER (WHERE name <> '') AS creditor_name",
            f"sum(row_count) {per_process_filter} AS row_count",
            "count(process_id) AS process_count",
            f"CAST(sum(amount) {per_process_filter} AS {money.TOTAL_TYPE}) AS total_amount",
            f"min_by(process_id, struct(-amount, process_id)) {per_process_filter} AS top_process_id",
        )
    )


def creditor_majorities(creditors: DataFrame) -> DataFrame:
    """Find the smallest set of creditors holding more than half of the debt, per reorganisation and class.

    These creditors can decide the class's vote on the reorganisation plan.
    """
    creditor_key = f"coalesce({_TAX_ID}, upper(nome)) AS creditor_key"
    holdings = (
        with_columns_once(creditors, amount=_AMOUNT)
        .filter("amount > 0")
        .groupBy(
            *to_columns("process_id", "upper(classe) AS creditor_class", creditor_key)
        )
        .agg(F.expr("sum(amount) AS held_amount"))
    )
    # Each class comes from one page, stored as a single value, so no window partition is larger than one input row.
    class_window = "PARTITION BY process_id, creditor_class"
    rank_window = f"{class_window} ORDER BY held_amount DESC, creditor_key"
    return (
        holdings.selectExpr(
            "*",
            f"row_number() OVER ({rank_window}) AS holder_rank",
            f"sum(held_amount) OVER ({rank_window} ROWS UNBOUNDED PRECEDING) AS held_so_far",
            f"sum(held_amount) OVER ({class_window}) AS class_total",
        )
        .filter("(held_so_far - held_amount) * 2 <= class_total")
        .selectExpr(
            "process_id",
            "creditor_class",
            "holder_rank",
            "creditor_key",
            "held_amount",
            f"{money.ratio('held_so_far', 'class_total')} AS running_share",
        )
    )


def creditor_claim_matches(
    creditors: DataFrame, listing: DataFrame, runs: DataFrame
) -> DataFrame:
    """Match reorganisation creditors by normalized name to claims in Minas Gerais's latest debt queues.

    Both sides are pre-aggregated on the join key, so a frequent name such as a large bank's causes no join fan-out.
    """
    creditors_by_name = (
        with_columns_once(creditors, name_key=identifiers.normalize_name("nome"))
        .filter("name_key <> ''")
        .groupBy("name_key")
        .agg(
            *to_columns(
                "count(*) AS creditor_rows",
                "count(DISTINCT process_id) AS process_count",
            )
        )
    )
    claims_per_run = listing.groupBy(
        "doc_id", F.expr(f"{identifiers.normalize_name('credor')} AS name_key")
    ).agg(*to_columns("count(*) AS claim_rows", "sum(valor_face) AS claim_amount"))
    claims_by_name = (
        filter_to_latest_runs(claims_per_run, runs)
        .groupBy("name_key")
        .agg(
            *to_columns(
                "sum(claim_rows) AS claim_rows",
                "count(*) AS entity_count",
                f"{money.total('claim_amount')} AS claim_amount",
            )
        )
    )
    return creditors_by_name.join(claims_by_name, "name_key")
