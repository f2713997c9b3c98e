"""Entry points for the debt reports built from a folder of landing tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from docketry.courts import tjms, tjsp
from docketry.plans.debts import changes, estimates, payments, queues, totals
from docketry.sinks.tables import replace_table
from docketry.sources.landing import Landing
from docketry.workspace import new_folder_path


def current_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every queued claim with its queue position and the total amount ahead of it."""
    landing = Landing(spark, data_dir)
    return queues.current_queue(landing.table("saved_rows"), landing.table("entities"))


def largest_claims(
    spark: SparkSession, data_dir: str, per_court: int = queues.LARGEST_PER_COURT
) -> DataFrame:
    """Return the largest queued claims for each court."""
    landing = Landing(spark, data_dir)
    return queues.largest_claims(
        landing.table("saved_rows"), landing.table("entities"), per_court
    )


def queue_wait_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the years until each queued claim is paid, based on its debtor's historical payment rate."""
    return queues.queue_wait_estimate(_load_saved_rows(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, interval: Decimal = queues.SAMPLING_INTERVAL
) -> DataFrame:
    """Return a deterministic monetary-unit sample of each court's queued claims."""
    return queues.audit_sample(_load_saved_rows(spark, data_dir), interval)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims added, removed or changed between consecutive snapshots."""
    return changes.snapshot_changes(_load_saved_rows(spark, data_dir))


def debt_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each change in an entity's debt into new claims, removed claims and revaluation."""
    return changes.debt_flow(_load_saved_rows(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim status transitions for each court."""
    return changes.status_transitions(_load_saved_rows(spark, data_dir))


def out_of_turn_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-priority claims that left a queue ahead of their turn."""
    return changes.out_of_turn_exits(_load_saved_rows(spark, data_dir))


def claim_history(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Write and return the validity periods of each claim's amount and status."""
    history = changes.claim_history(_load_saved_rows(spark, data_dir))
    return replace_table(
        history,
        f"{save_folder or new_folder_path(spark, 'debts')}/_tables/claim_history",
    )


def debt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current debt by court, entity and nature, with subtotals."""
    return totals.debt_rollup(_load_saved_rows(spark, data_dir))


def claim_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each entity's current debt by claim age band."""
    return totals.claim_aging(_load_saved_rows(spark, data_dir))


def month_end_debt(
    spark: SparkSession, data_dir: str, max_carry_days: int = totals.MAX_CARRY_DAYS
) -> DataFrame:
    """Return a monthly time series of each court's debt."""
    return totals.month_end_debt(_load_saved_rows(spark, data_dir), max_carry_days)


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim numbers that appear more than once in the latest snapshots."""
    return totals.duplicate_claims(_load_saved_rows(spark, data_dir))


def approx_distinct_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct claim counts per court and month, per court, and overall."""
    return estimates.approx_distinct_claims(_load_saved_rows(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of queued amounts per court and priority."""
    return estimates.approx_amount_quantiles(_load_saved_rows(spark, data_dir))


def payment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each São Paulo debtor's paid and outstanding amounts per budget year."""
    landing = Landing(spark, data_dir)
    return payments.payment_progress(tjsp.LAYOUT.listing(landing), landing.runs("tjsp"))


def value_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase from original to current claim values in Mato Grosso do Sul."""
    landing = Landing(spark, data_dir)
    return payments.value_uplift(tjms.LAYOUT.listing(landing), landing.runs("tjms"))


def _load_saved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).table("saved_rows")
