"""Entry points for the data quality audits over a folder of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from docketry.courts import PAGED_TABLE_IDS, parse_and_union_courts, tjmg, tjsp
from docketry.operators.responses import summarize_responses
from docketry.plans.audits import (
    captures,
    cell_values,
    coverage,
    documents,
    endings,
    page_tables,
    paging,
    rejects,
)
from docketry.plans.audits.markup import paged_payloads
from docketry.plans.extraction.dispatch import ready_runs
from docketry.sinks.tables import ReplaceByKeyTable
from docketry.sources.landing import Landing
from docketry.workspace import materialize, new_folder_path


def envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed response as usable, empty or malformed, and extract its reported total."""
    landing = Landing(spark, data_dir)
    runs = landing.runs(*PAGED_TABLE_IDS)
    return paging.envelope_audit(
        summarize_responses(landing.for_parsing("payloads"), runs, PAGED_TABLE_IDS)
    )


def markup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table cell in the paginated responses with no layout applied, for debugging site changes."""
    return paging.markup_cells(paged_payloads(Landing(spark, data_dir)))


def page_plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected pages of each tjmg run and flag those that must be refetched."""
    return paging.page_plan_coverage(_load_responses(Landing(spark, data_dir), "tjmg"))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tjmg run's row count with the total reported by the site."""
    landing = Landing(spark, data_dir)
    return paging.reconcile_totals(
        tjmg.LAYOUT.read(landing),
        _load_responses(landing, "tjmg"),
        landing.runs("tjmg"),
    )


def feed_end_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each tjms run reached the end of its feed without gaps, and report where to resume if not."""
    landing = Landing(spark, data_dir)
    return paging.feed_end_check(_load_responses(landing, "tjms"), landing.runs("tjms"))


def rejected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tjsp page tables that are dropped entirely during cleaning."""
    return page_tables.rejected_tables(_load_tjsp_tables(spark, data_dir))


def sparse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sparsity of each column in each tjsp page table, and report whether the column is kept."""
    return page_tables.sparse_column_profile(_load_tjsp_tables(spark, data_dir))


def page_range_yield(
    spark: SparkSession, data_dir: str, pages: int = page_tables.PAGES_PER_RANGE
) -> DataFrame:
    """Count the tables and clean rows extracted from each page range of a tjsp document."""
    return page_tables.page_range_yield(_load_tjsp_tables(spark, data_dir), pages)


def footer_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the balances extracted from each tjsp document with its printed grand total."""
    return page_tables.footer_total_check(_load_tjsp_tables(spark, data_dir))


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header variants found in each court's documents."""
    landing = Landing(spark, data_dir)
    return documents.header_variants(landing.table("pdf_cells"), landing.runs())


def unchanged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells in each document that differ from the same entity's previous document."""
    landing = Landing(spark, data_dir)
    return documents.unchanged_documents(landing.landed_by("pdf_cells"), landing.runs())


def money_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how each court's parsing rule interprets every distinct amount string."""
    landing = Landing(spark, data_dir)
    return cell_values.money_rule_comparison(
        landing.table("pdf_cells"), landing.table("grid_cells")
    )


def case_number_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, validate and count every case number in the landed cells."""
    landing = Landing(spark, data_dir)
    return cell_values.case_number_index(
        landing.table("pdf_cells"), landing.table("grid_cells")
    )


def frequent_cell_values(
    spark: SparkSession, data_dir: str, min_share: float = cell_values.MIN_SHARE
) -> DataFrame:
    """Return the frequent raw values in each column of each court's documents."""
    return cell_values.frequent_cell_values(
        Landing(spark, data_dir).landed_by("pdf_cells", with_court=True), min_share
    )


def registry_coverage(
    spark: SparkSession,
    data_dir: str,
    stale_after_days: int = coverage.STALE_AFTER_DAYS,
) -> DataFrame:
    """Summarize the fetched, never fetched and stale entities per court."""
    landing = Landing(spark, data_dir)
    courts = landing.table("courts")
    entities = landing.table("entities")
    return coverage.registry_coverage(
        courts, entities, landing.runs(), stale_after_days
    )


def grid_row_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of dashboard rows that were skipped while scrolling."""
    return coverage.grid_row_gaps(Landing(spark, data_dir).table("grid_cells"))


def capture_end_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard capture's current status (ENDED, OPEN or STALLED) with the time and row it started at."""
    landing = Landing(spark, data_dir)
    progress = materialize(
        captures.summarize_batch_progress(landing.table("grid_cells")), "sightings"
    )
    periods = captures.status_periods(
        progress, landing.runs("tjam"), captures.get_latest_landing_time(progress)
    )
    return periods.filter("is_current").drop("is_current")


def run_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dashboard or paginated run as WHOLE, PARTS_MISSING or NO_END (possibly truncated)."""
    return endings.run_endings(Landing(spark, data_dir))


def printed_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of printed order numbers missing from each run's list, for all courts."""
    claims = parse_and_union_courts(
        Landing(spark, data_dir),
        lambda layout, parsed: layout.clean(parsed).selectExpr(
            "doc_id", *layout.common.select("series", "printed_no")
        ),
    )
    return coverage.printed_order_gaps(claims)


def shrunken_runs(
    spark: SparkSession, data_dir: str, min_share: float = coverage.MIN_RETAINED_SHARE
) -> DataFrame:
    """Find READY runs whose row count dropped suspiciously compared with the same entity's previous list."""
    landing = Landing(spark, data_dir)
    claims = parse_and_union_courts(
        landing, lambda layout, parsed: layout.clean(parsed).select("doc_id")
    )
    return coverage.shrunken_runs(
        claims,
        ready_runs(landing.runs(), landing),
        landing.table("saved_rows"),
        min_share,
    )


def row_quarantine(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Write the position and reason of every rejected row to the quarantine table, and return that table.

    Reprocessing a run replaces its entries, even if it now has no rejected rows. Other runs' entries are preserved.
    """
    landing = Landing(spark, data_dir)
    table = ReplaceByKeyTable(
        spark,
        f"{save_folder or new_folder_path(spark, 'audit')}/_quarantine/rejected_rows",
        ["doc_id"],
    )
    table.write(rejects.rejected_rows(landing), keys=landing.runs())
    table.compact()
    return table.read()


def strict_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs would fail in strict mode, and the first error in each."""
    return rejects.strict_run_verdicts(Landing(spark, data_dir))


def _load_responses(landing: Landing, court: str) -> DataFrame:
    payloads = landing.landed_by("payloads", court)
    return summarize_responses(
        payloads, landing.runs(court), {court: PAGED_TABLE_IDS[court]}
    )


def _load_tjsp_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return tjsp.cleaned_tables(Landing(spark, data_dir).units("pdf_cells", "tjsp"))
