"""Per-court export jobs that parse runs, write daily files, quarantine rejects and return the clean rows."""

from pyspark.sql import DataFrame, SparkSession

from docketry.courts import tjac, tjal, tjam, tjap, tjmg, tjms, tjsp
from docketry.courts.layout import Layout
from docketry.plans.extraction.daily_files import ParsedCourt, run_quarantine_table
from docketry.plans.extraction.dispatch import ready_runs
from docketry.sources.landing import Landing
from docketry.workspace import new_folder_path


def export_court(
    landing: Landing,
    layout: Layout,
    save_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export all runs of one court and return their clean rows.

    The latest run per registered entity and day overwrites that entity's daily file; other files are left unchanged.
    Rows of unregistered entities and rows that cannot be encoded as Latin-1 are returned but not written to any file.
    Both are reported in the quarantine table, along with the rejected pages, tables and rows.

    With ``strict``, a run with a validation error writes nothing, with no fallback to an earlier run from that day.
    """
    save_folder = save_folder or new_folder_path(
        landing.spark, f"{layout.court}-export"
    )
    parsed = ParsedCourt(landing, layout)
    parsed.save(ready_runs(landing.runs(layout.court), landing), save_folder, strict)
    run_quarantine_table(landing.spark, save_folder).compact()
    return parsed.rows


def tjac_listing_export(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export Acre's nine-column debt lists from the tables in its documents."""
    return export_court(Landing(spark, data_dir), tjac.LAYOUT, save_folder, strict)


def tjal_listing_export(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Export Alagoas's ten-column debt lists from the data rows in its documents."""
    return export_court(Landing(spark, data_dir), tjal.LAYOUT, save_folder)


def tjam_listing_export(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Export Amazonas's typed debt lists from the scroll batches of its dashboard."""
    return export_court(Landing(spark, data_dir), tjam.LAYOUT, save_folder)


def tjap_listing_export(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Export Amapá's nine-column debt lists from its downloaded CSV files and archive the originals."""
    return export_court(Landing(spark, data_dir), tjap.LAYOUT, save_folder)


def tjmg_listing_export(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export Minas Gerais's typed debt lists from its paginated responses."""
    return export_court(Landing(spark, data_dir), tjmg.LAYOUT, save_folder, strict)


def tjms_listing_export(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export Mato Grosso do Sul's typed debt lists from its paginated responses, up to each end marker."""
    return export_court(Landing(spark, data_dir), tjms.LAYOUT, save_folder, strict)


def tjsp_listing_export(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export São Paulo's typed debt lists from the ragged page tables in its documents."""
    return export_court(Landing(spark, data_dir), tjsp.LAYOUT, save_folder, strict)
