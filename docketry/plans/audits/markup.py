"""Inspect landed HTML without applying a court layout: elements, nested table rows and character references."""

from pyspark.sql import DataFrame, SparkSession

from docketry.courts import PAGED_TABLE_IDS
from docketry.functions.sql import to_columns
from docketry.operators.markup import decode_cell_references, element_tree, table_rows
from docketry.operators.responses import RESPONSE_KEY
from docketry.plans.audits.paging import extract_page_fragments
from docketry.sinks.tables import read_table, replace_table
from docketry.sources.landing import Landing
from docketry.workspace import materialize, new_folder_path


def paged_payloads(landing: Landing) -> DataFrame:
    """Return the paginated courts' responses with their ``court``, partitioned by page. Duplicates are kept."""
    runs = landing.runs(*PAGED_TABLE_IDS).select("doc_id", "court")
    return landing.join_runs(
        "payloads",
        landing.by_page("payloads").filter(landing.scan_filter or "true"),
        runs,
    )


def response_pages(landing: Landing) -> DataFrame:
    """Return ``doc_id``, ``seq`` and ``html`` for every page of the paginated courts, deduplicated."""
    return extract_page_fragments(paged_payloads(landing))


def decode_cells(pages: DataFrame, save_folder: str | None = None) -> DataFrame:
    """Decode cells with character references, and overwrite the :func:`unknown_references` table in ``save_folder``."""
    cells = materialize(decode_cell_references(pages, RESPONSE_KEY), "decoded-cells")
    unknown = cells.selectExpr("*", "explode(unknown) AS reference").groupBy(
        "reference"
    )
    counts = unknown.agg(
        *to_columns(
            "count(*) AS occurrences",
            "min(struct(doc_id, seq, row_no, col_no)) AS first_cell",
        )
    )
    replace_table(
        counts,
        _unknown_references_folder(
            save_folder or new_folder_path(pages.sparkSession, "references")
        ),
    )
    return cells.selectExpr("* EXCEPT (unknown)", "size(unknown) AS unknown_count")


def unknown_references(spark: SparkSession, save_folder: str) -> DataFrame:
    """Read each ``reference`` that could not be decoded, with its ``occurrences`` and the ``first_cell`` containing it."""
    return read_table(spark, _unknown_references_folder(save_folder))


def markup_element_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element of the landed process pages and responses, with its parent and depth for hierarchy queries."""
    landing = Landing(spark, data_dir)
    process_pages = landing.by_page("process_pages").dropDuplicates(["fetch_id"])
    process_elements = element_tree(process_pages, ["fetch_id"]).selectExpr(
        "'PROCESS' AS page_kind",
        "fetch_id AS page_id",
        "0 AS seq",
        "* EXCEPT (fetch_id)",
    )
    return process_elements.union(
        element_tree(response_pages(landing), RESPONSE_KEY).selectExpr(
            "'RESPONSE'", "*"
        )
    )


def response_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table row in the paginated responses with its cell texts, including nested tables at any depth."""
    return table_rows(response_pages(Landing(spark, data_dir)), RESPONSE_KEY)


def response_references(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Decode the paginated responses' cells that contain character references, and save counts of unknown references."""
    return decode_cells(response_pages(Landing(spark, data_dir)), save_folder)


def _unknown_references_folder(save_folder: str) -> str:
    return f"{save_folder}/_tables/unknown_references"
