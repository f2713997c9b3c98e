"""Change detection between two crawls of the administrator's site, to determine which documents to fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.sql import case_when
from docketry.operators.joins import lookup
from docketry.plans.creditors.harvest import parse_list_entries, parse_process_details
from docketry.plans.creditors.processes import DOCUMENT_NAME
from docketry.sinks.tables import read_table, replace_table
from docketry.sources.landing import Landing
from docketry.workspace import materialize, new_folder_path


def compare_crawls(
    old_crawl: DataFrame, new_crawl: DataFrame, parsed_pages: DataFrame
) -> DataFrame:
    """Return ``change_type``, ``old_link`` and ``new_link`` for each process ``href`` and cleaned ``doc_name``.

    Both crawls have one row per document, with columns ``href``, ``doc_name``, ``link`` and ``place``. Duplicate names
    within a process are resolved by keeping the highest ``place``. ``parsed_pages`` must have exactly one row for each
    ``href`` whose page was parsed successfully in the new crawl.
    """
    change_type = case_when(
        {
            "ADDED": "old_link IS NULL",
            "UNCHANGED": "old_link = new_link",
            "RELINKED": "new_link IS NOT NULL",
            "WITHDRAWN": "was_read",
        },
        otherwise="UNCHECKED",
    )
    joined = _latest_document_links(old_crawl, "old_link").join(
        _latest_document_links(new_crawl, "new_link"), ["href", "doc_name"], "full"
    )
    return lookup(
        joined, parsed_pages.selectExpr("href", "true AS was_read"), ["href"], "left"
    ).selectExpr(
        "href", "doc_name", f"{change_type} AS change_type", "old_link", "new_link"
    )


def documents_to_fetch(spark: SparkSession, save_folder: str) -> DataFrame:
    """Read the ADDED and RELINKED documents saved by the latest comparison."""
    return read_table(spark, _fetch_list_folder(save_folder))


def crawl_changes(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Detect the documents added, relinked or withdrawn in the new crawl, and save the list of those to fetch.

    The old crawl is ``processes`` joined with ``process_docs``; the new one is parsed from its landed pages. Processes
    are matched by link, regardless of title. If a process's page is missing or an error page, its documents are
    UNCHECKED.
    """
    landing = Landing(spark, data_dir)
    processes = (
        landing.table("processes")
        .filter("href <> ''")
        .select("process_id", "href")
        .distinct()
    )
    documents = landing.table("process_docs").withColumnRenamed("href", "link")
    old_crawl = lookup(documents, processes, ["process_id"]).selectExpr(
        "*", "struct(process_id, doc_no) AS place"
    )

    listed_hrefs = (
        parse_list_entries(landing.for_parsing("process_list_pages"))
        .select("href")
        .distinct()
    )
    pages = materialize(
        parse_process_details(landing.for_parsing("process_pages")).join(
            listed_hrefs, "href"
        ),
        "listed-pages",
    )
    new_crawl = pages.selectExpr(
        "href", "posexplode(documents) AS (place, document)"
    ).selectExpr("href", "place", "document.doc_name", "document.doc_href AS link")
    changes = materialize(
        compare_crawls(old_crawl, new_crawl, pages.filter("title IS NOT NULL")),
        "crawl-changes",
    )
    to_fetch = changes.filter("change_type IN ('ADDED', 'RELINKED')")
    replace_table(
        to_fetch, _fetch_list_folder(save_folder or new_folder_path(spark, "processes"))
    )
    return changes


def _latest_document_links(documents: DataFrame, link_alias: str) -> DataFrame:
    grouped = documents.filter("link <> ''").groupBy(
        "href", F.expr(f"{DOCUMENT_NAME} AS doc_name")
    )
    return grouped.agg(F.max_by("link", "place").alias(link_alias))


def _fetch_list_folder(save_folder: str) -> str:
    return f"{save_folder}/_tables/documents_to_fetch"
