"""Extract processes, titles and document links from the crawled pages of the administrator's site."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import html, references
from docketry.functions.sql import with_columns_once, case_when
from docketry.operators.joins import lookup
from docketry.sinks.tables import LOAD_NO, CommitLog
from docketry.sources.landing import Landing
from docketry.workspace import materialize, new_folder_path

# HTML ids and CSS classes of the process table and its links, and of a process page's heading and documents tab.
LIST_ID = "DataTables_Table_0"
ENTRY_CLASSES = ("text-left", "btn-processo")
TITLE_CLASS = "title-custom"
DOCUMENTS_ID = "tabs-ta1"

ENTRY_KEY = ("page_no", "link_no")


def parse_list_entries(list_pages: DataFrame) -> DataFrame:
    """Extract every process link from the latest fetch of each list page, deriving ``process_id`` from its position."""
    entry_selector = "".join(map(html.has_class, ENTRY_CLASSES))
    steps = (partial(html.contents, tag="tbody"), partial(html.contents, tag="tr"))
    links = _select_descendants(
        LIST_ID, *steps, partial(html.elements, tag="a", selector=entry_selector)
    )
    pages = _get_latest_fetches(
        list_pages,
        "page_no",
        hrefs=f"transform({links}, link -> {html.get_attribute('link', 'href')})",
    )
    return pages.selectExpr(
        "page_no", "posexplode(hrefs) AS (link_no, href)"
    ).selectExpr("*", "shiftleft(CAST(page_no AS BIGINT), 32) + link_no AS process_id")


def parse_process_details(process_pages: DataFrame) -> DataFrame:
    """Extract ``title`` and ``documents`` from the latest fetch of each ``href``."""
    links = _select_descendants(
        DOCUMENTS_ID, partial(html.contents, tag="p"), partial(html.elements, tag="a")
    )
    document_struct = f"struct({html.extract_text('link')} AS doc_name, {html.get_attribute('link', 'href')} AS doc_href)"
    headings = html.contents("html", "h3", html.has_class(TITLE_CLASS))
    return _get_latest_fetches(
        process_pages.filter("href <> ''"),
        "href",
        title=f"get(transform({headings}, heading -> {html.extract_text('heading')}), 0)",
        documents=f"transform({links}, link -> {document_struct})",
    )


def harvested_table(spark: SparkSession, save_folder: str, name: str) -> DataFrame:
    """Read ``processes``, ``process_docs`` or ``incomplete_entries`` as saved by the latest harvest."""
    return _harvest_commit_log(spark, save_folder).read(name).drop(LOAD_NO)


def process_page_harvest(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Extract processes and document links from a crawl's pages, returning one row per list entry and document.

    An entry without documents yields one row with ``doc_no`` -1. Text is not trimmed. The ``processes`` and
    ``process_docs`` tables are overwritten in the same commit as ``incomplete_entries``, which lists the entries
    flagged NO_LINK, NO_PAGE or NO_TITLE. No pages are fetched.
    """
    landing = Landing(spark, data_dir)
    details = parse_process_details(landing.for_parsing("process_pages"))
    entries = lookup(
        parse_list_entries(landing.for_parsing("process_list_pages")),
        details,
        ["href"],
        "left",
    )
    entries = materialize(entries, "process-entries")
    document_rows = entries.selectExpr(
        "*", "posexplode_outer(documents) AS (doc_no, document)"
    ).selectExpr(
        *ENTRY_KEY,
        "coalesce(doc_no, -1) AS doc_no",
        "process_id",
        "href",
        "title",
        "document.*",
    )
    reason = case_when(
        {
            "NO_LINK": "coalesce(href, '') = ''",
            "NO_PAGE": "documents IS NULL",
            "NO_TITLE": "title IS NULL",
        }
    )
    validated_entries = entries.selectExpr(
        *ENTRY_KEY, "process_id", f"{reason} AS reason"
    )
    _harvest_commit_log(
        spark, save_folder or new_folder_path(spark, "processes")
    ).restate(
        {
            "processes": entries.select("process_id", "page_no", "href", "title"),
            "process_docs": document_rows.filter("doc_no >= 0").selectExpr(
                "process_id", "doc_no", "doc_name", "doc_href href"
            ),
            "incomplete_entries": validated_entries.filter("reason IS NOT NULL"),
        }
    )
    return document_rows


def _select_descendants(element_id: str, *steps: Callable[[str], str]) -> str:
    """Build a SQL expression that starts at the given element and flat-maps each step over the previous matches."""
    matches = html.select_inner_html("html", html.attribute_matches("id", element_id))
    for step in steps:
        matches = f"flatten(transform({matches}, parent -> {step('parent')}))"
    return matches


def _get_latest_fetches(fetches: DataFrame, key: str, **fields: str) -> DataFrame:
    """Return the fields of each key's latest successful fetch. They are parsed first to avoid shuffling raw HTML."""
    pages = fetches.filter("html IS NOT NULL").withColumn(
        "html", F.expr(references.normalize_references("html"))
    )
    parsed = with_columns_once(pages, **fields)
    return (
        parsed.groupBy(key)
        .agg(F.max_by(F.struct(*fields), "fetch_id").alias("last"))
        .select(key, "last.*")
    )


def _harvest_commit_log(spark: SparkSession, save_folder: str) -> CommitLog:
    return CommitLog(spark, f"{save_folder}/_tables/harvest")
