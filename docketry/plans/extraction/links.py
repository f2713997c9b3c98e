"""Extract document links from Acre's index page."""

from pyspark.sql import DataFrame, SparkSession

from docketry.functions import html, references
from docketry.functions.sql import with_columns_once, let
from docketry.sources.landing import Landing


def parse_index_rows(pages: DataFrame) -> DataFrame:
    """Parse each page into a ``rows`` array holding each table row's ``row_no``, bold ``label`` and link ``hrefs``."""
    label_expr = let(
        "bold", f"get({html.contents('tr', 'strong')}, 0)", html.extract_text("bold")
    )
    hrefs_expr = (
        f"transform({html.elements('tr', 'a')}, a -> {html.get_attribute('a', 'href')})"
    )
    rows_expr = f"""transform({html.contents(references.normalize_references('html'), 'tr')}, (tr, i) ->
        named_struct('row_no', i, 'label', {label_expr}, 'hrefs', {hrefs_expr}))"""
    return with_columns_once(pages, rows=rows_expr).select("doc_id", "rows")


def pdf_link_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tjac run, return the first link in the first index row whose label contains the run's entity code.

    A ``match_count`` above 1 means the match is ambiguous: the code may be a substring of another entity's label.
    """
    landing = Landing(spark, data_dir)
    matches_expr = "filter(rows, r -> contains(r.label, entity_code) AND get(r.hrefs, 0) IS NOT NULL)"
    runs = landing.runs("tjac")
    runs_with_matches = with_columns_once(
        parse_index_rows(landing.for_parsing("index_pages")).join(
            runs, "doc_id", "right"
        ),
        matches=matches_expr,
    )
    return runs_with_matches.selectExpr(
        "doc_id",
        "entity_code",
        "get(matches, 0).hrefs[0] AS href",
        "get(matches, 0).row_no AS row_no",
        "CAST(coalesce(array_size(matches), 0) AS BIGINT) AS match_count",
    )


def index_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty link in the index pages' table rows, numbered in page order, with its row's label."""
    return extract_page_links(Landing(spark, data_dir).for_parsing("index_pages"))


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``link_no``, ``row_no``, ``href`` and ``row_label`` for each link in the pages' table rows."""
    links_expr = """flatten(transform(rows, r -> transform(filter(r.hrefs, href -> href <> ''), href ->
        named_struct('row_no', r.row_no, 'href', href, 'row_label', r.label))))"""
    return (
        parse_index_rows(pages)
        .selectExpr("doc_id", f"posexplode({links_expr}) AS (link_no, link)")
        .selectExpr("doc_id", "link_no", "link.*")
    )
