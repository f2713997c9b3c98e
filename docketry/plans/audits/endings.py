"""Run completeness check for the courts whose lists land in multiple parts.

A truncated list is indistinguishable from one whose last claims were paid. Each site signals the end of its list
differently, and the *parts* up to that point are numbered from 1:

- tjam: grid rows, up to the highest landed, once two consecutive scroll batches have the same last row.
- tjmg: usable pages, as many as are needed to hold the total reported by the search response.
- tjms: usable pages, up to the first well-formed page without a result table.

Parts are counted with partial aggregation before the shuffle, so a very long run does not cause skew.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.courts import PAGED_TABLE_IDS, tjmg, tjms
from docketry.functions.sql import case_when
from docketry.operators.joins import lookup
from docketry.operators.responses import OK, summarize_responses
from docketry.session import run_concurrently
from docketry.sources.landing import Landing
from docketry.workspace import materialize

WHOLE = "WHOLE"

_VERDICT = case_when(
    {"NO_END": "part_count IS NULL", WHOLE: "landed_parts = part_count"},
    "PARTS_MISSING",
)


def run_endings(landing: Landing) -> DataFrame:
    """Return each run's expected ``part_count`` (null while its end is unknown), ``landed_parts`` and ``verdict``.

    Duplicate parts are counted once, and parts past the end are ignored. A run with no landed data is NO_END.
    """
    cells = landing.landed_by("grid_cells", "tjam")
    pages = landing.landed_by("payloads", *PAGED_TABLE_IDS)
    response_summary = summarize_responses(
        pages, landing.runs(*PAGED_TABLE_IDS), PAGED_TABLE_IDS
    )
    batches, responses = run_concurrently(
        landing.spark,
        lambda: materialize(
            cells.groupBy("doc_id", "batch_no").agg(F.max("row_no").alias("last_row")),
            "batch-ends",
        ),
        lambda: materialize(response_summary, "response-facts"),
    )
    per_court = (
        _dashboard_parts_and_ends(cells, batches),
        _stated_total_parts_and_ends(responses.filter("court = 'tjmg'")),
        _end_marker_parts_and_ends(responses.filter("court = 'tjms'")),
    )
    parts, expected = (reduce(DataFrame.unionByName, dfs) for dfs in zip(*per_court))
    in_range = lookup(parts.distinct(), expected, ["doc_id"], "left").filter(
        "part > 0 AND (part > part_count) IS NOT TRUE"
    )
    return (
        landing.runs("tjam", *PAGED_TABLE_IDS)
        .join(expected, "doc_id", "left")
        .join(in_range.groupBy("doc_id").count(), "doc_id", "left")
        .selectExpr(
            "doc_id", "court", "part_count", "coalesce(count, 0) AS landed_parts"
        )
        .selectExpr("*", f"{_VERDICT} AS verdict")
    )


def _dashboard_parts_and_ends(
    cells: DataFrame, batches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    next_batches = batches.selectExpr("doc_id", "batch_no - 1L AS batch_no", "last_row")
    ended = (
        batches.join(next_batches, next_batches.columns, "left_semi")
        .select("doc_id")
        .distinct()
    )
    expected = (
        batches.groupBy("doc_id")
        .agg(F.expr("greatest(max(last_row), 0L) AS part_count"))
        .join(ended, "doc_id")
    )
    return cells.selectExpr("doc_id", "row_no AS part"), expected


def _stated_total_parts_and_ends(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    size = tjmg.PAGE_SIZE
    valid_pages = responses.filter(f"verdict = '{OK}' AND start_row % {size} = 0")
    searches = responses.filter("seq = 0 AND total_records >= 0").groupBy("doc_id")
    expected = searches.agg(
        F.expr(
            f"max(total_records DIV {size} + if(total_records % {size} > 0, 1, 0)) AS part_count"
        )
    )
    return (
        valid_pages.selectExpr("doc_id", f"start_row DIV {size} + 1 AS part"),
        expected,
    )


def _end_marker_parts_and_ends(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid_pages = responses.filter(f"verdict = '{OK}'").selectExpr(
        "doc_id", "seq AS part"
    )
    return valid_pages, tjms.find_end_markers(responses).selectExpr(
        "doc_id", "end_seq - 1L AS part_count"
    )
