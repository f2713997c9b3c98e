"""Parse the landed responses of paginated lists: ``doc_id, seq, start_row, body, landed_at``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from docketry.functions import envelopes, html, references
from docketry.functions.sql import with_columns_once, case_when, literal
from docketry.operators.joins import lookup
from docketry.reasons import Reason

RESPONSE_KEY = ("doc_id", "seq")
SEARCH = "SEARCH"
OK = "OK"

# The outermost table rows of a parsed page, each including any tables nested in its cells.
OUTER_ROWS = html.outer_elements("fragment", "tr")


def distinct_pages(payloads: DataFrame) -> DataFrame:
    """Drop the initial search response and deduplicate the rest. Supports batch and streaming DataFrames."""
    return payloads.filter("seq > 0").dropDuplicates(list(RESPONSE_KEY))


def open_responses(payloads: DataFrame, update_id_expr: str) -> DataFrame:
    """Add the HTML ``fragment`` of the update identified by ``update_id_expr``, and the response's ``verdict``."""
    verdict = _verdict_expr(envelopes.is_malformed("envelope"), "fragment = ''")
    parsed = with_columns_once(payloads, envelope=envelopes.parse("body"))
    with_fragment = with_columns_once(
        parsed, fragment=envelopes.fragment("envelope", update_id_expr)
    )
    return with_fragment.selectExpr("* EXCEPT (envelope)", f"{verdict} AS verdict")


def summarize_responses(
    payloads: DataFrame, runs: DataFrame, update_ids: Mapping[str, str]
) -> DataFrame:
    """Replace each response body with summary statistics and join it to its run. Duplicates are kept.

    ``update_ids`` maps each court to the id of the update that holds its rows. Fragment lengths are computed for all
    of these courts before the join, so bodies never have to be shuffled to determine their court.
    """
    return _classify_responses(
        lookup(_extract_response_stats(payloads, update_ids), runs, ["doc_id"])
    )


def summarize_court_responses(
    payloads: DataFrame, court: str, update_id: str
) -> DataFrame:
    """Compute the statistics of :func:`summarize_responses` assuming a single court, without joining to runs."""
    return _classify_responses(
        _extract_response_stats(payloads, {court: update_id}).selectExpr(
            "*", f"{literal(court)} AS court"
        )
    )


def explode_page_rows(pages: DataFrame, rows_expr: str) -> DataFrame:
    """Explode the array ``rows_expr`` of each parsed page into ``tr``, numbered by ``row_no`` across the whole list.

    An invalid page yields one row with a null ``row_no`` and its verdict as ``page_reason``.
    """
    return (
        pages.selectExpr(
            "* EXCEPT (fragment)",
            f"{references.normalize_references('fragment')} AS fragment",
        )
        .selectExpr(
            *RESPONSE_KEY,
            "start_row",
            "landed_at",
            "verdict",
            f"posexplode_outer({rows_expr}) AS (i, tr)",
        )
        .filter(f"i IS NOT NULL OR verdict <> '{OK}'")
        .selectExpr(
            *RESPONSE_KEY,
            "CAST(start_row AS BIGINT) + i AS row_no",
            "landed_at",
            f"nullif(verdict, '{OK}') AS page_reason",
            "tr",
        )
    )


def _extract_response_stats(
    payloads: DataFrame, update_ids: Mapping[str, str]
) -> DataFrame:
    fragment_lengths = ", ".join(
        f"{literal(court)}, length({envelopes.fragment('envelope', literal(update_id))})"
        for court, update_id in update_ids.items()
    )
    return with_columns_once(payloads, envelope=envelopes.parse("body")).selectExpr(
        "* EXCEPT (body, envelope)",
        "coalesce(length(body), 0) AS body_chars",
        f"{envelopes.is_malformed('envelope')} AS malformed",
        f"map({fragment_lengths}) AS lengths",
        f"{envelopes.total_records('envelope')} AS total_records",
    )


def _classify_responses(response_stats: DataFrame) -> DataFrame:
    return response_stats.selectExpr(
        "* EXCEPT (lengths)",
        "lengths[court] AS fragment_chars",
        f"{_verdict_expr('malformed', 'coalesce(lengths[court], 0) = 0')} AS verdict",
    )


def _verdict_expr(is_malformed: str, is_fragment_missing: str) -> str:
    verdicts = {
        Reason.ENVELOPE_MALFORMED: is_malformed,
        SEARCH: "seq < 1",
        Reason.ENVELOPE_MISSING: is_fragment_missing,
    }
    return case_when(verdicts, otherwise=OK)
