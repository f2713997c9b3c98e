"""Parsers from raw data to debt lists, one module per court. To add a court, define its layout and register it here."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame

from docketry.courts import tjac, tjal, tjam, tjap, tjmg, tjms, tjsp
from docketry.courts.layout import Layout
from docketry.session import run_concurrently
from docketry.sources.landing import Landing
from docketry.workspace import materialize

LAYOUTS = {
    module.LAYOUT.court: module.LAYOUT
    for module in (tjac, tjal, tjam, tjap, tjmg, tjms, tjsp)
}
RAW_TABLES = frozenset(layout.source for layout in LAYOUTS.values())

# Maps each court with a paginated list to the id of the XML update element that contains a page's rows.
PAGED_TABLE_IDS = {module.LAYOUT.court: module.TABLE_ID for module in (tjmg, tjms)}


def parse_and_union_courts(
    landing: Landing,
    transform: Callable[[Layout, DataFrame], DataFrame],
    layouts: Collection[Layout] = LAYOUTS.values(),
) -> DataFrame:
    """Parse the courts concurrently, apply ``transform`` to each one's rows, and union the materialized results.

    Each raw row is shuffled and parsed once. Separate jobs start much faster than a single plan over all courts, in
    which every task would include all the parsers.
    """
    landing_by_court = split_landing_by_court(landing, layouts)

    def process_court(layout: Layout) -> DataFrame:
        return materialize(
            transform(layout, layout.read(landing_by_court[layout.court])), layout.court
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            landing.spark, *(partial(process_court, layout) for layout in layouts)
        ),
    )


def split_landing_by_court(
    landing: Landing, layouts: Collection[Layout]
) -> dict[str, Landing]:
    """Partition the landing data by court, so that courts sharing a raw table do not each shuffle it."""
    runs = landing.runs().selectExpr("*", "court AS part")
    return landing.in_parts(runs, {layout.court: layout.source for layout in layouts})
