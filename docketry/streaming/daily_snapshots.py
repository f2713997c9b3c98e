"""Streaming job that updates the daily snapshots from runs, dashboard cells and responses arriving in any order."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import tjam, tjmg, tjms
from docketry.operators.joins import (
    NUM_SALT_BUCKETS,
    build_id_filter,
    lookup,
    filter_by_ids,
)
from docketry.operators.responses import RESPONSE_KEY, distinct_pages
from docketry.operators.snapshots import SNAPSHOT_KEY
from docketry.operators.tasks import repartition_across_cores
from docketry.plans.extraction.dispatch import (
    SNAPSHOT_DATE,
    ready_runs,
    get_rejected_runs,
)
from docketry.plans.extraction.unified import (
    LISTING_COLUMNS,
    add_line_numbers,
    to_common_schema,
)
from docketry.reasons import Reason
from docketry.session import run_concurrently
from docketry.sinks.snapshots import SnapshotTable
from docketry.sinks.tables import AppendTable, ReplaceByKeyTable
from docketry.sources.landing import Landing
from docketry.streaming.expiring import EVENT_TIME, HORIZON_HOURS, ExpiringJob
from docketry.workspace import IterationTable

COURTS = ("tjam", "tjmg", "tjms")
SCHEMA = """court STRING, entity_code STRING, snapshot_date DATE, line_no BIGINT, doc_id BIGINT,
    claim_no STRING, nature STRING, claim_status STRING, amount DECIMAL(18,2)"""

_CELL_KEY = ("doc_id", "batch_no", "row_no", "col_no")


class DailySnapshots(ExpiringJob):
    """Maintain one snapshot per entity and day, from that day's latest run. Each source has its own inbox subfolder.

    A stream-stream join matches cells and responses to their run, whichever arrives first. The run determines the
    layout, so a page is parsed only once it is matched. Snapshots affected by a micro-batch are renumbered and
    republished.
    """

    skips_backlog = True

    def __init__(
        self,
        landing: Landing,
        folder: str | None = None,
        inbox: str | None = None,
        horizon_hours: int = HORIZON_HOURS,
    ):
        super().__init__(landing, folder, inbox, horizon_hours)
        self.table = SnapshotTable(self.spark, f"{self.folder}/table", SCHEMA)
        self._cells = AppendTable(self.spark, f"{self.folder}/cells")
        self._page_rows = AppendTable(self.spark, f"{self.folder}/page_rows")
        self._held_back = ReplaceByKeyTable(
            self.spark, f"{self.folder}/held_back", ["doc_id"]
        )
        self._ready = IterationTable("ready-runs")
        self._clean = IterationTable("clean-rows")

    def inboxes(self) -> dict[str, str]:
        """Return the input folders for runs, cells and responses."""
        return {
            source: f"{self.inbox}/{source}"
            for source in ("listing_runs", "grid_cells", "payloads")
        }

    def result(self) -> DataFrame:
        """Return the rows of all snapshots."""
        return self.table.read()

    def held_back(self) -> DataFrame:
        """Return ``doc_id``, ``court`` and ``reason`` for rejected runs and for data whose run has not arrived yet."""
        return self._held_back.read()

    def through_state(
        self, runs: DataFrame, cells: DataFrame, payloads: DataFrame
    ) -> DataFrame:
        """Join raw rows to their run to add its court. Salting spreads a large run across tasks and state stores."""
        salted = _union_raw_rows(cells, payloads).selectExpr(
            "*", f"pmod(hash(row_no, seq), {NUM_SALT_BUCKETS}) AS salt"
        )
        replicated_runs = runs.filter(F.col("court").isin(*COURTS)).selectExpr(
            "doc_id AS run_id",
            "court",
            f"{EVENT_TIME} AS run_time",
            f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS run_salt",
        )
        horizon = f"INTERVAL {self.horizon_hours} HOURS"
        join_condition = f"""doc_id = run_id AND salt = run_salt
            AND {EVENT_TIME} >= run_time - {horizon} AND {EVENT_TIME} <= run_time + {horizon}"""
        joined = salted.join(replicated_runs, F.expr(join_condition))
        return joined.selectExpr(
            "* EXCEPT (salt, run_id, run_time, run_salt)", "seq IS NULL AS is_cell"
        )

    def without_state(self, runs: DataFrame) -> DataFrame:
        """Return the unparsed pages of the given runs whose run record has arrived.

        Pages are selected by key first, so their bodies go through only one join. Cells are not returned because they
        are read directly from the inbox.
        """
        id_filter = build_id_filter(runs, "doc_id") or "true"
        listed_runs = (
            self.arrived("listing_runs")
            .join(runs, "doc_id", "left_semi")
            .select("doc_id", "court")
            .distinct()
        )
        pages = self.arrived("payloads").filter(id_filter).filter("seq > 0")
        pending_keys = lookup(
            pages.select(*RESPONSE_KEY).distinct(), listed_runs, ["doc_id"]
        )
        if self._page_rows.exists():
            parsed_keys = (
                self._page_rows.read()
                .filter(id_filter)
                .selectExpr("doc_id", "page_no AS seq")
            )
            pending_keys = pending_keys.join(
                parsed_keys.distinct(), list(RESPONSE_KEY), "left_anti"
            )
        return pages.join(pending_keys.hint("shuffle_hash"), list(RESPONSE_KEY))

    def absorb(self, rows: DataFrame, runs: DataFrame) -> None:
        """Append the cells of active runs and all parsed page rows, then publish the affected snapshots.

        Duplicates in the appended rows do not affect the result.
        """
        listed_runs = (
            self.arrived("listing_runs").distinct().selectExpr("*", SNAPSHOT_DATE)
        )
        affected_runs = listed_runs.join(runs, "doc_id", "left_semi")
        candidate_runs = listed_runs.filter(F.col("court").isin(*COURTS)).join(
            affected_runs, list(SNAPSHOT_KEY), "left_semi"
        )
        unlisted_runs = runs.join(listed_runs, "doc_id", "left_anti").selectExpr(
            "doc_id", f"'{Reason.RUN_NOT_LISTED}' AS reason"
        )
        held_back = get_rejected_runs(affected_runs, self.landing).unionByName(
            unlisted_runs, allowMissingColumns=True
        )
        latest_runs = (
            ready_runs(candidate_runs, self.landing)
            .join(runs, "doc_id")
            .select(*listed_runs.columns, "is_old")
        )
        pages = repartition_across_cores(
            rows.drop(*_CELL_KEY[1:], "cell_text", "is_cell"), *RESPONSE_KEY
        )
        runs_to_publish, *_ = run_concurrently(
            self.spark,
            lambda: self._ready.replace(latest_runs),
            lambda: self._cells.write(
                rows.filter("court = 'tjam' AND is_cell").select(
                    *_CELL_KEY, "cell_text"
                )
            ),
            lambda: self._page_rows.write(_parse_pages(distinct_pages(pages))),
            lambda: self._held_back.write(held_back, keys=runs),
        )
        if not runs_to_publish.isEmpty():
            valid_rows = self._clean.replace(self._clean_rows(runs_to_publish))
            self.table.publish(
                add_line_numbers(valid_rows, runs_to_publish, LISTING_COLUMNS),
                snapshots=runs_to_publish,
            )
        for table in (self._cells, self._page_rows, self._held_back):
            table.compact()

    def _clean_rows(self, runs: DataFrame) -> DataFrame:
        active_cells = filter_by_ids(
            self._cells.read(), runs.filter("court = 'tjam' AND NOT is_old"), "doc_id"
        )
        expired_cells = filter_by_ids(
            self.arrived("grid_cells"),
            runs.filter("court = 'tjam' AND is_old"),
            "doc_id",
        )
        cells = active_cells.union(expired_cells.select(*active_cells.columns))
        page_rows = filter_by_ids(
            self._page_rows.read(), runs.filter("court <> 'tjam'"), "doc_id"
        )
        end_pages = (
            page_rows.filter("row_no IS NULL")
            .groupBy("doc_id")
            .agg(F.expr("min(page_no) AS end_page"))
        )
        paged_rows = (
            lookup(page_rows, end_pages, ["doc_id"], "left")
            .filter("(page_no < end_page) IS NOT FALSE")
            .drop("end_page")
        )
        dashboard_rows = to_common_schema(
            tjam.LAYOUT, tjam.LAYOUT.clean(tjam.parse(cells)), LISTING_COLUMNS
        )
        return dashboard_rows.unionByName(paged_rows.distinct())


def stream_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    save_folder: str | None = None,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Stream all runs, scroll batches and responses into the daily snapshots of the dashboard and paged courts.

    A run and its data are joined in the stream if they arrive within ``horizon_hours``, and by a batch query otherwise.
    """
    return DailySnapshots(
        Landing(spark, data_dir), save_folder, horizon_hours=horizon_hours
    ).backfill()


def _union_raw_rows(cells: DataFrame, payloads: DataFrame) -> DataFrame:
    return cells.unionByName(payloads.filter("seq > 0"), allowMissingColumns=True)


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page independently into valid rows. A page that ends its list yields a row with a null ``row_no``."""
    tjmg_pages, tjms_pages = (
        pages.filter(f"court = '{court}'") for court in ("tjmg", "tjms")
    )
    is_valid_or_end_marker = f"reason IS NULL OR reason = '{Reason.ENVELOPE_MISSING}'"
    parsed_by_layout = (
        (tjmg.LAYOUT, tjmg.parse(tjmg_pages).filter("reason IS NULL")),
        (
            tjms.LAYOUT,
            tjms.parse_rows(tjms.extract_fragments(tjms_pages)).filter(
                is_valid_or_end_marker
            ),
        ),
    )
    return reduce(
        DataFrame.union,
        (
            to_common_schema(layout, df, LISTING_COLUMNS)
            for layout, df in parsed_by_layout
        ),
    )
