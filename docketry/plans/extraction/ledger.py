"""Export all courts with row count reconciliation, committing only if every landed row is accounted for.

The input and each of the four row categories are counted independently. The totals are observed metrics collected
by the jobs that write the rows, so they need no extra pass and describe exactly what was written.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docketry.courts import LAYOUTS, split_landing_by_court
from docketry.courts.layout import Layout
from docketry.functions.sql import alias_exprs, to_columns
from docketry.session import run_concurrently
from docketry.sinks.tables import CommitLog
from docketry.sources.landing import Landing
from docketry.workspace import materialize, new_folder_path

ROW_CATEGORIES = ("clean_rows", "rejected_rows", "rejected_table_rows", "dropped_rows")
COUNT_COLUMNS = ("input_rows", *ROW_CATEGORIES)

_PARSED_ROW_COUNT_EXPRS = {
    "clean_rows": "if(reason IS NULL, 1, 0)",
    "rejected_rows": "if(reason IS NOT NULL AND row_no IS NOT NULL, 1, 0)",
}
_LOG = logging.getLogger(__name__)


class UnbalancedLedgerError(RuntimeError):
    """Raised when a court's or run's category counts do not sum to its input, meaning a parser lost or added rows."""


def exported_table(spark: SparkSession, save_folder: str, name: str) -> DataFrame:
    """Read ``ledger``, ``totals``, ``quarantine`` or a court's clean rows from the latest committed export."""
    table_path = f"{_export_commit_log(spark, save_folder).latest_folder()}/{name}"
    return (
        spark.read.parquet(f"{table_path}/is_clean=true").drop("reason")
        if name in LAYOUTS
        else spark.read.parquet(table_path)
    )


def extraction_ledger(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Export all courts' clean rows and rejects as tables, and return the reconciled row counts for each run.

    Each row is clean, rejected, part of a rejected table, or dropped (e.g. titles, footers and rows after an end
    marker). The job fails unless these counts sum to the input count for every court and every run. On failure,
    the previous export remains current.
    """
    landing = Landing(spark, data_dir)
    commit_log = _export_commit_log(
        spark, save_folder or new_folder_path(spark, "ledger")
    )
    landing_by_court = split_landing_by_court(landing, LAYOUTS.values())
    with commit_log.new_load(is_whole=True) as load:
        tasks = (
            partial(_export, layout, landing_by_court[court], f"{load.path}/{court}")
            for court, layout in LAYOUTS.items()
        )
        row_counts, rejects, totals = zip(*run_concurrently(spark, *tasks))
        run_counts = (
            reduce(DataFrame.unionByName, row_counts)
            .groupBy("doc_id")
            .agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS))
        )
        tables = {
            "ledger": landing.runs(*LAYOUTS)
            .select("doc_id", "court")
            .join(run_counts, "doc_id", "left")
            .fillna(0),
            "quarantine": reduce(DataFrame.union, rejects),
            "totals": spark.createDataFrame(totals)
            .select("court", *COUNT_COLUMNS)
            .coalesce(1),
        }
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{load.path}/{name}")
                for name, df in tables.items()
            ),
        )
        ledger = spark.read.parquet(f"{load.path}/ledger")
        for run in ledger.filter(f"input_rows <> {' + '.join(ROW_CATEGORIES)}").take(1):
            raise UnbalancedLedgerError(
                f"The rows of a run do not add up: {run.asDict()}"
            )
    return ledger


def _export(
    layout: Layout, landing: Landing, folder: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Read the court's raw data once and write its rows. Returns counts by ``doc_id``, the rejects and the totals."""
    count_spec = layout.census
    unit_metrics = Observation()
    row_metrics = Observation()
    units_with_counts = count_spec.open(
        landing.units(layout.source, layout.court)
    ).selectExpr("*", *alias_exprs(count_spec.counts))
    units = materialize(
        _observe_counts(
            units_with_counts, unit_metrics, {name: name for name in count_spec.counts}
        ),
        f"{layout.court}-units",
    )
    parsed = count_spec.parse(units.drop(*count_spec.counts)).selectExpr(
        *layout.key, *layout.headings, "reason"
    )
    flagged_rows = _observe_counts(
        parsed, row_metrics, _PARSED_ROW_COUNT_EXPRS
    ).selectExpr("*", "reason IS NULL AS is_clean")
    flagged_rows.write.parquet(folder, partitionBy="is_clean")

    totals = {"court": layout.court} | unit_metrics.get | row_metrics.get
    _LOG.info("Exported %s", totals)
    if totals["input_rows"] != sum(totals[name] for name in ROW_CATEGORIES):
        raise UnbalancedLedgerError(f"The rows of a court do not add up: {totals}")
    if not totals["clean_rows"]:
        parsed.limit(0).write.parquet(f"{folder}/is_clean=true")

    written = landing.spark.read.schema(flagged_rows.schema).parquet(folder)
    row_counts = units.select("doc_id", *count_spec.counts).unionByName(
        written.selectExpr("doc_id", *alias_exprs(_PARSED_ROW_COUNT_EXPRS)),
        allowMissingColumns=True,
    )
    return row_counts, layout.rejects(written.filter("NOT is_clean")), totals


def _observe_counts(
    rows: DataFrame, observation: Observation, count_exprs: dict[str, str]
) -> DataFrame:
    return rows.observe(
        observation,
        *to_columns(
            *(f"coalesce(sum({expr}), 0) {name}" for name, expr in count_exprs.items())
        ),
    )


def _export_commit_log(spark: SparkSession, save_folder: str) -> CommitLog:
    return CommitLog(spark, f"{save_folder}/_tables/export")
