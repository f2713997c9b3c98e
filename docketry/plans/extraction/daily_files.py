"""Write a court's debt lists as one Latin-1 CSV file per entity and day."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts.layout import Layout
from docketry.functions import csv_text, text
from docketry.operators.ordering import BLOCK
from docketry.plans.extraction.dispatch import get_rejected_runs
from docketry.reasons import Reason
from docketry.session import run_concurrently
from docketry.sinks.files import write_csv_files, write_files
from docketry.sinks.tables import ReplaceByKeyTable, quarantine_table
from docketry.sources.landing import Landing
from docketry.sources.save_folder import read_records
from docketry.workspace import materialize

_IS_WITHHELD = text.has_non_latin1("record")
_POSITION_COLUMNS = ("page_no", "table_no", "row_no")


def run_quarantine_table(spark: SparkSession, save_folder: str) -> ReplaceByKeyTable:
    """Return the court jobs' quarantine table, whose entries are overwritten per run.

    Columns are ``doc_id, page_no, table_no, row_no, court, reason``.
    """
    return quarantine_table(spark, save_folder, ["doc_id"])


def build_registry_quarantine_entries(runs: DataFrame, landing: Landing) -> DataFrame:
    """Build quarantine entries, with null position columns, for runs that fail registry validation."""
    return get_rejected_runs(runs, landing).selectExpr(
        "doc_id",
        "CAST(NULL AS INT) AS page_no",
        "CAST(NULL AS INT) AS table_no",
        "CAST(NULL AS BIGINT) AS row_no",
        "court",
        "reason",
    )


class ParsedCourt:
    """One court's runs, parsed once and materialized in the shared folder for reuse by downstream steps."""

    def __init__(self, landing: Landing, layout: Layout):
        self._landing = landing
        self._layout = layout
        self._parsed = materialize(layout.read(landing), f"{layout.court}-rows")
        self.rows = layout.clean(self._parsed)
        self._records = self.rows.selectExpr(
            *layout.position,
            f"{layout.block} AS {BLOCK}",
            f"{csv_text.format_record(layout.headings)} AS record",
        )

    def failed_runs(self) -> DataFrame:
        """Return a quarantine entry for each run that fails in strict mode, with the position of its first error."""
        return (
            self._layout.faults(self._parsed)
            .groupBy("doc_id", "court")
            .agg(
                F.expr(f"min(struct({', '.join(_POSITION_COLUMNS)}, reason)) AS fault")
            )
            .select("doc_id", "court", "fault.*")
        )

    def save(
        self, ready: DataFrame, save_folder: str, strict: bool = False
    ) -> DataFrame:
        """Write the daily file for each ``ready`` run and return the written files with their sizes.

        A run with no rows produces a header-only file. The quarantine entries for all of the court's runs are
        overwritten with the current rejects and withheld rows. With ``strict``, a run with a validation error writes
        nothing and gets its own quarantine entry.
        """
        landing = self._landing
        runs = self._landing.runs(self._layout.court)
        quarantine_dfs = [
            self._layout.rejects(self._parsed),
            self._withheld(),
            build_registry_quarantine_entries(runs, landing),
        ]
        if strict:
            failed = self.failed_runs().withColumn(
                "reason", F.lit(Reason.STRICT_FAILURE.value)
            )
            ready = ready.join(failed, "doc_id", "left_anti")
            quarantine_dfs.append(failed)

        records = self._records.filter(f"NOT {_IS_WITHHELD}")
        headers = self._layout.headings.values()
        target_files = ready.select("doc_id", "file_name", "path")
        entries = reduce(DataFrame.unionByName, quarantine_dfs)
        files, _, _ = run_concurrently(
            landing.spark,
            lambda: write_csv_files(
                records,
                target_files,
                ["doc_id"],
                _POSITION_COLUMNS,
                headers,
                save_folder,
            ),
            lambda: self._keep_originals(save_folder),
            lambda: run_quarantine_table(landing.spark, save_folder).write(
                entries, keys=runs
            ),
        )
        return files

    def count_saved(self, files: DataFrame, save_folder: str) -> DataFrame:
        """Return ``rows_written``, counted by reading the file back, and ``rows_withheld`` per run in ``files``."""
        written = (
            read_records(files, save_folder)
            .groupBy("doc_id")
            .agg(F.expr("count(*) AS rows_written"))
        )
        withheld = (
            self._withheld().groupBy("doc_id").agg(F.expr("count(*) AS rows_withheld"))
        )
        return (
            files.select("doc_id")
            .join(written, "doc_id", "left")
            .join(withheld, "doc_id", "left")
            .fillna(0)
        )

    def _withheld(self) -> DataFrame:
        """Return quarantine entries for clean rows excluded from the files because Latin-1 cannot encode them."""
        return self._records.filter(_IS_WITHHELD).selectExpr(
            "doc_id",
            *_POSITION_COLUMNS,
            f"'{self._layout.court}' AS court",
            f"'{Reason.NON_LATIN1}' AS reason",
        )

    def _keep_originals(self, save_folder: str) -> None:
        """Archive each downloaded file unchanged as ``<court>/_downloads/<doc_id>.csv``, if the court has any."""
        layout = self._layout
        if layout.original is None:
            return
        downloads = self._landing.landed_by(layout.source, layout.court).filter(
            f"{layout.original} IS NOT NULL"
        )
        write_files(
            downloads.selectExpr(
                "doc_id", f"0 AS {BLOCK}", f"{layout.original} AS content"
            ),
            downloads.selectExpr(
                "doc_id",
                f"concat('{layout.court}/_downloads/', doc_id, '.csv') AS path",
            ),
            ["doc_id"],
            save_folder,
        )
