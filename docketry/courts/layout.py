"""Per-court parsing and schema configuration used by the shared jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from docketry.functions import identifiers
from docketry.functions.sql import alias_exprs
from docketry.operators.ordering import page_block, row_block
from docketry.reasons import Reason
from docketry.sources.landing import Landing


@dataclass(frozen=True)
class CommonColumns:
    """SQL expressions that map a court's valid rows to the common schema. Fields a court does not publish are null.

    Attributes:
        claim_no: the claim's case number.
        amount: the amount owed.
        filed_on: the date that determines the claim's queue position.
        printed_no: the 1-based order number published by the court.
        series: the group within which ``printed_no`` restarts, if any.
        nature: the claim type.
        claim_status: the payment status.
        preferred: whether the claim has legal priority.
    """

    claim_no: str
    amount: str
    filed_on: str
    printed_no: str = identifiers.extract_leading_number("ordem")
    series: str = "0"
    nature: str = "natureza"
    claim_status: str = "CAST(NULL AS STRING)"
    preferred: str = "CAST(NULL AS BOOLEAN)"

    def select(self, *names: str) -> list[str]:
        """Return the requested expressions, aliased to their common column names."""
        return alias_exprs({name: getattr(self, name) for name in names})


@dataclass(frozen=True)
class RawRowAudit:
    """A court's parser split into two steps, with expressions that count raw rows independently of the second step.

    Attributes:
        open: unpacks each landed unit to expose its raw rows.
        parse: converts the unpacked units to parsed rows.
        input_rows: the number of raw rows in an unpacked unit.
        dropped_rows: the number of non-data rows skipped, such as headers and footers.
        rejected_table_rows: the number of rows discarded because their whole table is rejected.
    """

    open: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], DataFrame]
    input_rows: str
    dropped_rows: str = "0"
    rejected_table_rows: str = "0"

    @property
    def counts(self) -> dict[str, str]:
        """The three row count expressions, keyed by name."""
        return {
            name: getattr(self, name)
            for name in ("input_rows", "dropped_rows", "rejected_table_rows")
        }


@dataclass(frozen=True)
class Layout:
    """The source, parser and schema of one court's debt list.

    Attributes:
        court: the court's code.
        source: the landing table that holds its raw data.
        parse: converts the units of ``source`` to *parsed rows*: the ``key`` columns, the ``headings`` columns and
            ``reason``, which is null for valid rows. A rejected page, table or file is one row with a null ``row_no``.
        census: the same parser split into two steps, for jobs that reconcile raw row counts.
        key: the columns that uniquely identify a row and sort the list in source order.
        headings: maps each column name to its header in the daily file, in file order.
        common: the mapping from this court's columns to the common schema.
        fails_fast: whether a parse error fails the whole run in strict mode.
        original: the column of ``source`` that holds a downloaded file to archive unmodified, if any.
    """

    court: str
    source: str
    parse: Callable[[DataFrame], DataFrame]
    census: RawRowAudit
    key: tuple[str, ...]
    headings: Mapping[str, str]
    common: CommonColumns
    fails_fast: bool = False
    original: str | None = None

    def read(self, landing: Landing) -> DataFrame:
        """Read and parse all runs for this court."""
        return self.parse(landing.units(self.source, self.court))

    def clean(self, parsed: DataFrame) -> DataFrame:
        """Filter out rejected rows and select the key and data columns of the debt list."""
        return parsed.filter("reason IS NULL").selectExpr(*self.key, *self.headings)

    def listing(self, landing: Landing) -> DataFrame:
        """Return the valid rows from all runs for this court."""
        return self.clean(self.read(landing))

    def rejects(self, parsed: DataFrame) -> DataFrame:
        """Return the position, court and reason of each reject, in a schema shared by all courts."""
        return parsed.filter("reason IS NOT NULL").selectExpr(
            *self.position, f"'{self.court}' AS court", "reason"
        )

    def faults(self, parsed: DataFrame) -> DataFrame:
        """Return the rejects that fail a strict run: rows and malformed pages, not skipped tables or empty pages."""
        is_fatal = f"row_no IS NOT NULL OR reason = '{Reason.ENVELOPE_MALFORMED}'"
        return self.rejects(parsed).filter(is_fatal if self.fails_fast else "false")

    @property
    def position(self) -> list[str]:
        """The key normalized to ``doc_id, page_no, table_no, row_no``, with 0 for levels this list does not have."""
        return alias_exprs(
            {
                "doc_id": "doc_id",
                "page_no": self._page_column or "0",
                "table_no": "table_no" if "table_no" in self.key else "0",
                "row_no": "CAST(row_no AS BIGINT)",
            }
        )

    @property
    def block(self) -> str:
        """An expression that partitions one run's list into contiguous blocks of bounded size."""
        return (
            page_block(self._page_column) if self._page_column else row_block("row_no")
        )

    @property
    def _page_column(self) -> str | None:
        return next((name for name in ("page_no", "seq") if name in self.key), None)
