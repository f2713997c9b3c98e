"""Export snapshots to Latin-1 CSV files at ``<court>/<entity_code>/<snapshot_date>.csv``, and load them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry.functions import csv_text, text
from docketry.functions.file_names import decode_path, encode_path
from docketry.functions.sql import with_columns_once, literal
from docketry.operators.ordering import BLOCK
from docketry.operators.snapshots import LINE_BLOCK, SNAPSHOT_KEY
from docketry.operators.tasks import repartition_across_cores
from docketry.reasons import Reason
from docketry.session import run_concurrently
from docketry.sinks.files import write_csv_files
from docketry.sinks.tables import quarantine_table
from docketry.sources.landing import SCHEMAS, Landing
from docketry.sources.save_folder import list_files, parse_records, read_records
from docketry.workspace import materialize, new_folder_path

EXPORT_FIELDS = ("line_no", "claim_no", "nature", "filed_on", "claim_status", "amount")
ARCHIVE_FIELDS = (
    "line_no",
    "claim_no",
    "nature",
    "filed_on",
    "preferred",
    "claim_status",
    "amount",
)
TEXT_FIELDS = ("claim_no", "nature", "claim_status")

_FILE_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def write_snapshots(
    saved_rows: DataFrame, fields: Sequence[str], save_folder: str
) -> DataFrame:
    """Write each snapshot's ``fields`` to its own CSV file in ``line_no`` order, and return the files written.

    Rows that cannot be encoded as Latin-1 are never altered: they are skipped and recorded in the quarantine table.
    """
    spark = saved_rows.sparkSession
    is_unencodable = text.has_non_latin1(
        f"concat_ws('', {', '.join(name for name in fields if name in TEXT_FIELDS)})"
    )
    # Shuffle by block before formatting, so that formatting uses all cores regardless of the input partitioning.
    valid_rows = repartition_across_cores(
        saved_rows.filter(f"NOT {is_unencodable}").selectExpr(
            "*", f"{LINE_BLOCK} AS {BLOCK}"
        ),
        *SNAPSHOT_KEY,
        BLOCK,
    )
    records = valid_rows.selectExpr(
        *SNAPSHOT_KEY, "line_no", BLOCK, f"{csv_text.format_record(fields)} AS record"
    )
    rejected_rows = saved_rows.filter(is_unencodable).selectExpr(
        *SNAPSHOT_KEY, "line_no", f"'{Reason.NON_LATIN1}' AS reason"
    )
    snapshots = saved_rows.select(*SNAPSHOT_KEY).distinct()
    path = encode_path(
        "court", "entity_code", "concat(CAST(snapshot_date AS STRING), '.csv')"
    )
    files = snapshots.selectExpr("*", f"{path} AS path")
    quarantine = quarantine_table(spark, save_folder, SNAPSHOT_KEY)
    written_files, _ = run_concurrently(
        spark,
        lambda: write_csv_files(
            records, files, SNAPSHOT_KEY, ["line_no"], fields, save_folder
        ),
        lambda: quarantine.write(rejected_rows, keys=snapshots),
    )
    quarantine.compact()
    return written_files


def load_snapshots(
    spark: SparkSession, save_folder: str, fields: Sequence[str] = ARCHIVE_FIELDS
) -> DataFrame:
    """Load a folder of snapshot files into one typed table, parsing court, entity and date from each file's path.

    Records that do not match the schema of ``fields``, and files with an invalid snapshot path, are quarantined.
    """
    schema = StructType.fromDDL(SCHEMAS["saved_rows"])
    date_expr = f"try_cast(regexp_extract(get(names, 2), {literal(_FILE_DATE_PATTERN)}, 1) AS DATE)"
    files = with_columns_once(
        list_files(spark, save_folder), names=decode_path("path")
    ).selectExpr(
        "path",
        "size",
        "get(names, 0) AS court",
        "get(names, 1) AS entity_code",
        f"if(size(names) = 3 AND size(array_compact(names)) = 3, {date_expr}, NULL) AS snapshot_date",
    )
    records = read_records(files.filter("snapshot_date IS NOT NULL"), save_folder)
    parsed = materialize(
        parse_records(records, StructType([schema[name] for name in fields])),
        "reloaded-rows",
    )
    invalid_records = parsed.filter("reason IS NOT NULL").select(
        "path", "record_no", "reason"
    )
    invalid_files = files.filter("snapshot_date IS NULL").selectExpr(
        "path", "NULL", f"'{Reason.FILE_UNREADABLE}'"
    )
    quarantine = quarantine_table(spark, save_folder, ["path"])
    quarantine.write(invalid_records.union(invalid_files), keys=files)
    quarantine.compact()
    return parsed.filter("reason IS NULL").selectExpr(*SNAPSHOT_KEY, *fields)


def snapshot_csv_export(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Write every stored snapshot as a CSV file and return the exact text of each record, as read from the files."""
    save_folder = save_folder or new_folder_path(spark, "snapshot-files")
    files = write_snapshots(
        Landing(spark, data_dir).table("saved_rows"), EXPORT_FIELDS, save_folder
    )
    return read_records(files, save_folder).selectExpr(
        *SNAPSHOT_KEY, "record_no", "record AS csv_record"
    )


def snapshot_folder_reload(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Archive every stored snapshot with all its fields, then load the whole archive back as one typed table.

    The round trip is lossless except for non-Latin-1 rows and the distinction between empty strings and nulls.
    """
    save_folder = save_folder or new_folder_path(spark, "snapshot-archive")
    write_snapshots(
        Landing(spark, data_dir).table("saved_rows"), ARCHIVE_FIELDS, save_folder
    )
    return load_snapshots(spark, save_folder)


def latin1_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values not encodable as Latin-1, with the invalid character count and the first one's position and code."""
    stack_args = ", ".join(f"'{name}', {name}" for name in TEXT_FIELDS)
    non_latin1_pattern = literal(text.NON_LATIN1_PATTERN)
    return (
        Landing(spark, data_dir)
        .table("saved_rows")
        .selectExpr(
            *SNAPSHOT_KEY,
            "line_no",
            f"stack({len(TEXT_FIELDS)}, {stack_args}) AS (column_name, value)",
        )
        .filter(text.has_non_latin1("value"))
        .selectExpr(
            "* EXCEPT (value)",
            f"regexp_count(value, {non_latin1_pattern}) AS bad_count",
            f"regexp_instr(value, {non_latin1_pattern}) AS first_position",
            f"ascii(regexp_substr(value, {non_latin1_pattern})) AS first_code_point",
        )
    )
