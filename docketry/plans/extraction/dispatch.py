"""Select the runs to process by validating them against the registries and deduplicating to the latest run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.file_names import encode_path
from docketry.functions.sql import case_when
from docketry.operators.joins import lookup
from docketry.reasons import Reason
from docketry.sources.landing import Landing
from docketry.workspace import checkpoint

SNAPSHOT_DATE = "CAST(started_at AS DATE) AS snapshot_date"
_FILE_NAME = "concat(entity_name, '_', CAST(snapshot_date AS STRING), '.csv')"


def validate_against_registry(choices: DataFrame, landing: Landing) -> DataFrame:
    """Add ``entity_name`` and ``refusal``, a rejection reason that is null if the court and entity can be extracted."""
    rejection_reason = case_when(
        {
            Reason.UNKNOWN_COURT: "implemented IS NULL",
            Reason.NOT_IMPLEMENTED: "NOT implemented",
            Reason.UNKNOWN_ENTITY: "entity_name IS NULL",
        }
    )
    with_entity_name = lookup(
        choices, landing.table("entities"), ["court", "entity_code"], "left"
    )
    return with_entity_name.join(landing.table("courts"), "court", "left").selectExpr(
        "* EXCEPT (court_name, implemented)", f"{rejection_reason} AS refusal"
    )


def get_rejected_runs(runs: DataFrame, landing: Landing) -> DataFrame:
    """Return ``doc_id``, ``court`` and ``reason`` for runs that fail registry validation."""
    return (
        validate_against_registry(runs, landing)
        .filter("refusal IS NOT NULL")
        .selectExpr("doc_id", "court", "refusal AS reason")
    )


def get_allowed_runs(runs: DataFrame, landing: Landing) -> DataFrame:
    """Return runs that pass registry validation, with their ``snapshot_date`` and daily ``file_name``."""
    validated = validate_against_registry(runs.selectExpr("*", SNAPSHOT_DATE), landing)
    return validated.filter("refusal IS NULL").selectExpr(
        "* EXCEPT (entity_name, refusal)", f"{_FILE_NAME} AS file_name"
    )


def ready_runs(runs: DataFrame, landing: Landing) -> DataFrame:
    """Return the latest run per registered entity and day, with the ``file_name`` and ``path`` of its daily file.

    The path is ``<court>/<entity_code>/<file_name>``, which avoids collisions between entities with the same name.
    """
    latest_runs = (
        runs.groupBy("court", "entity_code", F.expr(SNAPSHOT_DATE))
        .agg(F.expr("max(struct(started_at, doc_id)) AS run"))
        .selectExpr(
            "run.doc_id", "court", "entity_code", "run.started_at", "snapshot_date"
        )
    )
    return (
        validate_against_registry(latest_runs, landing)
        .filter("refusal IS NULL")
        .selectExpr(
            "* EXCEPT (entity_name, refusal)",
            f"{_FILE_NAME} AS file_name",
            f"{encode_path('court', 'entity_code', _FILE_NAME)} AS path",
        )
    )


def filter_to_latest_runs(run_metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter ``run_metrics`` to each entity's latest run that has metrics, and add its ``entity_code``.

    ``run_metrics`` is checkpointed, so aggregate it per run first.
    """
    run_metrics = checkpoint(run_metrics)
    latest_runs = (
        runs.join(run_metrics.select("doc_id").distinct(), "doc_id")
        .groupBy("court", "entity_code")
        .agg(F.expr("max(struct(started_at, doc_id)).doc_id AS doc_id"))
    )
    return lookup(run_metrics, latest_runs.drop("court"), ["doc_id"])


def run_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run a status: its registry rejection reason, SUPERSEDED by a later run that day, or READY.

    ``name_clash`` flags READY runs of same-named entities, whose files would overwrite each other in a flat folder.
    """
    landing = Landing(spark, data_dir)
    runs = landing.runs()
    ready = ready_runs(runs, landing).select("doc_id", "file_name")
    name_collisions = ready.groupBy("file_name").agg(
        F.expr("count(*) > 1 AS name_clash")
    )
    flagged_runs = lookup(ready, name_collisions, ["file_name"]).drop("file_name")
    return (
        validate_against_registry(runs.selectExpr("*", SNAPSHOT_DATE), landing)
        .join(flagged_runs, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "court",
            "entity_code",
            "snapshot_date",
            "coalesce(refusal, if(name_clash IS NULL, 'SUPERSEDED', 'READY')) AS run_status",
            f"if(refusal IS NULL, {_FILE_NAME}, NULL) AS file_name",
            "name_clash IS TRUE AS name_clash",
        )
    )
