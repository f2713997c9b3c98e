"""Extraction job for a single debtor entity."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import LAYOUTS
from docketry.plans.extraction.daily_files import ParsedCourt
from docketry.plans.extraction.dispatch import validate_against_registry, ready_runs
from docketry.sources.landing import Landing
from docketry.sources.save_folder import parse_records, read_records
from docketry.workspace import checkpoint, new_folder_path

log = logging.getLogger(__name__)

DEFAULT_COURT = "tjsp"


def single_entity_extraction(
    spark: SparkSession,
    data_dir: str,
    court: str = DEFAULT_COURT,
    entity_code: str = "1",
    save_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one entity's daily files and return their records: ``file_name``, ``record_no`` and the court's columns.

    Only that entity's data is read, and other entities' files are left unchanged. With ``strict``, a run with a
    validation error writes nothing. An unregistered court or entity, or an unimplemented court, logs a warning and
    returns an empty DataFrame, which uses the default court's schema if the requested court has no layout.
    """
    save_folder = save_folder or new_folder_path(spark, "entity-export")
    landing = Landing(spark, data_dir)
    layout = LAYOUTS.get(court, LAYOUTS[DEFAULT_COURT])
    runs = landing.runs(layout.court).filter(
        (F.col("court") == court) & (F.col("entity_code") == entity_code)
    )
    ready = checkpoint(ready_runs(runs, landing))
    if ready.isEmpty():
        _log_empty_result(landing, court, entity_code)

    parsed = ParsedCourt(landing.only(ready), layout)
    files = parsed.save(ready, save_folder, strict)
    schema = parsed.rows.drop(*layout.key).schema
    return parse_records(read_records(files, save_folder), schema).selectExpr(
        "file_name", "record_no", *schema.names
    )


def _log_empty_result(landing: Landing, court: str, entity_code: str) -> None:
    requested_entity = landing.spark.range(1).select(
        F.lit(court).alias("court"), F.lit(entity_code).alias("entity_code")
    )
    rejection_reason = (
        validate_against_registry(requested_entity, landing).first().refusal
    )
    log.warning(
        "Nothing to extract for court %r, entity %r: %s",
        court,
        entity_code,
        rejection_reason or "no runs or no layout",
    )
