"""Report model evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from docketry.sinks.tables import replace_table

log = logging.getLogger(__name__)


def report_metrics(metrics: DataFrame, save_folder: str, model_name: str) -> None:
    """Overwrite the ``_models/<model_name>/quality`` table with a small set of holdout metrics, and log each row."""
    for row in replace_table(
        metrics, f"{save_folder}/_models/{model_name}/quality"
    ).collect():
        log.info("%s: %s", model_name, row.asDict())
