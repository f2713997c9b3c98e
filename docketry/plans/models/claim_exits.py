"""Predict the probability that a claim leaves its queue by the next snapshot.

Debtors pay from the front of the queue at a roughly steady rate, so the main signal is a claim's relative position
compared with the days until the next snapshot; priority and status adjust it. Features are binned, a single pass
counts the outcomes per grid cell (combination of bins), and a logistic regression is fitted to those counts rather
than to individual rows.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import text
from docketry.functions.sql import alias_exprs, to_columns
from docketry.operators.joins import lookup
from docketry.operators.snapshots import (
    PARTITION_BY_ENTITY,
    CLAIM_KEY,
    SNAPSHOT_KEY,
    add_neighbour_dates,
    add_snapshot_running_totals,
)
from docketry.plans.models.quality import report_metrics
from docketry.session import run_concurrently
from docketry.sinks.tables import CommitLog
from docketry.sources.landing import Landing
from docketry.workspace import checkpoint, materialize, new_folder_path

MODEL_NAME = "claim_exits"

_STATUS_BUCKETS = 32
_FEATURE_BINS = {
    "log_share": "round(3 * log2(place / queue_length)) / 3",
    "log_days": "round(3 * log2(greatest(days_ahead, 1))) / 3",
    "log_length": "least(round(log2(queue_length) / 2), 3D)",
    "priority": "CAST(preferred IS TRUE AS DOUBLE)",
    "status_bucket": f"pmod(hash({text.upper_trim('claim_status')}), {_STATUS_BUCKETS})",
}
# Pace is the log2 of the fraction of the queue that must be paid per day to reach the claim. It is modelled as a
# piecewise linear function with knots at these values.
_PACE_KNOTS = (-12, -11, -10, -9, -8, -7)
_SCORE_BINS = 10_000


def build_labelled_examples(saved_rows: DataFrame) -> DataFrame:
    """Return the model inputs and ``exited`` label for each row that has a claim number and a later snapshot.

    Rows from each entity's second-latest snapshot are flagged as ``held_out``.
    """

    def add_dates_and_holdout_flag(blocks: DataFrame) -> DataFrame:
        with_dates = add_neighbour_dates(blocks)
        return with_dates.selectExpr(
            "*",
            f"next_date = max(snapshot_date) OVER ({PARTITION_BY_ENTITY}) AS held_out",
        )

    # Force a sort-merge join: this side has about as many rows as the input, so it must not be broadcast no matter
    # how well it compresses.
    listed_claims = (
        saved_rows.selectExpr(*CLAIM_KEY, "snapshot_date AS next_date", "true AS stays")
        .distinct()
        .hint("merge")
    )
    return (
        add_snapshot_running_totals(
            saved_rows, {"place": "1"}, add_dates_and_holdout_flag
        )
        .filter("claim_no IS NOT NULL AND next_date IS NOT NULL")
        .transform(lookup, listed_claims, [*CLAIM_KEY, "next_date"], "left")
        .selectExpr(
            *SNAPSHOT_KEY,
            "line_no",
            "claim_no",
            "place",
            "place_total AS queue_length",
            "datediff(next_date, snapshot_date) AS days_ahead",
            "preferred",
            "claim_status",
            "held_out",
            "stays IS NULL AS exited",
        )
    )


def train(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit the model, adding a pseudo-count of 0.5 per class so that fitting succeeds even on empty input."""
    cell_counts = (
        examples.selectExpr(
            *alias_exprs(_FEATURE_BINS), "CAST(exited AS DOUBLE) AS label"
        )
        .groupBy(*_FEATURE_BINS, "label")
        .count()
    )
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *["0"] * len(_FEATURE_BINS), "id", "0.5D"
    )
    # Binning bounds the row count, so one partition is enough. A fixed summation order makes the fit bitwise
    # reproducible.
    sorted_counts = (
        cell_counts.union(prior)
        .repartition(1)
        .sortWithinPartitions(*_FEATURE_BINS, "label", "count")
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        predictionCol="exit_probability",
        regParam=1e-3,
        tol=1e-3,
    )
    return regression.fit(checkpoint(_add_features(sorted_counts)))


def score(model: GeneralizedLinearRegressionModel, claims: DataFrame) -> DataFrame:
    """Add ``exit_probability`` to rows with ``place, queue_length, days_ahead, preferred, claim_status``."""
    binned = claims.selectExpr("*", *alias_exprs(_FEATURE_BINS))
    return model.transform(_add_features(binned)).drop("features", *_FEATURE_BINS)


def evaluate_holdout(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and two baselines, using score histograms."""
    stack_expr = "stack(3, 'model', exit_probability, 'queue place', 1 - place / queue_length, 'exit rate', exit_rate)"
    histogram = (
        scored.withColumn(
            "exit_rate", training.selectExpr("avg(CAST(exited AS INT))").scalar()
        )
        .selectExpr("exited", f"{stack_expr} AS (method, score)")
        .groupBy("method", F.expr(f"round(score * {_SCORE_BINS}) AS step"))
        .agg(
            *to_columns(
                "CAST(count_if(exited) AS DOUBLE) AS exits",
                "CAST(count_if(NOT exited) AS DOUBLE) AS stays",
                "sum(pow(score - CAST(exited AS INT), 2)) AS squared_error",
            )
        )
    )
    return (
        histogram.selectExpr(
            "*",
            "sum(stays) OVER (PARTITION BY method ORDER BY step) - stays / 2 AS stays_below",
        )
        .groupBy("method")
        .agg(
            *to_columns(
                "try_divide(sum(exits * stays_below), sum(exits) * sum(stays)) AS area_under_roc",
                "sum(squared_error) / sum(exits + stays) AS mean_squared_error",
            )
        )
    )


def save_model(
    spark: SparkSession, model: GeneralizedLinearRegressionModel, save_folder: str
) -> None:
    """Save the model as the latest version, retaining earlier versions."""
    with _versions(spark, save_folder).new_load(is_whole=True) as load:
        model.save(f"{load.path}/model")


def load_model(
    spark: SparkSession, save_folder: str
) -> GeneralizedLinearRegressionModel:
    """Load the latest saved model, for scoring later snapshots."""
    return GeneralizedLinearRegressionModel.load(
        f"{_versions(spark, save_folder).latest_folder()}/model"
    )


def claim_exit_prediction(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Train on all but each entity's last pair of snapshots, save the model, and score the held-out pair."""
    save_folder = save_folder or new_folder_path(spark, "models")
    examples = materialize(
        build_labelled_examples(Landing(spark, data_dir).table("saved_rows")),
        "exit-examples",
    )
    training = examples.filter("NOT held_out")
    model = train(training)
    scored = score(model, examples.filter("held_out"))
    run_concurrently(
        spark,
        lambda: save_model(spark, model, save_folder),
        lambda: report_metrics(
            evaluate_holdout(scored, training), save_folder, MODEL_NAME
        ),
    )
    return scored.selectExpr(
        *SNAPSHOT_KEY, "line_no", "claim_no", "exited", "exit_probability"
    )


def _versions(spark: SparkSession, save_folder: str) -> CommitLog:
    return CommitLog(spark, f"{save_folder}/_models/{MODEL_NAME}/versions")


def _add_features(cells: DataFrame) -> DataFrame:
    pace = "(log_share - log_days)"
    features = [
        "log_share",
        "log_days",
        "log_length",
        "priority",
        f"priority * {pace}",
        *(f"least({pace} - {knot}, 0)" for knot in _PACE_KNOTS),
    ]
    status_one_hot = f"transform(sequence(0, {_STATUS_BUCKETS - 1}), bucket -> CAST(bucket = status_bucket AS DOUBLE))"
    return cells.withColumn(
        "features",
        array_to_vector(
            F.expr(f"concat(array({', '.join(features)}), {status_one_hot})")
        ),
    )
