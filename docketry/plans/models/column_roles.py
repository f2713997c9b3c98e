"""Infer column roles for Sao Paulo (TJSP) page tables that were rejected for a width mismatch.

Tables with the expected width provide training labels, since column position determines the role. A naive Bayes model
learns the cell shapes (normalised text patterns) of each role, using only a column's own cleaned cells as features.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import tjsp
from docketry.functions import text
from docketry.functions.sql import to_columns, case_when, literal
from docketry.operators.grids import TABLE_KEY
from docketry.plans.models.quality import report_metrics
from docketry.sources.landing import Landing
from docketry.workspace import materialize, new_folder_path

ROLES = tuple(tjsp.COLUMN_HEADERS)
OTHER = "other"
TEST_EVERY_NTH_PAGE = 3

_SHAPE_BUCKETS = 2**16
_COLUMN_KEY = (*TABLE_KEY, "col_no", "column_use", "true_role")
_ROLE_INDEXES = range(len(ROLES))


def extract_column_features(tables: DataFrame) -> DataFrame:
    """Return one row per retained column with its dataset split, ``true_role`` if known, and hashed cell ``shapes``."""
    # Mask every digit as 9, but give zero amounts their own shape because they distinguish payments from balances.
    masked_cell = text.upper_trim(
        "translate(coalesce(cell, ''), '012345678', '999999999')"
    )
    shape = f"if(cell RLIKE {literal(r'^[0., ]*0[0., ]*\z')}, '0', {masked_cell})"
    split_expr = case_when(
        {
            "RECOVER": "reason IS NOT NULL",
            "TEST": f"page_no % {TEST_EVERY_NTH_PAGE} = 0",
        },
        "TRAIN",
    )
    column_structs = f"""transform(kept, (i, place) -> named_struct(
        'col_no', col_nos[i],
        'true_role', if(reason IS NULL, get(array{ROLES}, place), NULL),
        'shapes', transform(transform(body, r -> r.texts[i]), cell -> pmod(hash({shape}), {_SHAPE_BUCKETS}))))"""
    return tables.selectExpr(
        *TABLE_KEY, f"{split_expr} AS column_use", f"inline({column_structs})"
    )


def count_shapes(training: DataFrame) -> DataFrame:
    """Fit the model by counting each ``shape`` per role. The result has at most one row per hash bucket."""
    role_counts = ", ".join(f"count_if(true_role = '{role}')" for role in ROLES)
    cells = training.selectExpr("true_role", "explode(shapes) AS shape")
    return cells.groupBy("shape").agg(F.expr(f"array({role_counts}) AS seen"))


def predict_roles(columns: DataFrame, shape_counts: DataFrame) -> DataFrame:
    """Predict each column's most likely role, or ``other`` if most of its cells have shapes unseen for that role."""
    # Classes are balanced (every training row has one cell per role), so counts are comparable without normalising.
    log_likelihoods = ", ".join(
        f"sum(round(1000 * ln(coalesce(seen[{i}], 0) + 0.5)))" for i in _ROLE_INDEXES
    )
    coverage_checks = ", ".join(
        f"count_if(seen[{i}] > 0) * 2 >= count(*)" for i in _ROLE_INDEXES
    )
    best_index = "CAST(array_position(likelihoods, array_max(likelihoods)) AS INT) - 1"
    return (
        columns.selectExpr(*_COLUMN_KEY, "explode(shapes) AS shape")
        .join(F.broadcast(shape_counts), "shape", "left")
        .groupBy(*_COLUMN_KEY)
        .agg(
            *to_columns(
                f"array({log_likelihoods}) AS likelihoods",
                f"array({coverage_checks}) AS familiar",
            )
        )
        .selectExpr(
            *_COLUMN_KEY,
            f"if(familiar[{best_index}], array{ROLES}[{best_index}], '{OTHER}') AS predicted_role",
        )
    )


def column_role_recovery(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Predict the role of every retained column, and report per-role accuracy on the held-out test pages."""
    tables = tjsp.cleaned_tables(Landing(spark, data_dir).units("pdf_cells", "tjsp"))
    columns = materialize(extract_column_features(tables), "table-columns")
    predictions = materialize(
        predict_roles(columns, count_shapes(columns.filter("column_use = 'TRAIN'"))),
        "column-roles",
    )
    accuracy = (
        predictions.filter("column_use = 'TEST'")
        .groupBy("true_role")
        .agg(
            *to_columns(
                "count(*) AS test_columns",
                "avg(CAST(predicted_role = true_role AS INT)) AS accuracy",
            )
        )
    )
    report_metrics(
        accuracy, save_folder or new_folder_path(spark, "models"), "column_roles"
    )
    return predictions
