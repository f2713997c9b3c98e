"""Impute the current value of Mato Grosso do Sul claims where the court left it blank.

Interest and indexation compound, so log(current value / original value) is approximately linear in the claim's age,
with a slope that depends on the claim's nature. All regressions are fitted in a single grouped aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.courts import tjms
from docketry.functions import dates, money, text
from docketry.functions.sql import case_when
from docketry.operators.joins import lookup
from docketry.plans.models.quality import report_metrics
from docketry.sources.landing import Landing
from docketry.workspace import checkpoint, materialize, new_folder_path

# Each per-nature regression is shrunk towards the global regression, which is weighted as this many rows.
PRIOR_ROWS = 5


def valued_claims(landing: Landing) -> DataFrame:
    """Return claims with a positive original value, adding ``age`` (years at run start), ``nature`` and ``row_use``."""
    split_expr = case_when(
        {
            "BLANK": "valor_atual <= 0",
            "TEST": "substr(numero_processo, 7, 1) IN ('0', '1')",
        },
        "TRAIN",
    )
    # A claim enters the budget at most two years after registration, so the budget year gives an approximate
    # fallback when the registration date is missing.
    fallback_date = dates.parse_day_first(
        "concat('1/1/', try_cast(ano_lancamento AS SMALLINT) - 1)"
    )
    age_exprs = [
        f"datediff(CAST(started_at AS DATE), {registration_date}) / 365"
        for registration_date in (dates.parse_day_first("data_cadastro"), fallback_date)
    ]
    rows = tjms.LAYOUT.listing(landing).filter("valor_original > 0")
    return lookup(rows, landing.runs("tjms"), ["doc_id"], "left").selectExpr(
        *tjms.LAYOUT.key,
        f"{split_expr} AS row_use",
        *tjms.AMOUNT_COLUMNS,
        f"{text.upper_trim('natureza')} AS nature",
        f"get(filter(array({', '.join(age_exprs)}), years -> years >= 0), 0) AS age",
    )


def fit_growth_model(training: DataFrame) -> DataFrame:
    """Fit one regression ``line`` per ``nature``, plus a global one (with a null nature) over all rows."""
    aggregates = {
        "slope": "regr_slope(growth, age)",
        "intercept": "regr_intercept(growth, age)",
        "mean": "avg(growth)",
        "lowest": "min(growth)",
        "highest": "max(growth)",
        "weight": f"count(age) / (count(age) + {PRIOR_ROWS})",
    }
    # Round to remove floating-point noise caused by nondeterministic summation order.
    struct_fields = ", ".join(
        f"round({expr}, 9) AS {name}" for name, expr in aggregates.items()
    )
    return (
        training.selectExpr(
            "nature",
            "age",
            f"ln({money.ratio('valor_atual', 'valor_original')}) AS growth",
        )
        .rollup("nature")
        .agg(F.expr(f"struct({struct_fields}) AS line"))
    )


def estimate(claims: DataFrame, growth_model: DataFrame) -> DataFrame:
    """Add ``estimated_value``. Growth is clamped to the training range, and is zero if there is no training data."""

    def predict_growth(line_col: str) -> str:
        fitted = f"coalesce({line_col}.intercept + {line_col}.slope * age, {line_col}.mean, 0)"
        return f"least(greatest({fitted}, {line_col}.lowest), {line_col}.highest)"

    weight = "coalesce(line.weight, 0)"
    weighted_growth = f"{weight} * {predict_growth('line')} + (1 - {weight}) * {predict_growth('overall')}"
    return (
        lookup(claims, growth_model, ["nature"], "left")
        .withColumn(
            "overall", growth_model.filter("nature IS NULL").select("line").scalar()
        )
        .selectExpr(
            "* EXCEPT (line, overall)",
            f"valor_original * exp({weighted_growth}) AS estimated_value",
        )
    )


def current_value_estimate(
    spark: SparkSession, data_dir: str, save_folder: str | None = None
) -> DataFrame:
    """Fit on the TRAIN rows, estimate every claim's current value, and report the error on the TEST rows.

    The split is based on a digit of the case number, so a claim that appears in many runs cannot leak across it.
    """
    claims = materialize(valued_claims(Landing(spark, data_dir)), "valued-claims")
    training = claims.filter("row_use = 'TRAIN'")
    estimates = estimate(claims, checkpoint(fit_growth_model(training)))

    ratio = money.ratio("valor_atual", "valor_original")
    metrics = (
        estimates.filter("row_use = 'TEST'")
        .withColumn(
            "median_ratio",
            training.selectExpr(f"percentile_approx({ratio}, 0.5)").scalar(),
        )
        .selectExpr(
            "count(*) AS test_rows",
            "avg(abs(estimated_value / valor_atual - 1)) AS model_error",
            f"avg(abs(median_ratio / {ratio} - 1)) AS median_ratio_error",
        )
    )
    report_metrics(
        metrics, save_folder or new_folder_path(spark, "models"), "current_values"
    )
    return estimates.selectExpr(
        *tjms.LAYOUT.key, "row_use", *tjms.AMOUNT_COLUMNS, "estimated_value"
    )
