"""Cluster debtors by queue length, claim size and waiting time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import money
from docketry.functions.sql import to_columns
from docketry.operators.snapshots import ENTITY, SNAPSHOT_KEY, only_latest
from docketry.sources.landing import Landing
from docketry.workspace import checkpoint

NUM_SEGMENTS = 4
FEATURE_COLUMNS = ("log_rows", "log_mean_amount", "mean_wait_years")

_SEED = 1
_DEBTORS_PER_TASK = 100_000


def compute_debtor_features(saved_rows: DataFrame) -> DataFrame:
    """Compute features from each entity's latest snapshot, using rows with a positive amount and valid filing date."""
    valid_filter = "FILTER (WHERE amount > 0 AND filed_on <= snapshot_date)"
    per_snapshot = saved_rows.groupBy(*SNAPSHOT_KEY).agg(
        *to_columns(
            f"count(*) {valid_filter} AS claims",
            f"sum(amount) {valid_filter} AS owed",
            f"sum(datediff(snapshot_date, filed_on)) {valid_filter} AS days_waited",
        )
    )
    return (
        only_latest(per_snapshot)
        .filter("claims > 0")
        .selectExpr(
            *ENTITY,
            "ln(claims) AS log_rows",
            f"ln({money.ratio('owed', 'claims')}) AS log_mean_amount",
            "days_waited / claims / 365 AS mean_wait_years",
        )
    )


def debtor_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster debtors with k-means on standardised features. Segments are numbered by ascending queue length."""
    debtors = checkpoint(
        compute_debtor_features(Landing(spark, data_dir).table("saved_rows"))
    )
    stat_exprs = [
        f"array(round(avg({feature}), 9), round(stddev_pop({feature}), 9)) AS {feature}"
        for feature in FEATURE_COLUMNS
    ]
    stats = debtors.selectExpr("count(*) AS debtors", *stat_exprs).first()
    if not any(stats[feature][1] for feature in FEATURE_COLUMNS):
        return debtors.selectExpr("*", "0 AS segment")

    z_scores = [
        f"coalesce(try_divide({feature} - {stats[feature][0]}D, {stats[feature][1]}D), 0)"
        for feature in FEATURE_COLUMNS
    ]
    # K-means initialisation depends on partitioning, so partition and sort deterministically from the data alone.
    points = (
        debtors.repartition(stats.debtors // _DEBTORS_PER_TASK + 1, *ENTITY)
        .sortWithinPartitions(*ENTITY)
        .withColumn(
            "features", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
        )
    )
    model = KMeans(k=segments, seed=_SEED, maxIter=50, tol=0.01).fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = ", ".join(
        str(sorted(centroids).index(centroid)) for centroid in centroids
    )
    return model.transform(points).selectExpr(
        *ENTITY, *FEATURE_COLUMNS, f"array({segment_ids})[prediction] AS segment"
    )
