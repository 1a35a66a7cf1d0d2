"""Find each city's activity centres by clustering workplaces."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from areajoin.dataset import Dataset, Source, is_located
from areajoin.functions.coordinates import to_double, units
from areajoin.operators.groups import drop_nulls
from areajoin.operators.kmeans import cluster

# K-means has converged once each centroid is within about 100 metres of its cluster's mean.
_TOLERANCE = units("0.001")


def learned_activity_centres(
    spark: SparkSession, source: Source, n_clusters: int = 8
) -> DataFrame:
    """Cluster each city's current workplaces, for comparison with the manually defined consume cycles."""
    data = Dataset(spark, source)
    workplaces_df = drop_nulls(
        data.with_city(data.with_plate(data.current("work")).filter(is_located())),
        "city",
    )
    return cluster(workplaces_df, "city", n_clusters, _TOLERANCE).select(
        "city",
        row_number()
        .over(Window.partitionBy("city").orderBy("center_x", "center_y"))
        .alias("center_no"),
        *(to_double(col(name)).alias(name) for name in ("center_x", "center_y")),
        col("members").alias("devices"),
        "squared_error",
    )
