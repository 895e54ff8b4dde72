"""Cluster stocks by average return and volatility."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, stddev_samp, when

from tickerloom.functions.aggregates import exact_mean, exact_stddev
from tickerloom.storage.scratch import checkpoint

_FEATURES = ("avg_return", "volatility")
_INIT_STEPS = (2, 5, 10, 20)


def cluster_by_risk_return(
    panel: DataFrame, k: int = 5, min_returns: int = 30
) -> DataFrame:
    """Return each ticker's mean return, volatility and k-means `cluster` on the standardised values."""
    ticker_stats = checkpoint(
        panel.groupBy("ticker")
        .agg(
            count("daily_return").alias("returns"),
            exact_mean("daily_return").alias("avg_return"),
            exact_stddev("daily_return").alias("volatility"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )
    stddevs = [when(F.min(name) < F.max(name), stddev_samp(name)) for name in _FEATURES]
    scales = ticker_stats.agg(*stddevs).first()
    if not any(scales):
        return ticker_stats.withColumn("cluster", lit(0))
    scaled_features = array(
        *(col(name) / scale for name, scale in zip(_FEATURES, scales) if scale)
    )
    features_df = ticker_stats.withColumn("features", array_to_vector(scaled_features))
    return _fit_kmeans(features_df, k).transform(features_df).drop("features")


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with more initialisation steps if outliers leave a cluster empty."""
    for init_steps in _INIT_STEPS:
        kmeans = KMeans(
            k=k, initSteps=init_steps, seed=init_steps, tol=1e-3, maxIter=100
        )
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == k
            or num_nonempty == features_df.select(*_FEATURES).distinct().count()
        ):
            break
    return model
