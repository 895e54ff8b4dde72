"""Queries that fit models to warehouse data. Returns are in percent."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.direction import predict_next_bar_direction
from tickerloom.models.factor import compute_principal_factor
from tickerloom.models.sector_inference import infer_sectors
from tickerloom.models.segments import cluster_by_risk_return
from tickerloom.models.volatility import forecast_latest_month
from tickerloom.plans.inputs import read_panel


def principal_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component of daily returns and each stock's loading on it."""
    return compute_principal_factor(read_panel(spark, data_dir))


def risk_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into five clusters by average return and volatility."""
    return cluster_by_risk_return(read_panel(spark, data_dir))


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted up-bar probability and actual outcome for the last 90 days of data."""
    return predict_next_bar_direction(read_panel(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's volatility for the latest month, with actual and previous values."""
    return forecast_latest_month(read_panel(spark, data_dir))


def sector_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's stored sector and the sector predicted from its returns."""
    return infer_sectors(read_panel(spark, data_dir))
