"""Test models against exact linear algebra, simple baselines and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.markets import make_correlated_returns, make_panel
from tickerloom.models.direction import predict_next_bar_direction
from tickerloom.models.factor import compute_principal_factor
from tickerloom.models.sector_inference import infer_sectors
from tickerloom.models.segments import cluster_by_risk_return
from tickerloom.models.volatility import forecast_latest_month
from tickerloom.plans import learning
from tickerloom.plans.dashboard_sql import ANALYSIS_PANEL
from tickerloom.plans.inputs import read_panel
from tickerloom.schemas import PERCENT_TYPE


def load_reference_panel(data_dir):
    return run_sql(f"{ANALYSIS_PANEL} ORDER BY ticker, date", data_dir).to_pandas()


def get_non_constant_returns(panel):
    returns = panel.pivot(index="date", columns="ticker", values="daily_return")
    return returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]


def area_under_curve(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def perturb_returns_from(panel_df, start_date):
    perturbed_return = col("daily_return") * when(
        col("date") >= start_date, -3
    ).otherwise(1)
    return panel_df.withColumn("daily_return", perturbed_return.cast(PERCENT_TYPE))


def test_factor_matches_leading_singular_vector(spark, data_dir):
    returns = get_non_constant_returns(load_reference_panel(data_dir))
    z_scores = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy()
    _, singular_values, vh = np.linalg.svd(z_scores, full_matrices=False)
    loadings = vh[0] * np.sign(vh[0].sum())
    variance_ratio = singular_values[0] ** 2 / (z_scores**2).sum()
    expected = [
        (ticker, loading, variance_ratio) for ticker, loading in zip(returns, loadings)
    ]
    assert_same_rows(learning.principal_market_factor(spark, data_dir), expected)


def test_factor_matches_svd_on_uncorrelated_returns(spark):
    returns = make_correlated_returns(groups=150, size=1, days=100, noise=0)
    leading_vector = np.linalg.svd((returns - returns.mean()) / returns.std()).Vh[0]
    loadings_df = compute_principal_factor(make_panel(spark, returns)).select(
        "ticker", "loading"
    )
    assert_same_rows(
        loadings_df,
        zip(returns, leading_vector * np.sign(leading_vector.sum())),
        tolerance=1e-8,
    )


def test_cluster_inertia_is_no_worse_than_volatility_quintiles(spark, data_dir):
    result = learning.risk_return_clusters(spark, data_dir).toPandas()
    returns = load_reference_panel(data_dir).groupby("ticker").daily_return
    expected = returns.agg(["mean", "std"])[returns.count() >= 30]
    assert_same_rows(result.iloc[:, :3].itertuples(index=False), expected.itertuples())

    features = result[["avg_return", "volatility"]]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(result.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    quintiles = pd.qcut(result.volatility.rank(method="first"), 5, labels=False)
    assert compute_inertia(result.cluster) <= compute_inertia(quintiles)


@pytest.mark.parametrize("levels", [[0], [0, 1, 2], [0, 0.01, 1, 100, 10_000]])
def test_cluster_count_equals_distinct_point_count_up_to_k(spark, levels):
    returns = pd.DataFrame(
        {f"T{n}": [float(level)] * 30 for n, level in enumerate(levels * 12)}
    )
    clusters_df = cluster_by_risk_return(make_panel(spark, returns))
    assert clusters_df.select("cluster").distinct().count() == len(levels)


def test_direction_scores_exactly_the_held_out_examples(spark, data_dir):
    panel = load_reference_panel(data_dir)
    next_return = panel.groupby("ticker").daily_return.shift(-1)
    is_holdout = panel.date > panel.date.max() - pd.Timedelta(days=90)
    examples = panel.assign(went_up=next_return > 0)[
        is_holdout & (next_return + panel.daily_return).notna()
    ]
    predictions = learning.next_bar_direction(spark, data_dir).toPandas()
    joined = predictions.merge(examples, on=["ticker", "date", "went_up"])
    assert len(joined) == len(predictions) == len(examples)
    assert joined.up_probability.between(0, 1).all()
    if len(joined) >= 1_000:
        baseline_auc = area_under_curve(joined.went_up, joined.daily_return)
        assert area_under_curve(joined.went_up, joined.up_probability) >= baseline_auc


def test_direction_has_no_lookahead_bias(spark, sample_dir):
    def predict_before_cutoff(panel_df):
        return (
            predict_next_bar_direction(panel_df)
            .where("date < '2023-10-04'")
            .drop("went_up")
        )

    panel_df = read_panel(spark, sample_dir)
    scores = collect_rows(predict_before_cutoff(panel_df))
    assert scores
    assert_same_rows(
        predict_before_cutoff(perturb_returns_from(panel_df, "2023-10-04")),
        scores,
        tolerance=1e-6,
    )


def test_volatility_forecast_is_no_worse_than_persistence_baseline(spark, data_dir):
    panel = load_reference_panel(data_dir)
    returns_by_month = panel.groupby(
        ["ticker", pd.PeriodIndex(panel.date, freq="M")]
    ).daily_return
    volatility = returns_by_month.std().where(returns_by_month.count() >= 5).unstack()
    latest_month = volatility.columns.max()
    result = learning.volatility_forecast(spark, data_dir).toPandas()
    expected = volatility[[latest_month - 1, latest_month]].dropna()
    assert_same_rows(result.iloc[:, :3].itertuples(index=False), expected.itertuples())
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    errors = (
        result[["forecast", "previous_volatility"]]
        .sub(result.actual_volatility, axis=0)
        .abs()
    )
    assert errors.forecast.mean() <= errors.previous_volatility.mean()


def test_volatility_forecast_has_no_lookahead_bias(spark, sample_dir):
    panel_df = read_panel(spark, sample_dir)
    original_forecast_df, perturbed_forecast_df = (
        forecast_latest_month(df).select("ticker", "forecast")
        for df in (panel_df, perturb_returns_from(panel_df, "2023-12-01"))
    )
    assert_same_rows(perturbed_forecast_df, original_forecast_df)


def test_models_handle_all_zero_returns(spark):
    panel_df = make_panel(spark, pd.DataFrame({"A": [0.0] * 200, "B": [0.0] * 200}))
    assert_same_rows(forecast_latest_month(panel_df), [("A", 0, 0, 0), ("B", 0, 0, 0)])
    assert (
        predict_next_bar_direction(panel_df).agg(F.max("up_probability")).first()[0]
        < 0.01
    )


def test_sector_inference_is_no_worse_than_nearest_neighbour_baseline(spark, data_dir):
    panel = load_reference_panel(data_dir)
    returns = get_non_constant_returns(panel)
    stored_sectors = panel.groupby("ticker").sector.first()
    result = learning.sector_prediction(spark, data_dir).toPandas().set_index("ticker")
    assert_same_rows(result.sector.items(), stored_sectors[returns.columns].items())
    labels = result.sector.dropna()
    for ticker, predicted_sector in result.predicted_sector.items():
        assert predicted_sector in set(labels.drop(ticker, errors="ignore"))
    if len(labels) >= 40:
        similarity = returns[labels.index].corr(min_periods=60) - 9 * np.eye(
            len(labels)
        )
        baseline_correct = (labels[similarity.idxmax()].to_numpy() == labels).sum()
        assert (result.predicted_sector == result.sector).sum() >= baseline_correct


def test_sector_inference_has_no_label_leakage(spark):
    returns = make_correlated_returns(groups=7, size=4, days=90, noise=0.7).iloc[:, :-3]
    *grouped_tickers, singleton_ticker = returns.columns
    true_sectors = {ticker: ticker[:4] for ticker in grouped_tickers}
    input_sectors = true_sectors | {"G000-000": "G001", "G002-000": None}
    singleton_predictions = set()
    for label in (None, "G004", "G005", "ONLY MINE"):
        inferred_df = infer_sectors(
            make_panel(spark, returns, input_sectors | {singleton_ticker: label}),
            block_size=3,
        )
        predicted_sectors = dict(collect_rows(inferred_df.drop("sector")))
        singleton_predictions.add(predicted_sectors.pop(singleton_ticker))
        assert predicted_sectors == true_sectors
    assert len(singleton_predictions) == 1


def test_predicted_sector_is_null_when_no_other_stock_is_labelled(spark):
    returns = make_correlated_returns(groups=1, size=2, days=70, noise=1)
    inferred_df = infer_sectors(make_panel(spark, returns, {"G000-000": "BANK"}))
    assert_same_rows(
        inferred_df, [("G000-000", "BANK", None), ("G000-001", None, "BANK")]
    )
