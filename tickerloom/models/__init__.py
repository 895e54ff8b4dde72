"""Models fitted to the panel: clustering, forecasting, sector inference and the market factor."""
