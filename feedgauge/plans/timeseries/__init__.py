"""Time-series jobs: activity metrics, seasonal decomposition, forecasts and campaign impact."""
