"""Market models: factors, clusters, forecasts and anomaly scores."""
