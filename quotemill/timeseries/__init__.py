"""Per-asset price time series: closes, candles, trends, risk and anomalies."""
