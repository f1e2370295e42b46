"""Models trained on historical data: forecasting, a soft sensor, station clustering and fault scoring."""
