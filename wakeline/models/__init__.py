"""Models trained on vessel tracks: classifiers, forecasts, routes, anomalies and shipping lanes."""
