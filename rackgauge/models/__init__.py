"""Models fitted to historical data: baselines, change detection, forecasts and fault detection."""
