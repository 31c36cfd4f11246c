"""Revenue and demand over time: aggregates, data completeness checks and forecasts."""
