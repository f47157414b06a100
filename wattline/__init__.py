"""Spark jobs for hourly power-market, vendor-forecast and weather time series.

The package loads landed market responses, vendor forecast vintages, weather
arrays and forecast archives into typed hourly tables, derives outage, price,
calendar, lag and rolling features, and backtests quantile forecasts per zone.
Every job is a lazy DataFrame plan; stored tables are published in one step.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
