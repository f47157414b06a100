"""Scans of landed data: market responses, vendor forecasts, weather arrays,
forecast archives, outage messages and the fixed calendars."""
