"""Structured Streaming versions of the loads: landed responses revise stored
hours as they arrive, and polled outage messages are appended once."""
