"""Operators over DataFrames: ordered per-key scans, windows, lateness,
alerts, keyed state, changelogs, routing and repartitioning."""
