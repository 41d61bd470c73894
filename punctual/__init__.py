"""Spark jobs for public-transport punctuality.

The package turns realtime trip-update feeds, static timetables and hourly
weather documents into clean tables, profiles departure delays, trains and
applies P50/P80/P90 quantile models, and monitors drift and data quality.
Every job is a DataFrame plan; Python runs inside tasks only where a
protobuf or zip codec is needed.
"""

__version__ = "0.2.0"

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
