"""Audit the reliability of a bus network from its GTFS-Realtime feeds, on Spark."""

__version__ = "0.1.0"
