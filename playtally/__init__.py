"""Spark jobs for daily KPIs and player analytics on a game publisher's warehouse."""

__version__ = "0.1.0"
