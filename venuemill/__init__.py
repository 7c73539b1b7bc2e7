"""Spark jobs that turn captured web pages into a clean, enriched table of restaurants."""

__version__ = "0.1.0"
