"""Ingest, validate and analyse a daily feed of cell-tower measurements with Apache Spark."""

from towerlake.settings import Feed, Paths, Settings, Thresholds
from towerlake.sources.lake import Lake

__all__ = ["Feed", "Lake", "Paths", "Settings", "Thresholds"]
